"""Transform CSV records into typed staging tables."""
