"""Data-quality checks, profiles and audits. They report findings and never remove a row."""
