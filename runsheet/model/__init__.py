"""Warehouse table definitions: schemas, documentation, constraints and seed data."""
