"""Operational reports over the mart: calls, response times and workload."""
