"""I/O for Parquet tables, CSV drop folders, the warehouse and scratch storage."""
