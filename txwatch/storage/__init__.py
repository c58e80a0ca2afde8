"""Storage layer: named Parquet tables and scratch space on shared storage."""
