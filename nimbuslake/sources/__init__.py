"""Reading and writing the lake: source tables, bronze JSON lines and silver Parquet."""
