"""Writers for Parquet tables and relational databases."""
