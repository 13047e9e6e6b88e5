"""Readers for CRM sources: Parquet extracts, a relational database, the change log and uploaded CSV files."""
