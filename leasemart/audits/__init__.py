"""Data quality checks for the CRM source data and the marts built from it."""
