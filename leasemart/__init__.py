"""PySpark reporting marts, dashboards and data quality checks for a shop-leasing CRM."""
