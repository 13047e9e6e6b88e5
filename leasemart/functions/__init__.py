"""Reusable column expressions that define the CRM's business rules in one place."""
