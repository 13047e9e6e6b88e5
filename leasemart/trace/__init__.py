"""Standalone debugging queries for each stage between the source tables and the stored marts.

When a dashboard figure looks wrong, use these to find the join, filter or first/last-row selection that dropped,
duplicated or changed a row. The marts combine several of these stages; here each runs separately, using the same joins
and rules. Filter the results by `lead_id` or `deal_id`.
"""
