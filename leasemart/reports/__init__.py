"""Dashboard metrics and reports on leads, deals, tasks and staff."""
