"""Source data quality and KPI coverage checks."""
