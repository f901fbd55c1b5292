"""Reports on data quality issues in the raw data and their impact on the marts."""
