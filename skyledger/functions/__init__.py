"""Column expressions for data quality rules, exact decimals, dates and geospatial calculations."""
