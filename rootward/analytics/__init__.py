"""Domain-specific hierarchy reports: cost centers, bills of materials, build genealogy and org charts.

All reports take DataFrames and return a DataFrame. Inputs follow the schemas declared in ``sources.tables``.
Monetary amounts are returned as integer cents.
"""
