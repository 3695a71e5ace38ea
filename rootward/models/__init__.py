"""Statistical models of spending, fitted and applied using Spark aggregations and joins."""
