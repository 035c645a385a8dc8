"""Commerce and marketing analytics on Spark: staging, marts, data-quality checks and loads."""
