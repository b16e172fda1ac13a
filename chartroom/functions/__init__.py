"""Column expressions. Nothing here triggers a shuffle or a Spark job."""
