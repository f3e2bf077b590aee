"""Model preparation, training, persistence and explanation on Spark ML."""
