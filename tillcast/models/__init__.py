"""Revenue and demand models, each trained on all series in a single Spark job."""
