"""Machine learning models trained on the readings. Features are Spark aggregations, and training is distributed."""
