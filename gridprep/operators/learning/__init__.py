"""Clustering, search and regression: Spark distributes rows and NumPy processes bounded batches."""
