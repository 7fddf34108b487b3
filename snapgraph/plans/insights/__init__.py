"""Graph algorithms, approximate aggregations and machine learning models."""
