"""Feature preparation, training, persistence and explainability for Spark ML fraud classifiers."""
