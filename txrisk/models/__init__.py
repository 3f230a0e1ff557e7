"""Data splitting, training, persistence and validation for the money laundering classifiers."""
