"""Operators that turn crawled pages and raw documents into training data for language models.

The rest of the library does not depend on this package. Its operators share these conventions:

- Rows with a null ID are ignored. Rows are deduplicated by ID, keeping the row with the maximum
  text or vector value.
- Null text is treated as an empty string.
- Columns that an operator does not use are ignored, regardless of their names.
- Intermediate tables are written to ``spark.checkpoint.dir`` to tolerate executor loss.
"""
