"""Operators that turn web pages and documents into training data for language models.

All operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never truncated.
- Operators that add columns preserve all input rows, including duplicates, and all other columns. An input
  column with the same name as an output column is overwritten.
- Empty input produces an empty DataFrame with the usual output schema.
- Reused intermediate results are materialized under ``spark.checkpoint.dir``, so losing an executor only
  reruns that executor's tasks.
"""
