"""Prepare training data for language models: filtering, deduplication, mixing, packing and search.

Operators take a `documents` DataFrame with an integer `doc_id` and a `text` column. Unless noted otherwise:

- Null text is treated as empty, texts are never truncated, and empty input produces empty output.
- Reports have a fixed schema and ignore extra input columns. Functions that return
  documents preserve all input columns, regardless of their names.
- Intermediate tables are written to `spark.checkpoint.dir`, so they survive executor loss.

Nothing else in the library depends on this package.
"""
