"""Operators that turn a crawled corpus into training data for language models.

The rest of the package does not import this subpackage. Its operators share these conventions:

- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. Null text has no words.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor requires
  recomputing at most the current step.
"""
