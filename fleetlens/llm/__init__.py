"""Operators that turn a corpus of documents into training data for language models.

A *document* is a row with an integer ``doc_id`` and a ``text``. All operators share these rules:

- Texts are never truncated, and null text is treated as an empty string.
- A ``with_*`` operator returns one row per input row, including duplicate rows and null ids. Its
  output columns overwrite columns of the same name, and all other columns are preserved.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
