"""Corpus preparation for language-model training: filtering, deduplication, privacy and tokenization.

The operators take DataFrames with a bigint `doc_id` and a string `text`, and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are never truncated, regardless of length.
- Extra columns are never read, so their names cannot collide with an operator's internal columns.
- Empty input produces an empty result with the usual schema.
- Operators keyed by document ID apply `inputs.deduplicate_by_id`: rows with a null ID are dropped,
  and among rows with the same ID, the one with the lexicographically greatest text is kept.
  Operators documented as row-wise also return a row for each null or duplicate ID.

Nothing else in the library depends on this package.
"""
