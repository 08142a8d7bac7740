"""Text corpus preprocessing for training: filtering, deduplication, tokenization and packing.

The operators take *documents*: a DataFrame with an integer ``doc_id``, a ``text`` and any other columns.
Unless an operator documents otherwise:

- It returns every input row with the results appended as columns. A result column overwrites an input column
  of the same name. No other column is read or modified, regardless of its name.
- Null text is treated as an empty string. Texts are never truncated.
- Documents are ordered by ``doc_id``, with nulls last.
- Rows with the same id and text count as one document, and each of them gets its result. Rows that share only
  the id are different documents.
- Empty input produces empty output.
"""
