"""Operators that prepare a corpus of documents for training language models.

They share these conventions:

- ``docs`` has an integer ``doc_id`` column and a ``text`` column. Null text is treated as empty.
- Each row is one document. Null IDs, duplicate IDs and duplicate rows are allowed.
- Reports return one row per input row and ignore all other input columns. Filters return the input
  columns unchanged. In both cases, input column names cannot collide with internal ones.
- Empty input produces empty output.
- Words are delimited by ASCII whitespace, unless an operator documents otherwise.
"""
