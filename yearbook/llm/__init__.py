"""Operators that turn a text corpus into training data for language models.

Most take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD. Texts are never truncated.
- Every row is a separate document, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored. When input columns are passed through, an output column overwrites one with the same name.
"""
