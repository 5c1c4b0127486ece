"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with `doc_id` and `text` columns. Extra columns are ignored
regardless of their names, and empty input produces empty output. `queries` applies the operators
to a directory of tables. Nothing else in the library depends on this package.
"""
