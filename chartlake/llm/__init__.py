"""Operators that turn raw documents into training data for language models.

Documents are DataFrames with an integer `doc_id` and a `text` column. All operators treat null
text as empty and invalid UTF-8 bytes as U+FFFD, and process each text without truncation.

Nothing else in the library depends on this package.
"""
