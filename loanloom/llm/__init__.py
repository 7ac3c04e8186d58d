"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, all operators follow these rules:

- Documents are rows with a `doc_id` and a `text`. Null text is treated as an empty string, and invalid UTF-8 bytes are
  decoded as U+FFFD. Texts are always processed in full.
- Each input row produces one output row, so duplicates are preserved and empty input produces empty output. Null or
  duplicate `doc_id` values get no special handling.
- Other columns are passed through. A result column overwrites any input column with the same name.
"""
