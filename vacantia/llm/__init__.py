"""Operators that turn a raw text corpus into training data: filtering, deduplication, tokenization and packing.

All operators read `doc_id` and `text` and handle edge cases as follows, unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never truncated on read.
- Null IDs sort last. Rows with the same ID but different text are distinct documents, ordered by hash.
- Duplicate rows each produce their own output.
- Other columns are ignored regardless of their names, and an empty input produces an empty result.
"""
