"""Operators that prepare a text corpus for language-model training.

Operators select only the columns they need, so extra input columns never cause name collisions.
Null text is treated as empty, long text is never truncated, and empty input produces an empty
result with the usual schema. Each operator documents how it handles ties, duplicate rows and null
ids.
"""
