"""Text corpus preparation for language model training: filter, deduplicate, audit, encode, pack.

Every text operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Columns that
an operator does not mention can have any name and never affect the result. Null text is treated as
empty, and empty input produces empty output. Each operator documents how it handles null and
duplicate ids.

Nothing else in the library imports this package.
"""
