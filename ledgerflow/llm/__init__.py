"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame. All follow these conventions:

* An ID identifies one document, page or vector. Duplicate rows are allowed, but rows with the same
  ID are expected to have the same content.
* Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
* Text is never truncated, regardless of length. Empty input produces an empty result.
* An operator reads only its documented columns, so extra columns may have any name.

Nothing else in the library depends on this package.
"""
