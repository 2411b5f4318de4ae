"""Operators that preprocess a text corpus for language model training. Nothing else in the library imports them.

Unless its docstring says otherwise, every operator follows these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of its length.
- IDs may be null or duplicated. Where the smallest ID is selected, nulls sort last.
- Per-document results have one row per input row, including duplicate rows. Empty input produces empty output.
- Other input columns may have any name. Where they are passed through, an output column overwrites an input column of
  the same name.
"""
