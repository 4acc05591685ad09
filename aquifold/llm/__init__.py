"""Operators that prepare a text corpus for language model training. Nothing else in the library depends on them.

All operators handle edge cases the same way:

* Rows with a null id are dropped, since no result could reference them.
* Rows are deduplicated by id, keeping the row whose content sorts highest; nulls sort lowest.
* Null text is treated as an empty string, and text is never truncated on read.
* Columns that an operator does not use are ignored, regardless of name. When they are passed through, an output
  column overwrites an input column of the same name.
* Conversations have multiple rows per id, so a repeated row is treated as a duplicate turn.
* Empty input produces an empty result with the usual schema.
"""
