"""Operators that turn raw text into training data for language models.

Each operator takes DataFrames and returns a DataFrame; :mod:`reelstats.llm.jobs` applies them to
a folder of tables. Nothing else in the library depends on this package.

Unless documented otherwise, operators handle edge cases as follows:

* Null text is treated as empty, and invalid UTF-8 is read as U+FFFD. Text is never truncated.
* Every input row produces one output row, even with duplicate rows or duplicate or null ids.
* Other columns pass through, including nulls; result columns overwrite any of the same name.
* Empty input produces an empty result with the usual schema.
"""
