"""Operators that turn raw text into training data for language models.

Operators take and return DataFrames. Documents have `doc_id bigint` and `text string` columns; null text is
treated as empty. An operator that adds columns overwrites those with the same name and preserves the rest.
`queries` applies each operator to the tables in a data directory. Nothing else in the library depends
on this package.
"""
