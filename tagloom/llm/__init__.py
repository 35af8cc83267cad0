"""Operators that turn a raw corpus into training data for language models.

Each operator takes and returns DataFrames. Inputs require a `text` column, plus `doc_id`, `lang` or `source`
where documented. Other columns pass through unchanged regardless of their names, except that an output
column replaces an input column of the same name. Invalid UTF-8 bytes are decoded as U+FFFD.
"""
