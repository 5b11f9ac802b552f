"""Operators that turn a web-scale text corpus into training data for language models.

Operators read the `doc_id` and `text` columns unless documented otherwise. Row-wise operators
return their input with additional columns, overwriting any input columns with the same names.
Nothing else in the library depends on this subpackage.
"""
