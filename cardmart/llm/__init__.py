"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. See ``corpus`` for how all operators handle
null and duplicate ids, null texts and extra columns.
"""
