"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator on a table of texts and a small job that applies
it to the ``documents`` (or ``pages``) table of a folder. Nothing outside this
subpackage imports it.

All operators treat a null text as an empty one, process whole texts, and pick
the columns they need by name, so further columns of the input never matter.
"""
