"""Operators that turn a document corpus into training data for language models.

They read the ``doc_id`` (integer) and ``text`` columns and ignore all others, regardless of name.
"""

from clickloom.runtime import register_module_by_value

register_module_by_value(__name__)
