"""Text corpus preprocessing for language model training.

Nothing else in the library imports this subpackage. Its operators read only the ``doc_id``
(integer) and ``text`` columns, unless they document additional ones.
"""
