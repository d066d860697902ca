"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage. Its operators read ``doc_id`` and ``text``
unless documented otherwise, and treat null text as an empty string.
"""
