"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators read the ``doc_id`` and
``text`` columns and treat null text as empty. They either add columns to their input, replacing
any with the same name, or return a report that ignores the other input columns.
"""
