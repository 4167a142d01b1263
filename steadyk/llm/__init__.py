"""Text corpus preprocessing for language-model training.

Document operators read the ``doc_id`` and ``text`` columns, plus any others they document.
All other columns are ignored, so they cannot cause name collisions. Columns listed in an operator's
``keep`` are passed through to the output, unless the output already has a column of that name.
"""
