"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and layout.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, operators preserve
all input rows and columns and append their output columns, replacing any input column with the same name.
"""
