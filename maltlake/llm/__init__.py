"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; :mod:`maltlake.llm.queries`
applies them to a folder of tables.
"""
