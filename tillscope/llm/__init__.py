"""Operators that prepare text corpora for training language models.

Each module holds one operator; :mod:`tillscope.llm.reports` applies them to a folder of tables.
"""
