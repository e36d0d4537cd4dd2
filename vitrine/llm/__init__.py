"""Preparing text corpora for language-model training.

Each module is one operator over DataFrames of documents (or pages);
``jobs`` applies them to a folder of tables. Functions that run on the
executors are imported there, so ship the package with ``--py-files``.
"""
