"""Operators for preparing language-model training corpora.

Every module holds one operator with a general interface and a ``*_job(spark, root)``
entry that runs it over the tables of a folder.
"""
