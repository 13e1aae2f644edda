"""Operators for preparing text corpora for language-model training.

Each module holds one operator that works on any DataFrame, and a thin job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table. Operators
tolerate null texts, empty tables, repeated rows and extra columns; an output
column replaces an input column of the same name.
"""
