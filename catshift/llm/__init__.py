"""Operators for preparing large text and page corpora for language-model training.

Each module holds one operator with its own general interface, and one report function
``(spark, tables_dir)`` that applies it to a whole table of an export folder.
"""
