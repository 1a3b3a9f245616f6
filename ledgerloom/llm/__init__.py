"""Preparation of text corpora for language-model training.

Each module is one operator over a table of documents, vectors or pages: it has a general
function on DataFrames and a thin query ``name(spark, root)`` that applies it to a folder of tables.
"""
