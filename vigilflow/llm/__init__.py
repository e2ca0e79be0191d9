"""Preparing text corpora for language-model training on Spark.

Each module holds one operator over a table of documents; ``queries`` applies
them to a folder of tables.
"""
