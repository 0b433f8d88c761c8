"""Preparing text corpora for language-model training.

Each module holds one operator with a general DataFrame interface, and a function
of (spark, folder of tables) that applies it to a whole table.
"""
