"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes DataFrames or columns and has its
own parameters; ``jobs`` applies them to the tables of a corpus folder. The
text work inside tasks runs on flat NumPy arrays over Arrow batches
(``words``), never word by word in Python; Spark partitions the corpus,
shuffles and joins.
"""
