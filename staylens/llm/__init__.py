"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``jobs`` applies them to the tables of a data
folder.  Functions on single texts are Arrow UDFs, so they run batch by batch
beside the data and add no shuffle.
"""
