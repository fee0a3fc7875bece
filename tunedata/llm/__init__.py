"""Operators that turn a crawled corpus into language-model training data.

Each module holds one operator with its own interface; ``jobs`` applies every
operator to the standard tables and returns a compact per-document result.
Intermediate tables go to the folder named by ``spark.checkpoint.dir``, so a
lost executor costs a re-read of committed files, never a lost result.
"""
