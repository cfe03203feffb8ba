"""Operators that prepare a text corpus for language model training.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- rows with a null ``doc_id`` are dropped, and null text is treated as an empty string;
- rows with the same ``doc_id`` are treated as one document, which is never reported as its own duplicate;
- texts are never truncated, regardless of length;
- other columns are ignored, regardless of their names;
- an empty corpus produces an empty result.
"""
