"""Preparation of training text: token counts, quality rules, page extraction, duplicate removal,
vector search, sharding, packed token files, source mixing and byte-pair encoding.

Every operator takes a DataFrame and column names and returns a DataFrame. Unless it says
otherwise, a null text counts as an empty one, a row with a null id is kept like any other, and
columns it does not name are either passed on unchanged or left out, never read.
"""
