"""Preparing text corpora for training: filters, near-duplicates, sharding, language models, redaction, tokens.

Recording catalogs carry text (instructions, trial notes, scraped manuals); these
operators turn such text into training data.  Each module holds one operator over
DataFrames; :mod:`sensorlake.llm.queries` applies them to a folder of tables.

Shared rules: a null text counts as an empty one, every input row gives one output
row unless an operator's purpose is to drop rows, and columns that an operator does
not know pass through, except that a column of its own name is replaced.
"""
