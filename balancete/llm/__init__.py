"""Prepare text corpora for training language models. Nothing else in the library imports this.

The operators share three conventions:

- They read the columns listed in their docstrings. Other columns are ignored or passed through
  regardless of name, except that an output column overwrites an input column of the same name.
- IDs may be null or duplicated. A row is identified by the combination of its ID and content.
- Empty input produces an empty result with the usual schema.
"""
