"""Operators that prepare text corpora for training language models.

Every module holds one operator and, at its end, the job that applies it to
the landed tables.  Tokenizer files are read from the folder that the caller
names; it defaults to the environment variable ``TOKENIZER_DIR``.
"""
