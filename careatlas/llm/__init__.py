"""Operators that prepare documents, embeddings and conversations for training language models.

The rest of the library does not import this package. Each operator reads only the columns it specifies and ignores
all others. The ``drop_...`` filters do not modify the rows they retain.
"""
