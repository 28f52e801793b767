"""Operations that prepare text and vectors for training language models.

Each module holds one operator over a table of documents (or vectors); the
functions of ``jobs`` apply them to the tables of a data folder.
"""
