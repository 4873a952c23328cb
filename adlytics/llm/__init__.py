"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents or conversations;
`jobs` binds them to a folder of tables with production parameters. Nothing
outside this package imports it.
"""
