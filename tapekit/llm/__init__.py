"""Preparation of text corpora for training language models.

Each module is one operation on a table of documents (``doc_id``, ``text``) or
web pages (``page_id``, ``url``, ``html``). The operation takes DataFrames and
parameters; its ``*_job`` function reads the tables of a data-set folder,
applies it with production settings and returns one row per document, piece,
page or match. Other columns of the tables don't matter, whatever their names;
functions that drop rows return them unchanged.

Nothing outside this package imports it.
"""
