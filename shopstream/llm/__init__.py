"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents and names of its id and text
columns, so it works on any corpus; the jobs in ``queries`` apply them to the
``documents`` table of a data folder.
"""
