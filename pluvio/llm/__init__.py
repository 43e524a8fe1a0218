"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``, ``lang``,
``source`` and any further columns), of conversations or of web pages.  ``queries`` applies
them to a folder of tables.  Nothing outside this subpackage imports it.
"""
