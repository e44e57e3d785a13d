"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Additional
columns may have any name, but are overwritten by output columns of the same name. The rest of
the library does not depend on this package. See ``README.md`` in this directory for usage.
"""
