"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text`` and,
where needed, ``source`` or ``lang``); ``queries`` applies them to a folder of tables.
"""
