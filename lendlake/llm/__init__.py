"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface; ``queries``
holds the published queries, which apply them to whole tables.
"""
