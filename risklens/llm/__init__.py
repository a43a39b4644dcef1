"""Preparing web text for language-model training: deduplication, filtering, scanning and packing.

Every job takes DataFrames with a ``doc_id`` and a ``text`` column (or the names
passed to it) and returns DataFrames. ``queries`` holds thin jobs over the
stored tables; the other modules hold one operator each.
"""
