"""Incremental jobs: the streamed payment summary and the current-works upsert."""
