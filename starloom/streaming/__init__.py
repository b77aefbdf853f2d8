"""Streaming jobs that incrementally load new files from the landing tables.

Each job processes the files that have arrived since its last run against the same warehouse, then stops,
so it can run on any schedule. Its tables are stored in the `live` layer, which a full refresh doesn't touch.
"""
