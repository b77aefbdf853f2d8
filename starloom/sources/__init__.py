"""Data sources and sinks: landing tables, CSV files, seeds and the warehouse."""
