"""Individual load steps that can run standalone against the full landing tables.

Use them to debug unexpected mart results by inspecting the effect of a single filter, lookup or cleaning rule.
"""
