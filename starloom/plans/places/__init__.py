"""Respondents' free-text home and workplace provinces, and their corrections table."""
