"""Validated star schemas on Spark, built from statistical extracts and questionnaire responses."""

__version__ = "0.1.0"
