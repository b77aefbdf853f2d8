"""Pipelines for the questionnaire on workplace discrimination and violence."""
