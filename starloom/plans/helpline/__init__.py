"""Pipelines for the helpline datasets: all calls and calls from victims."""
