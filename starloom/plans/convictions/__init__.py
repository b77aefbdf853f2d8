"""Convictions for violent offences."""
