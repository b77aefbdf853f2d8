"""Public opinion on gender roles and violence: seven extracts unioned into one landing table."""
