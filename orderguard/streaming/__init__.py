"""The streaming order consumer: decode, screen, alert, store."""
