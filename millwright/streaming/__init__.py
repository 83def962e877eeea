"""Structured Streaming jobs. None uses a watermark, as readings may arrive arbitrarily late."""
