"""Structured Streaming jobs. None uses a watermark, since late-arriving rows must still be processed."""
