"""Structured Streaming jobs. None uses a watermark, because late bars, files and requests must never be dropped."""
