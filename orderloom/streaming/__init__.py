"""Structured Streaming jobs that update stored tables as raw files arrive.

Late data is never dropped, so the streams use no watermark. Each job takes a stream of raw rows
and a warehouse, where it also stores its checkpoint.
"""
