"""Structured Streaming jobs that incrementally update stored tables.

None of them uses a watermark, because late rows still count towards their own month. Results are
independent of batching and arrival order, and rows are applied exactly once across restarts.
"""
