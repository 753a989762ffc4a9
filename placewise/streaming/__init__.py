"""Structured Streaming jobs that incrementally update tables as feed data arrives.

The jobs use no watermarks, because records arrive months late and must all be included. State is
kept only per output row, and results are exactly-once across restarts, wherever a job stops.
"""
