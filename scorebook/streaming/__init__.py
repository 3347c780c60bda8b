"""Structured Streaming jobs that read files from a landing folder.

Each call processes the files that arrived since the previous run and then returns, so it can be scheduled
as often as needed. No job uses a watermark: rows can arrive months late and must not be dropped.
"""
