"""Structured Streaming jobs on the live feed.

The feed replays reports that are years old, so no job uses a watermark to drop late data. Results
are independent of arrival order, micro-batch boundaries and restarts.
"""
