"""Incident analytics for the dashboard and ad hoc analysis.

Several reports end with an unpartitioned window. Its input is already aggregated to one row per
month, day or hour, so the row count is bounded by the date range rather than the table size.
"""
