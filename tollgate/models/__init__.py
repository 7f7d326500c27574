"""Models trained on historical incidents.

Each model first aggregates the table into distinct weighted examples, so training scans the data
once regardless of the number of iterations.
"""
