"""Domain-specific column expressions.

All use built-in Spark expressions, and their results are independent of the session's
time zone and ANSI mode.
"""
