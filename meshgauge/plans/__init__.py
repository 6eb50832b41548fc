"""Batch jobs that keep the warehouse up to date.

Each job processes all pending slots or hours in one Spark plan, derives its progress solely from
the stored tables, and can be rerun after an interruption without losing or duplicating rows.
"""
