"""Structured Streaming equivalents of the twice-daily batch jobs.

Records can arrive days late and must never be dropped, so no job sets a watermark. Each job
returns a configured ``DataStreamWriter``; the caller sets the checkpoint and the trigger.
Every table update is idempotent, so a micro-batch replayed after a restart is not double-counted.
"""
