"""Structured Streaming jobs that incrementally update stores from sheet lines, deliveries and windows.

Each job turns a streaming DataFrame into a ``DataStreamWriter``; the caller sets its checkpoint
location and trigger and starts it. Data can arrive months late and must still be processed, so there
are no watermarks. State is kept in the stored tables to avoid unbounded streaming state, and every
micro-batch is idempotent, so a restart neither loses nor duplicates rows.
"""
