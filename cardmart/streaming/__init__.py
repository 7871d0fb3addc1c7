"""Structured Streaming jobs that read from a landing folder.

Each job returns a ``DataStreamWriter`` with its sink and checkpoint configured. The caller sets a
trigger and starts it, or passes it to ``deliveries.run_available_now``. Records can arrive months late
and none may be dropped, so no job sets a watermark. All sinks are idempotent, so a job interrupted
at any point resumes without losing or duplicating rows.
"""
