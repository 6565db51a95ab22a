"""Structured Streaming versions of the time-driven jobs.

Each module builds the streaming transformation (a DataFrame function) and a
``start_*`` function that wires source, sink, checkpoint and trigger. The
checkpoint lets a stopped query resume where it left off; sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writes keyed by batch ID,
so a replayed batch rewrites the same output.
"""
