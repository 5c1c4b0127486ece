"""Structured Streaming jobs.

Each job processes the input files that have arrived since its last run, updates its tables and
returns their current state. Rerunning it with the same output directory resumes from its checkpoint.

Tables are bucketed by their lookup key. A micro-batch reads and writes only the buckets for its
own keys, so its cost scales with the batch size rather than the full history.

Requests may arrive days late or be duplicated, and must still count exactly once, by event time.
No job sets a watermark, because Spark would then drop rows depending on their arrival order.
"""
