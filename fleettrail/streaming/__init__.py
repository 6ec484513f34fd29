"""Structured Streaming jobs.

No job uses a watermark, because events may arrive days late and must still be counted. Jobs use
Spark's state store when a built-in aggregate can express their state. The remaining jobs depend
on row order within a key, and a stateful Python operator would send all rows of a hot key to one
task. They instead apply the batch operator, which splits hot keys, to each micro-batch and
persist their state in tables, committed under that batch's load id.
"""
