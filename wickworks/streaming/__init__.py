"""Structured Streaming jobs that keep tables up to date as minute files and feed messages arrive.

The jobs in ``charts`` drop late messages, so they can use Spark's state store with a watermark.
The other jobs must apply corrections that arrive days after the original bar, so their state could never
be evicted from a state store. They keep it in tables partitioned by hour instead:
each micro-batch reads only the affected hours, and the other partitions add no cost.
"""
