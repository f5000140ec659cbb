"""Structured Streaming jobs.

Source rows can arrive arbitrarily late, so a watermark would drop data and a state store without
one would grow without bound. These jobs keep their state in tables partitioned by event time
instead. Each micro-batch touches only the affected partitions, and reprocessing a micro-batch is
idempotent.
"""
