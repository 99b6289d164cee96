"""Structured Streaming jobs that incrementally update the tables in an output folder.

Events can be redelivered or arrive years late, and neither may affect the results. The jobs
therefore avoid watermarks, which would drop late events, and Spark's state store, which would grow
unbounded without a watermark. State is stored in date-partitioned output tables instead, and each
micro-batch reads only the partitions it affects.
"""
