"""Structured Streaming jobs that incrementally update warehouse tables.

Late data is never dropped, so no watermark could evict entries from Spark's state store. The jobs keep their
state in date-partitioned tables instead, and each micro-batch reads only the affected dates.
"""
