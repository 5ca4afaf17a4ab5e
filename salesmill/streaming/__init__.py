"""Structured Streaming jobs that keep tables up to date as files arrive.

Results are independent of arrival order, micro-batch boundaries and restarts. Duplicates and
corrections can arrive arbitrarily late, so no job uses a watermark. Jobs that need one row per key
keep it in Spark's state store, while jobs that need full histories keep them in stored tables.
Each job takes a streaming DataFrame and its target tables, and returns a writer for
:func:`salesmill.streaming.runner.start`.
"""
