"""Structured Streaming jobs that update stored tables as files arrive in a landing directory.

Readings can arrive weeks late and must still be counted, so a watermark could never evict state.
The jobs are therefore stateless: each micro-batch is aggregated and merged into a table
partitioned by day or month, touching only the affected partitions. A table commits the last batch
number atomically with the data, so a batch that is replayed after a restart is skipped.
"""
