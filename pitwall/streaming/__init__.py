"""Structured Streaming jobs that update tables incrementally as files arrive.

Corrections can arrive weeks late and must still be applied, so no job sets a watermark. State is
therefore kept indefinitely, in RocksDB or the table itself, so it is not limited by executor heap.
"""
