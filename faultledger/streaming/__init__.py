"""Structured Streaming jobs that incrementally update tables as outage files arrive.

Records can arrive months late and must still be counted, so none of these streams uses a watermark. State is held
in RocksDB and checkpointed under the target table's directory, so data and checkpoint are kept or dropped together.
"""
