"""Structured Streaming jobs: landing answers, flattening lines, keeping gold current.

Every query keeps its progress and state in a checkpoint folder; sinks are
either Spark's exactly-once file sink or a ``foreachBatch`` upsert that
replaces whole partitions with values computed from Spark's state, so a
replayed batch writes the same files again.
"""
