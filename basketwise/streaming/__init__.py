"""Structured Streaming jobs that keep the marts current as lines arrive.

Every job writes through ``foreachBatch`` into a ledger folder partitioned
by batch id. A replayed micro-batch (after a stop or a lost executor)
overwrites its own partition, and Spark's checkpoint decides which batches
are committed, so nothing is lost or counted twice. Results are read from
the ledger.
"""
