"""Structured Streaming jobs over arriving rating events and scoring requests.

Every job keeps its progress in a checkpoint folder, so a stopped query restarts where it stopped
with no event lost or applied twice. Outputs written per micro-batch go to a folder keyed by the
micro-batch id and are overwritten on replay, which makes each micro-batch's write idempotent.
For large state, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""
