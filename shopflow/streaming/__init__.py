"""Structured Streaming versions of the purchase jobs.

Every job takes a streaming DataFrame (a file stream of landed Parquet files
or a Kafka topic), an output root and a checkpoint location. A stopped job
restarts from its checkpoint: completed micro-batches are not repeated, and a
batch that was interrupted is replayed into the same ``batch_id`` partition.
"""
