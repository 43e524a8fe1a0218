"""Structured Streaming versions of the maintained tables.

Every query reads a folder of Parquet files as a file stream, runs with a checkpoint in
the shared checkpoint folder, and writes through ``foreachBatch`` with writes keyed by
partition, so a batch replayed after a restart rewrites the same partitions with the
same rows: nothing is lost or counted twice.  No watermark is used, because the tables
must take late rows however late they are.
"""
