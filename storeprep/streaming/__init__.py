"""Incremental ingest with Structured Streaming: sales loads, sales CSV uploads and camera frames.

Each ingest takes a streaming DataFrame of the raw rows (for instance from ``readStream`` over
a landing folder) and keeps its progress in a checkpoint folder, so a stopped job restarted
with the same checkpoint handles only what arrived since. Outputs are written per micro-batch
into a folder named for the batch id and replaced when a batch is replayed, so every input
appears exactly once in the output however the runs were split.
"""
from .merge import merge_batches, month_files, read_merged
from .seen import announce_new, running_record

__all__ = [
    "announce_new",
    "merge_batches",
    "month_files",
    "read_merged",
    "running_record",
]
