"""Streaming upsert: every micro-batch of innings lines is merged into a keyed target.

Progress lives in the stream's checkpoint. A micro-batch replayed after a restart writes to
the same folder of the target again, so nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpwise.operators.latest import INNINGS_KEY
from stumpwise.operators.merge import write_micro_batch
from stumpwise.streaming.sources import run_to_end


def start_upsert(stream: DataFrame, target: str, checkpoint: str, keys=INNINGS_KEY,
                 order: str = "loaded_at", available_now: bool = True):
    """Start the merging query; with ``available_now`` it stops once the backlog is merged."""
    def merge(batch: DataFrame, epoch: int) -> None:
        write_micro_batch(target, batch, epoch, keys, order)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def upsert_stream(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str,
                  keys=INNINGS_KEY, order: str = "loaded_at") -> None:
    """Merge everything the stream has now, then return."""
    run_to_end(start_upsert(stream, target, checkpoint, keys, order))
