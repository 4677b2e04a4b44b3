"""A target that arriving batches are merged into, kept as one folder of Parquet per batch.

Writing a batch reduces it to the latest row of each key and writes that to the batch's own
folder, unless an earlier run has already done so. Reading the target takes the latest row
of each key over all batches that were written to the end. So a small batch costs its own rows
only, and any split of the input, any order and any rerun give the same target. A table
that is read much more often than written can be folded into one batch now and then:
write what ``read_latest`` returns to a new target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stumpwise.operators.latest import latest_rows
from stumpwise.sources.storage import path_exists, paths_like

#: The file that Spark adds to a folder of output once every task has committed.
COMPLETE = "_SUCCESS"


def write_batch(target: str, batch: DataFrame, batch_id: str, keys: Sequence[str] = (), order: str = "",
                partition_by: Sequence[str] = ()) -> None:
    """Store the latest row per key of one batch, or all its rows if no keys are given.

    A ``batch_id`` names the same rows in every run: once it is complete it is left as it is,
    and what a stopped run left unfinished is replaced.
    """
    folder = f"{target}/batch={batch_id}"
    if not path_exists(batch.sparkSession, f"{folder}/{COMPLETE}"):
        rows = latest_rows(batch, keys, order) if keys else batch
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)


def complete_batches(spark: SparkSession, target: str, batch_id: str = "*") -> list[str]:
    """The folders of the batches that were written to the end."""
    return [mark.removesuffix(f"/{COMPLETE}") for mark in paths_like(spark, f"{target}/batch={batch_id}/{COMPLETE}")]


def read_all(spark: SparkSession, target: str, schema: T.StructType, batch_id: str = "*") -> DataFrame:
    """The rows of all complete batches, or of one; none if there is no batch yet, as before a stream's first rows."""
    batches = complete_batches(spark, target, batch_id)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", target).parquet(*batches).select(*schema.names)


def read_latest(spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str],
                order: str) -> DataFrame:
    """The target's rows: per key, the row with the greatest ``order`` of all batches."""
    return latest_rows(read_all(spark, target, schema), keys, order)


def write_micro_batch(target: str, batch: DataFrame, epoch: int, keys: Sequence[str] = (), order: str = "",
                      partition_by: Sequence[str] = ()) -> str:
    """Store a stream's micro-batch as ``write_batch`` does and return its ``batch_id``.

    A batch that an earlier run completed is computed again, but not written: Spark commits a
    stream's state only when the batch has been read to the end.
    """
    batch_id = stream_batch_id(batch, epoch)
    if complete_batches(batch.sparkSession, target, batch_id):
        batch.write.format("noop").mode("overwrite").save()
    else:
        write_batch(target, batch, batch_id, keys, order, partition_by)
    return batch_id


def stream_batch_id(batch: DataFrame, epoch: int) -> str:
    """Names a micro-batch by its stream and number.

    The stream's id lives in its checkpoint: it survives restarts, so that a replayed
    micro-batch replaces itself, and a fresh checkpoint has another one, even at an old path.
    """
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not stream:
        raise RuntimeError("not called from a running stream")
    return f"{stream}-{epoch}"
