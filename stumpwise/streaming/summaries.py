"""A result table of one row per entity, kept current by a stream of facts about the entities.

Each micro-batch's facts are stored, in buckets of entities. Then only the entities that the batch
tells something about are summarised again, from the buckets that hold them, and their new
rows are written. Reading the result takes each entity's newest row and no facts at all.
Both steps are skipped when an earlier run has completed them, so a restart neither loses
nor repeats anything. One stream at a time may write to a target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stumpwise.operators.merge import complete_batches, read_all, read_latest, write_batch, write_micro_batch
from stumpwise.streaming.sources import state_on_disk

#: Tasks that may write to one bucket, so that an entity with a large share of the facts is spread.
WRITERS_PER_BUCKET = 4


def start_summaries(facts: DataFrame, entity: str, summarise: Callable[[DataFrame], DataFrame], target: str,
                    checkpoint: str, available_now: bool = True, buckets: int = 16,
                    condense: Callable[[DataFrame], DataFrame] | None = None):
    """Start the stream that keeps one row of ``summarise`` per value of the column ``entity``.

    ``summarise`` gets all facts ever stored about some entities, possibly repeated, and must
    return a row for each of them. ``buckets`` must stay the same for the life of a target.
    With ``condense``, the facts stored are what it makes of each micro-batch's rows.
    """
    kept = condense(facts) if condense else facts
    schema = T.StructType([*kept.schema.fields, T.StructField("bucket", T.IntegerType())])

    def store(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        placed = (condense(batch) if condense else batch).withColumn("bucket", F.pmod(F.xxhash64(entity), F.lit(buckets)).cast("int"))
        spread = F.pmod(F.xxhash64(*kept.columns), F.lit(WRITERS_PER_BUCKET))
        batch_id = write_micro_batch(f"{target}/facts", placed.repartition("bucket", spread), epoch, partition_by=["bucket"])
        told = read_all(spark, f"{target}/facts", schema, batch_id).select(entity, "bucket").distinct()
        touched = [row.bucket for row in told.select("bucket").distinct().collect()]
        known = read_all(spark, f"{target}/facts", schema).where(F.col("bucket").isin(touched))
        rows = summarise(known.join(told.select(entity), entity, "left_semi").drop("bucket"))
        version = len(complete_batches(spark, f"{target}/rows"))
        write_batch(f"{target}/rows", rows.withColumn("version", F.lit(version)), batch_id)

    writer = facts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    with state_on_disk(facts.sparkSession):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_summaries(spark: SparkSession, target: str, schema: T.StructType, entity: str) -> DataFrame:
    """The newest row of every entity; none before the stream's first rows."""
    versioned = T.StructType([*schema.fields, T.StructField("version", T.IntegerType())])
    return read_latest(spark, f"{target}/rows", versioned, [entity], "version").drop("version")
