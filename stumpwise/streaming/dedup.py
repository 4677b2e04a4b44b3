"""Streaming deduplication of match result lines, and the streaming squad roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpwise.operators.merge import read_latest, write_micro_batch
from stumpwise.operators.pages import extract_links, usable
from stumpwise.streaming.sources import run_to_end


def start_distinct_lines(stream: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True):
    """Append each distinct whole line once to a Parquet results folder.

    Spark's streaming deduplication keeps the lines seen so far in checkpointed
    state, so a line arriving again in a later micro-batch is dropped, and the
    file sink's own commit log makes the append exactly-once across restarts.
    Without an event-time watermark the state holds every distinct line; it grows
    with the number of matches, not with repeats.
    """
    writer = (stream.dropDuplicates().writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_distinct_lines(spark: SparkSession, stream: DataFrame, out_path: str,
                          checkpoint: str) -> DataFrame:
    run_to_end(start_distinct_lines(stream, out_path, checkpoint))
    return spark.read.schema(stream.schema).parquet(out_path)


def roster_updates(pages: DataFrame) -> DataFrame:
    """Per player id, the name of its last anchor so far and that anchor's place in the order.

    A streaming aggregate: the state store holds one row per player id, and each
    micro-batch emits only the ids whose last anchor changed. Pages are dealt out before they
    are parsed, since many of them fit in one small file.
    """
    links = extract_links(usable(pages).repartition("page_id"), keep=["page_id", "fetched_at"])
    order = F.struct("fetched_at", "page_id", "position")
    return links.groupBy("player_id").agg(
        F.max_by("link_text", order).alias("player_name"), F.max(order).alias("anchor_order"))


def start_roster(pages: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Keep a roster (one row per player id) current as squad page fetches arrive."""
    def merge(batch: DataFrame, epoch: int) -> None:
        write_micro_batch(target, batch, epoch, ["player_id"], "anchor_order")

    writer = (roster_updates(pages).writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_roster(spark: SparkSession, pages: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Run the roster over everything the stream has now and return it."""
    run_to_end(start_roster(pages, target, checkpoint))
    return read_latest(spark, target, roster_updates(pages).schema, ["player_id"], "anchor_order") \
        .select("player_id", "player_name")
