"""Strike-rate quantiles from stored sketches of match days."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from stumpwise.operators.merge import complete_batches
from stumpwise.streaming.quantiles import calendar_periods, read_quantiles, start_day_sketches
from stumpwise.streaming.sources import run_to_end
from tests.test_summaries import add, line


def test_corrections_renew_the_days_they_touch(spark, scratch_dir):
    folder, target, checkpoint = (os.path.join(scratch_dir, name) for name in ("in", "out", "checkpoint"))
    steps = [
        ([line("A", "1 Jan 2010", "10", "m1"), line("B", "1 Jan 2010", "30", "m1"), line("C", "5 May 2011", "-"),
          line("D", "6 May 2011", "70"), line("D", None, "1")], {("2010", 2, 10.0), ("2011", 1, 70.0)}, 3),
        ([line("A", "2 Jan 2012", "20", "m1", loaded=3)], {("2010", 1, 30.0), ("2011", 1, 70.0), ("2012", 1, 20.0)}, 2),
        ([line("A", "3 Jan 2013", "99", "m1", loaded=2)], {("2010", 1, 30.0), ("2011", 1, 70.0), ("2012", 1, 20.0)}, 3),  # late
        ([line("A", "unknown", "20", "m1", loaded=4)], {("2010", 1, 30.0), ("2011", 1, 70.0)}, 3),
    ]
    for rows, want, renewed in steps:
        before = set(complete_batches(spark, f"{target}/rows"))
        run_to_end(start_day_sketches(add(spark, folder, rows), target, checkpoint))
        got = read_quantiles(spark, target, F.array(F.year("day").cast("string")))
        assert {(r.period, r.innings, r.p50_strike_rate) for r in got.collect()} == want
        new, = set(complete_batches(spark, f"{target}/rows")) - before
        assert spark.read.parquet(new).count() == renewed


def test_no_sketches_yet(spark, scratch_dir):
    assert read_quantiles(spark, f"{scratch_dir}/nothing", calendar_periods()).count() == 0
