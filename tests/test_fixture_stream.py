"""Fixtures settled as results arrive, with a stop in between."""

from __future__ import annotations

import datetime as dt

from stumpwise.streaming.fixtures import settle_fixtures
from stumpwise.streaming.sources import parquet_stream

FIXTURE = "fixture_id long, match_date string, team_1 string, team_2 string"
RESULT = "match_ref string, match_date date, team_1 string, team_2 string, outcome string, winner string"


def test_fixtures_over_two_runs(spark, scratch_dir):
    folders = {name: f"{scratch_dir}/{name}" for name in ("fixtures", "results")}

    def arrive(fixtures, results):
        for name, rows, schema in (("fixtures", fixtures, FIXTURE), ("results", results, RESULT)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folders[name])
        streams = [parquet_stream(spark, folders[name], spark.read.parquet(folders[name]).schema, files_per_batch=1)
                   for name in ("fixtures", "results")]
        found = settle_fixtures(spark, *streams, f"{scratch_dir}/settled", f"{scratch_dir}/checkpoint").collect()
        assert len({r.fixture_id for r in found}) == len(found)
        return {r.fixture_id: (r.state, r.match_ref, r.winner) for r in found}

    day = lambda month, n: dt.date(2025, month, n)
    got = arrive([(1, "3 Mar 2025", "A", "B "), (2, "3 Mar 2025", "b", "a"), (3, "4 Mar 2025", "A", "C"), (4, "soon", "A", "B"),
                  (5, "5 Mar 2025", None, "B"), (6, "9 Apr 2025", "A", "B")],
                 [("m2", day(3, 3), "B", "A", "won", "B"), ("m1", day(3, 3), "A", "B", "tied", None),
                  ("m3", day(4, 1), "A", "C", "won", "A")])
    assert got[1] == got[2] == ("settled", "m1", None)
    assert got[3] == ("overdue", None, None)  # both streams are past its day
    assert {got[i] for i in (4, 5, 6)} == {("scheduled", None, None)}
    got = arrive([(7, "1 Jun 2025", "C", "D")], [("m4", day(4, 9), "B", "A", "won", "A"), ("m5", day(6, 2), "C", "D", "won", "C")])
    assert got[6] == ("settled", "m4", "A") and got[1] == ("settled", "m1", None) and got[7][0] == "scheduled"
    assert len(got) == 7
