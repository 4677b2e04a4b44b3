"""Column functions on odd cell values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from stumpwise.functions import cells, dates, names


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first().x


def test_cell_rules(spark):
    assert one(spark, " 12*", cells.runs_value) == Decimal("12")
    assert one(spark, "DNB", cells.runs_value) == 0
    assert one(spark, "dnb", cells.runs_value) is None
    assert one(spark, "-", cells.dash_zero_number) == 0
    assert one(spark, "absent hurt", cells.dash_zero_number) is None
    assert one(spark, "7.3", cells.whole_overs_value) == 7
    assert one(spark, "0.3", cells.whole_overs_value) == 0
    assert one(spark, "TDNB", cells.whole_overs_value) == 0
    assert one(spark, "1e5", cells.decimal_or_null) is None
    assert one(spark, "12\n", lambda c: cells.is_decimal_text(c)) is False
    assert one(spark, "-", cells.count_or_null) is None and one(spark, " 4", cells.count_or_null) == 4


def test_dates(spark):
    assert one(spark, "3 Mar 2015", dates.year_from_date) == 2015
    assert one(spark, "03 Mar 2015", dates.year_from_date) == 2015
    assert one(spark, "2015-03-03", dates.year_from_date) is None
    assert one(spark, "3 Mar 2015 ", dates.year_from_date) is None
    assert one(spark, "2015-03-03", dates.season_from_suffix) is None
    assert one(spark, "3 Mar 2015", dates.season_from_suffix) == 2015


def test_names(spark):
    assert one(spark, "old_AB_batting.csv", names.player_from_file_name) == "AB"
    assert one(spark, "AB-batting.csv", names.player_from_file_name) is None
    assert one(spark, "AB_batting.CSV", names.title_from_file_name) == "AB_batting.CSV"
    assert one(spark, "v  Upper Marren ", names.opposition_name) == "Upper Marren"
    marker = "/content/player/"
    assert one(spark, "/content/player/12.html?x=/content/player/9",
               lambda c: names.player_id_after(c, marker)) == "12"
    assert one(spark, "https://a.test/content/player/77", lambda c: names.player_id_after(c, marker)) == "77"
    assert one(spark, "/content/ground/5.html", lambda c: names.player_id_after(c, marker)) is None
    assert one(spark, "https://s.test/player/123/innings?type=batting", names.player_id_from_url) == "123"
    url = spark.range(1).select(names.innings_url("https://s.test/player/", F.lit("42"), "batting").alias("u")).first().u
    assert url == "https://s.test/player/42/innings?type=batting&view=list"
