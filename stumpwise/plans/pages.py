"""Jobs over crawled pages: squad rosters, innings tables and the crawl worklist.

Squad pages list a team's players as anchors; innings pages hold a player's
innings list as the fourth visible table. These jobs take the stored fetches,
parse them on the executors (``stumpwise.operators.pages``) and aggregate the
compact results with ordinary DataFrame operations.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpwise.functions.cells import dash_zero_number, exact_mean
from stumpwise.functions.dates import year_from_date
from stumpwise.functions.names import innings_url, player_id_from_url
from stumpwise.operators.pages import (extract_links, extract_table_cells, extract_table_columns,
                                       latest_fetch, usable)
from stumpwise.sources.exports import read_innings_csv
from stumpwise.sources.innings_files import write_innings_files
from stumpwise.sources.storage import input_mark, job_folder, new_version, publish
from stumpwise.sources.inputs import read_table

INNINGS_TABLE_INDEX = 3


def squad_links_of(squad_pages: DataFrame) -> DataFrame:
    """Every qualifying player anchor of every usable squad page fetch."""
    links = extract_links(usable(squad_pages), keep=["page_id", "fetched_at"])
    return links


def roster_of(links: DataFrame) -> DataFrame:
    """One row per player id with the name of its last anchor.

    "Last" orders anchors by the fetch time, then the fetch id, then the position
    in the page, so a later crawl of a squad page overrides earlier names whatever
    order the fetches are stored or processed in. A combined ``max_by`` aggregate
    per player id: a player listed on many pages is merged map-side.
    """
    order = F.struct("fetched_at", "page_id", "position")
    return links.groupBy("player_id").agg(F.max_by("link_text", order).alias("player_name"))


def squad_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, address, text and player id of each player anchor in each squad page fetch."""
    links = squad_links_of(read_table(spark, tables_dir, "squad_pages"))
    return links.select("page_id", "position", "href", "link_text", "player_id")


def squad_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player id and name roster from the stored squad pages."""
    return roster_of(squad_links_of(read_table(spark, tables_dir, "squad_pages")))


def write_roster_csv(roster: DataFrame, path: str) -> None:
    """Write the roster as a headerless ``id,name`` CSV folder, replacing earlier output.

    Names keep their white space (leading, trailing and line breaks); fields that
    need it are quoted, so the file reads back exactly with ``read_roster_csv``.
    """
    (roster.select("player_id", "player_name").write.mode("overwrite")
           .option("header", "false")
           .option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false")
           .option("quoteAll", "true")
           .option("nullValue", "\\N")
           .option("escape", '"')
           .csv(path))


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema("player_id string, player_name string")
                 .option("header", "false").option("multiLine", "true")
                 .option("nullValue", "\\N").option("emptyValue", "")
                 .option("escape", '"')
                 .option("ignoreLeadingWhiteSpace", "false")
                 .option("ignoreTrailingWhiteSpace", "false")
                 .csv(path))


def extract_squad_roster(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Roster job: extract, write the CSV folder, and return the roster exactly as extracted."""
    roster = squad_roster(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    write_roster_csv(roster, out_path)
    return roster


def squad_roster_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster job writing to a folder for this input under the session's shared folder."""
    out = os.path.join(job_folder(spark, f"squad_roster-{input_mark(tables_dir)}", fresh=False), "roster_csv")
    return extract_squad_roster(spark, tables_dir, out)


def latest_usable_innings_pages(pages: DataFrame, kind: str) -> DataFrame:
    """The latest fetch of each address of one innings kind, where it is usable.

    It is chosen on the small columns only, and outdated pages are dropped before any
    is parsed; Spark broadcasts the chosen ids where they are few.
    """
    of_kind = pages.where(F.col("url").contains(f"type={kind}"))
    chosen = latest_fetch(of_kind.select("url", "page_id", "fetched_at", "status")) \
        .where(F.col("status") == 200).select("page_id")
    return usable(of_kind).join(chosen, "page_id", "left_semi")


def page_rate_trend(pages: DataFrame, kind: str, header: str, out_name: str) -> DataFrame:
    """Mean rate per player id and year from the innings table of the latest usable pages."""
    rows = extract_table_columns(latest_usable_innings_pages(pages, kind), {"rate": header, "start_date": "Start Date"},
                                 INNINGS_TABLE_INDEX, keep=["page_id", "url"])
    values = rows.select(player_id_from_url("url").alias("player_id"),
                         year_from_date("start_date").alias("year"),
                         dash_zero_number("rate").alias("rate"))
    return (values.where(F.col("year").isNotNull())
                  .groupBy("player_id", "year")
                  .agg(exact_mean(F.col("rate")).alias(out_name)))


def page_strike_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean strike rate per player and year from stored batting innings pages."""
    return page_rate_trend(read_table(spark, tables_dir, "innings_pages"), "batting", "SR",
                           "mean_strike_rate")


def page_economy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean economy rate per player and year from stored bowling innings pages."""
    return page_rate_trend(read_table(spark, tables_dir, "innings_pages"), "bowling", "Econ",
                           "mean_economy")


def squad_form_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each squad's mean strike rate and economy by year, from crawled pages alone.

    A squad is the player list of its page's latest fetch, if that is usable. Every player
    weighs the same in a year, however many innings they had; ``batters`` and ``bowlers``
    count those with a figure, ``squad_size`` all players listed.
    """
    fetches = read_table(spark, tables_dir, "squad_pages")
    chosen = latest_fetch(fetches.select("url", "page_id", "fetched_at", "status")).select("page_id")
    links = extract_links(usable(fetches).join(chosen, "page_id", "left_semi"), keep=["url"])
    squads = (links.groupBy("url").agg(F.collect_set("player_id").alias("players"))  # one page's players
              .select("url", F.size("players").cast("bigint").alias("squad_size"), F.explode("players").alias("player_id")))
    form = page_strike_rate_trend(spark, tables_dir).join(page_economy_trend(spark, tables_dir),
                                                          ["player_id", "year"], "full_outer")
    return (squads.join(form, "player_id").groupBy("url", "year")
            .agg(F.first("squad_size").alias("squad_size"),
                 F.count("mean_strike_rate").alias("batters"), F.avg("mean_strike_rate").alias("mean_strike_rate"),
                 F.count("mean_economy").alias("bowlers"), F.avg("mean_economy").alias("mean_economy")))


def membership_periods(fetches: DataFrame) -> DataFrame:
    """From when to when each squad page listed each player, from its usable fetches.

    A stay is an unbroken run of fetches of one address that all list the player; the first
    fetch without the player ends it, and a later one that has them again starts another.
    Fetches are put in order by their small columns; pages are parsed where they are read.
    """
    by_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    ordered = usable(fetches).select("url", "page_id", "fetched_at").select(
        "*", F.row_number().over(by_time).alias("number"), F.lead("fetched_at").over(by_time).alias("next_fetch"))
    listed = (extract_links(usable(fetches)).groupBy("page_id", "player_id")
              .agg(F.max_by("link_text", "position").alias("player_name")))
    # within a stay, the fetch's number and the player's own count of fetches rise together
    own = F.row_number().over(Window.partitionBy("url", "player_id").orderBy("number"))
    stays = listed.join(ordered, "page_id").withColumn("stay", F.col("number") - own)
    return (stays.groupBy("url", "player_id", "stay")
            .agg(F.min_by("page_id", "number").alias("first_page_id"), F.max_by("player_name", "number").alias("player_name"),
                 F.min("fetched_at").alias("valid_from"), F.max_by("next_fetch", "number").alias("valid_to"),
                 F.count(F.lit(1)).alias("fetches"))
            .drop("stay"))


def squad_membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each squad page listed each player."""
    return membership_periods(read_table(spark, tables_dir, "squad_pages"))


def innings_files_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled innings pages written as the two folders of per-player CSV files, and loaded from there.

    Every run writes its files beside the earlier ones and puts them in their place once all
    are there (``storage.current_version`` finds them), so readers never see half a crawl.
    One row per innings line, with all cells as text.
    """
    folder = new_version(job_folder(spark, f"innings_files-{input_mark(tables_dir)}", fresh=False))
    fetches = read_table(spark, tables_dir, "innings_pages").withColumn("player_id", player_id_from_url("url"))
    loaded = []
    for kind in ("batting", "bowling"):
        of_kind = fetches.where(F.col("player_id").isNotNull() & F.col("url").contains(f"type={kind}"))
        chosen = latest_fetch(of_kind.select("player_id", "page_id", "fetched_at", "status"), ["player_id"])
        pages = usable(of_kind).join(chosen.select("page_id"), "page_id", "left_semi")
        write_innings_files(pages, f"{folder}/{kind}", kind, INNINGS_TABLE_INDEX)
    publish(spark, folder)
    for kind in ("batting", "bowling"):
        lines = read_innings_csv(spark, f"{folder}/{kind}", kind)
        loaded.append(lines.select(F.lit(kind).alias("discipline"),
                                   F.regexp_extract("file_name", r"^([0-9]+)_", 1).alias("player_id"),
                                   F.col("seq").alias("line"), *lines.columns[2:-1]))
    both = loaded[0].unionByName(loaded[1], allowMissingColumns=True)
    return both.select("discipline", "player_id", "line", "runs", "mins", "bf", "fours", "sixes", "sr", "overs", "mdns",
                       "wkts", "econ", "pos", "dismissal", "inns", "opposition", "ground", "start_date", "match_ref")


def innings_table_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of the innings table of every usable innings page fetch, named by header."""
    pages = usable(read_table(spark, tables_dir, "innings_pages"))
    return extract_table_cells(pages, INNINGS_TABLE_INDEX)


def latest_page_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest fetch of every crawled address, per kind of page, and whether it can be parsed."""
    def one(name: str, kind: str) -> DataFrame:
        pages = read_table(spark, tables_dir, name).select(
            F.lit(kind).alias("kind"), "url", "page_id", "fetched_at", "status",
            ((F.col("status") == 200) & F.col("html").isNotNull()).alias("ok"))
        order = F.struct("fetched_at", "page_id")
        chosen = F.max_by(F.struct("page_id", "fetched_at", "status", "ok"), order)
        return (pages.groupBy("kind", "url")
                     .agg(chosen.alias("c"), F.count(F.lit(1)).alias("fetches"))
                     .select("kind", "url", "c.page_id", "c.fetched_at", "c.status",
                             F.col("c.ok").alias("usable"), "fetches"))

    return one("squad_pages", "squad").unionByName(one("innings_pages", "innings"))


def squad_page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every roster player, whether a usable batting and a bowling innings page exist.

    Innings page addresses are reduced to one row per player id with two flags
    (a combined aggregate), then matched to the roster with an outer join that
    keeps every roster player.
    """
    roster = squad_roster(spark, tables_dir)
    pages = usable(read_table(spark, tables_dir, "innings_pages")).select("url")
    ids = F.explode(F.array_distinct(F.regexp_extract_all("url", F.lit("/player/([^/]+)/"), 1)))
    crawled = pages.select(ids.alias("player_id"),
                           F.col("url").contains("type=batting").alias("bat"),
                           F.col("url").contains("type=bowling").alias("bowl")) \
                   .groupBy("player_id").agg(F.max("bat").alias("bat"), F.max("bowl").alias("bowl"))
    joined = roster.join(crawled, "player_id", "left")
    return joined.select("player_id", "player_name",
                         F.coalesce("bat", F.lit(False)).alias("has_batting_page"),
                         F.coalesce("bowl", F.lit(False)).alias("has_bowling_page"))


def innings_pages_to_crawl(spark: SparkSession, tables_dir: str,
                           base: str = "https://stats.crease-stats.test/player/") -> DataFrame:
    """Addresses of the innings pages that no usable fetch covers yet, one per player and discipline.

    ``attempts`` counts the fetches of exactly this address, all of them failed.
    """
    asked = F.inline(F.array(*(F.struct(F.lit(kind).alias("discipline"), F.col(f"has_{kind}_page").alias("there"))
                               for kind in ("batting", "bowling"))))
    missing = (squad_page_coverage(spark, tables_dir).select("player_id", asked).where(~F.col("there"))
               .select("player_id", "discipline", innings_url(base, "player_id", F.col("discipline")).alias("url")))
    fetched = read_table(spark, tables_dir, "innings_pages").groupBy("url").agg(F.count(F.lit(1)).alias("attempts"))
    return missing.join(fetched, "url", "left").select("player_id", "discipline", "url",
                                                       F.coalesce("attempts", F.lit(0)).alias("attempts"))
