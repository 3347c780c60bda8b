"""Parse a publisher's web pages into independent control totals for the pitch table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    explode,
    forall,
    get,
    lit,
    map_filter,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from scorebook.baseball import BATTER_METRICS
from scorebook.functions.columns import evaluate_once
from scorebook.functions.html_text import first_table
from scorebook.functions.json_text import json_objects, extract_script_array
from scorebook.functions.parsing import (
    is_number,
    parse_grouped_digits,
    parse_whole_number,
)
from scorebook.operators.joins import broadcast_if_small
from scorebook.sources.dataset import repartition_for_parsing

# Ordering columns for the fetches of a URL; the highest values identify the latest fetch.
FETCH_ORDER = ("fetched_at", "page_id")


def get_latest_fetches(pages: DataFrame, season: int | None = None) -> DataFrame:
    """Return the latest fetch per URL, even if it failed, so that stale data never masks missing data.

    Fetches are selected using only metadata columns and then filtered to ``season``, if given, to
    avoid shuffling or parsing the HTML of any other page.
    """
    season_filter = lit(True) if season is None else col("season") == season
    latest_fetches = pages.groupBy("url").agg(
        F.max(struct(*FETCH_ORDER, season_filter.alias("is_wanted"))).alias("fetch")
    )
    page_ids = broadcast_if_small(
        latest_fetches.filter("fetch.is_wanted").select("fetch.page_id")
    )
    return repartition_for_parsing(
        pages.filter(season_filter).join(page_ids, "page_id", "left_semi"), pages
    )


def parse_total_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``content``, the Year and Pitches values from each row of the first HTML table.

    ``content`` is null if the page is unreadable, meaning that either column is missing.
    """
    return pages.withColumn(
        "content", evaluate_once(first_table(col("html")), _parse_totals_table)
    ).drop("html")


def parse_leader_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``content``, one map per entry in the page's ``var data`` array.

    ``content`` is null if the page is unreadable: the array is missing, or an entry lacks an
    integer ``player_id`` or has a non-numeric field other than ``player_name``.
    """
    entries = json_objects(extract_script_array(col("html"), "data"))
    content = evaluate_once(
        entries,
        lambda leaderboard: when(forall(leaderboard, _is_valid_entry), leaderboard),
    )
    return pages.withColumn("content", content).drop("html")


def is_readable() -> Column:
    """Return whether a page parsed successfully. A page with no data rows still counts as readable."""
    return col("content").isNotNull()


def explode_year_totals(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed totals pages, dropping rows without a year or pitch count, such as summary rows and dashes."""
    exploded_df = parsed_pages.select("page_id", "team", _posexplode_content("row"))
    return exploded_df.select(
        "page_id",
        _one_based_position().alias("row_index"),
        "team",
        "row.year",
        "row.pitches",
    ).filter(col("year").isNotNull() & col("pitches").isNotNull())


def explode_leaderboard_entries(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per leaderboard entry, with the metrics that can be recomputed from the pitch table."""
    return _explode_entries(parsed_pages).select(
        "page_id",
        "entry_index",
        "team",
        "season",
        "player_id",
        col("entry")["player_name"].alias("player_name"),
        *[
            col("entry")[metric].try_cast("double").alias(metric)
            for metric in BATTER_METRICS
        ],
    )


def explode_leaderboard_metrics(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per leaderboard entry and metric, including every metric present."""
    return (
        _explode_entries(parsed_pages)
        .select(
            "page_id",
            "entry_index",
            "season",
            "player_id",
            explode("entry").alias("metric", "text"),
        )
        .filter(~col("metric").isin("player_id", "player_name"))
        .withColumn("value", col("text").try_cast("double"))
        .select("page_id", "entry_index", "metric", "season", "player_id", "value")
    )


def _parse_totals_table(table: Column) -> Column:
    header = get(table, 0)

    def parse_cell(row: Column, column_name: str) -> Column:
        return parse_grouped_digits(
            get(row, array_position(header, column_name).cast("int") - 1)
        )

    rows = transform(
        F.filter(table, lambda _, index: index > 0),
        lambda row: struct(
            parse_cell(row, "Year").alias("year"),
            parse_cell(row, "Pitches").alias("pitches"),
        ),
    )
    return when(
        array_contains(header, "Year") & array_contains(header, "Pitches"), rows
    )


def _is_valid_entry(entry: Column) -> Column:
    invalid_fields = map_filter(
        entry, lambda name, value: (name != "player_name") & ~is_number(value)
    )
    return parse_whole_number(entry["player_id"]).isNotNull() & (
        size(invalid_fields) == 0
    )


def _explode_entries(parsed_pages: DataFrame) -> DataFrame:
    entries = parsed_pages.select(
        "page_id", "team", "season", _posexplode_content("entry")
    ).filter(col("entry").isNotNull())
    player_id = parse_whole_number(col("entry")["player_id"])
    return entries.withColumns(
        {"entry_index": _one_based_position(), "player_id": player_id}
    )


def _posexplode_content(output_col: str) -> Column:
    # With a plain posexplode, Spark infers filters that would parse every page two more times.
    return posexplode_outer("content").alias("offset", output_col)


def _one_based_position() -> Column:
    return col("offset").cast("bigint") + 1
