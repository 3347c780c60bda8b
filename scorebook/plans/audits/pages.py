"""Monitoring of the publisher's pages for unreadable fetches and revised counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from scorebook.operators.sequences import with_previous_row
from scorebook.sources.control_pages import (
    FETCH_ORDER,
    is_readable,
    explode_leaderboard_entries,
    parse_leader_pages,
)
from scorebook.storage.scratch import checkpoint


def summarize_page_health(parsed_pages_df: DataFrame, source: str) -> DataFrame:
    """Return each URL's total and unreadable fetch counts, latest fetch status and last readable fetch time."""
    latest_fetch = F.max(struct(*FETCH_ORDER, "readable"))
    return (
        parsed_pages_df.withColumn("readable", is_readable())
        .groupBy(lit(source).alias("source"), "url")
        .agg(
            count("*").alias("fetches"),
            count_if(~col("readable")).alias("unreadable_fetches"),
            latest_fetch["page_id"].alias("latest_page_id"),
            latest_fetch["readable"].alias("latest_readable"),
            F.max(when(col("readable"), col("fetched_at"))).alias("last_readable_at"),
        )
    )


def find_revised_counts(leader_pages_df: DataFrame) -> DataFrame:
    """Return the players whose counts changed between consecutive readable fetches of a leaderboard URL.

    Each page's entries join to at most two comparisons: once as the current page and once as the previous.
    """
    pages_df = checkpoint(parse_leader_pages(leader_pages_df)).filter(is_readable())
    page_pairs_df = (
        with_previous_row(
            pages_df.select("url", "season", *FETCH_ORDER), ["url"], FETCH_ORDER
        )
        .filter(col("previous").isNotNull())
        .select("page_id", col("previous.page_id").alias("previous_page_id"), "season")
        .withColumn("side", explode(array("page_id", "previous_page_id")))
    )
    leaderboard_df = explode_leaderboard_entries(pages_df).select(
        col("page_id").alias("side"), "player_id", "b_hit_into_play", "hit"
    )
    return (
        leaderboard_df.join(page_pairs_df, "side")
        .groupBy("page_id", "player_id", "previous_page_id", "season")
        .agg(
            _metric_delta("b_hit_into_play").alias("in_play_change"),
            _metric_delta("hit").alias("hit_change"),
        )
        .filter((col("in_play_change") != 0) | (col("hit_change") != 0))
    )


def _metric_delta(metric: str) -> Column:
    current_total, previous_total = (
        coalesce(F.sum(when(col("side") == col(page_id_col), col(metric))), lit(0.0))
        for page_id_col in ("page_id", "previous_page_id")
    )
    return current_total - previous_total
