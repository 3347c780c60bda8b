"""Tests for the query plan properties required to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when, xxhash64

from scorebook.catalog import QUERIES
from scorebook.operators import effects, joins
from scorebook.operators.components import connected_components
from scorebook.operators.joins import (
    BROADCAST_LIMIT_CONF,
    PartitionedRows,
    broadcast_if_small,
    null_safe_anti_join,
)
from scorebook.operators.reconcile import reconcile_rows
from scorebook.plans.reports.pitches import filter_by_date_range
from scorebook.session import temporary_settings
from scorebook.sources.control_pages import get_latest_fetches
from scorebook.sources.dataset import read_table
from scorebook.sources.injury_reports import get_announced_payloads
from scorebook.storage import scratch
from tests.support import assert_same_rows, build_table_df, create_df, values


def get_query_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def hot_rows(spark, without_broadcasts):
    """Yield a skewed DataFrame (a third of the rows share one key) with AQE size thresholds lowered to 16 KB."""
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with temporary_settings(spark, skew_settings):
        key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
        yield spark.range(60_000, numPartitions=8).select(
            key.alias("key"), xxhash64("id").alias("value")
        )


def test_filters_and_projections_are_pushed_down(spark, sample_dir):
    plan = get_query_plan(QUERIES["reconcile_batter_counts"](spark, sample_dir))
    assert (
        "EqualTo(game_type,R)" in plan and "GreaterThanOrEqual(game_year,2023)" in plan
    )
    assert (
        "struct<game_year:bigint,game_type:string,batter:bigint,description:string,events:string>"
        in plan
    )


def test_announced_version_filter_is_pushed_down(spark, sample_dir):
    payloads, tokens = (
        read_table(spark, sample_dir, name)
        for name in ("injury_payloads", "injury_tokens")
    )
    assert "EqualTo(loaddate,2024-09-02T" in get_query_plan(
        get_announced_payloads(payloads, tokens, date(2024, 9, 2))
    )


def test_date_range_filter_prunes_partitions(spark, warehouse):
    warehouse.pitches.append(
        build_table_df(spark, "pitches", {}, {"game_date": date(2023, 1, 1)})
    )
    plan = get_query_plan(
        filter_by_date_range(
            warehouse.pitches.read(), date(2024, 1, 1), date(2024, 12, 31)
        )
    )
    assert re.search(r"PartitionFilters: .*game_date#\d+ >= 2024-01-01", plan)


@pytest.mark.parametrize(
    "name", ["pitch_file_admission", "parse_injury_dates", "control_page_health"]
)
def test_raw_text_is_parsed_without_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Python|Pandas|Arrow", get_query_plan(QUERIES[name](spark, sample_dir))
    )


def test_hit_leaders_apply_rank_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"rank\(hits#\d+L\), 10, Partial",
        get_query_plan(QUERIES["season_hit_leaders"](spark, sample_dir)),
    )


def test_overall_estimate_reuses_yearly_sketches(spark, sample_dir):
    estimates = QUERIES["approx_season_cardinalities"](spark, sample_dir)
    estimates.collect()
    assert "ReusedExchange" in get_query_plan(estimates)


@pytest.mark.parametrize("width, is_broadcast", [(10, True), (1000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(spark, width, is_broadcast):
    lookup = spark.range(100).withColumn("text", repeat(lit("x"), width))
    with temporary_settings(spark, {BROADCAST_LIMIT_CONF: "10000"}):
        assert (
            "BroadcastHashJoin"
            in get_query_plan(spark.range(9).join(broadcast_if_small(lookup), "id"))
        ) == is_broadcast


def test_uses_skew_join_when_keys_exceed_broadcast_limit(spark, hot_rows):
    keys = broadcast_if_small(spark.range(59_990).toDF("key"))
    source = broadcast_if_small(
        spark.range(9).selectExpr("id", "id AS key", "id AS value")
    )
    for joined in (
        null_safe_anti_join(hot_rows, keys),
        reconcile_rows(source, hot_rows, ["key"], ["value"], "id"),
    ):
        joined.collect()
        assert "skew=true" in get_query_plan(joined)


def capture_query_plans(monkeypatch, module, function_name):
    """Patch a module function and return a list that collects the final plan of each input DataFrame."""
    plans = []
    original = getattr(module, function_name)

    def record_plan(df, *args):
        df.toArrow()
        plans.append(get_query_plan(df))
        return original(df.select("*"), *args)

    monkeypatch.setattr(module, function_name, record_plan)
    return plans


def test_connected_components_uses_skew_join_without_python_udfs(hot_rows, monkeypatch):
    plans = capture_query_plans(monkeypatch, scratch, "_through_files")
    assert (
        connected_components(hot_rows, [], "key", "value").agg(F.max("size")).first()[0]
        == 20_001
    )
    assert any("skew=true" in plan for plan in plans) and not re.search(
        "Python|InArrow", "".join(plans)
    )


def test_crossed_effects_balances_skewed_key_across_partitions(hot_rows, monkeypatch):
    join_results = []
    original_join = PartitionedRows.join
    monkeypatch.setattr(
        PartitionedRows,
        "join",
        lambda *args: join_results.append(original_join(*args)) or join_results[-1],
    )
    rates = effects.fit_crossed_effects(hot_rows, "key", "value", col("value") > 0, 100)
    assert rates.count() == 100_001 and len(join_results) > 2
    for joined in join_results[-2:]:
        partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
        assert (
            sum(partition_sizes) == 60_000 and max(partition_sizes) < 1.5 * 60_000 / 8
        )


def test_partitioned_rows_are_joined_without_extra_shuffle_or_sort(spark, hot_rows):
    tags = [(0, "hot"), (0, "twice"), (1, "cold"), (3, "absent"), (None, "null")]
    lookup = create_df(spark, tags, "key long, tag string")
    joined = PartitionedRows(hot_rows, "key", spread_by="value").join(lookup)
    assert re.findall(
        r"^\(\d+\) (Exchange|Sort)$", get_query_plan(joined), re.MULTILINE
    ) == ["Exchange", "Sort"]
    assert not re.search(r"\) Exchange\nInput.*value", get_query_plan(joined))
    assert_same_rows(joined, hot_rows.join(lookup, "key"))
    assert (
        PartitionedRows(hot_rows.limit(0), "key", spread_by="value")
        .join(lookup)
        .isEmpty()
    )


def test_latest_fetches_are_filtered_to_requested_season(spark):
    fetches = [
        ("a", 2023, "old"),
        ("a", 2023, None),
        ("b", 2023, "old"),
        ("b", 2024, "moved"),
        ("c", 2022, "other"),
    ]
    pages = build_table_df(
        spark,
        "leader_pages",
        *[dict(zip(("url", "season", "html"), fetch)) for fetch in fetches],
    )
    assert values(get_latest_fetches(pages, 2023), "page_id", "html") == [(2, None)]


def test_latest_fetch_selection_prunes_html_column(spark, sample_dir, monkeypatch):
    plans = capture_query_plans(monkeypatch, joins, "checkpoint")
    latest_fetches = get_latest_fetches(
        read_table(spark, sample_dir, "leader_pages"), 2023
    )
    assert "html" not in plans[0] and "EqualTo(season,2023)" in get_query_plan(
        latest_fetches
    )


def test_skewed_partition_is_written_by_multiple_tasks(warehouse, hot_rows):
    table = warehouse.table("hot", partition_by="key")
    table.append(hot_rows.where("key < 3"))
    assert len(table.read([0]).inputFiles()) > 1 == len(table.read([1]).inputFiles())
