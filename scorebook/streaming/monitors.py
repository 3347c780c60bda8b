"""Streaming data quality checks for the pitch feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    window,
)

from scorebook.baseball import BATTER_METRICS, PITCH_KEY, has_complete_key
from scorebook.operators.keys import duplicate_keys
from scorebook.operators.reconcile import mismatched_metrics
from scorebook.plans.audits.feed import LOAD_DELAY_DAYS
from scorebook.plans.reports.batting import compute_season_counts
from scorebook.sources.feed import game_day, with_game_day
from scorebook.storage.merge import replace_keys
from scorebook.storage.scratch import scratch_tables
from scorebook.storage.table import Batch, Table
from scorebook.streaming.runner import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    run_available_now,
)
from scorebook.warehouse import Warehouse


def get_alert_table(warehouse: Warehouse) -> Table:
    return warehouse.table("duplicate_alerts", partition_by="first_landed_on")


def raise_duplicate_alerts(warehouse: Warehouse, feed: DataFrame) -> None:
    """Maintain one alert per duplicate pitch key, with its running occurrence count.

    Spark keeps a count per key in state and emits only the updated counts. These are totals rather than
    increments, so batch writes are idempotent.
    """
    landing_aggs = [
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    ]
    alerts = duplicate_keys(feed, PITCH_KEY, *landing_aggs)
    alerts = alerts.withColumn("first_landed_on", col("first_landed").cast("date"))
    table = get_alert_table(warehouse)
    table.create(alerts.schema)

    def upsert_alerts(updates_df: DataFrame, _: Batch) -> None:
        # A stateful stream's session has adaptive execution disabled, but the merge needs it to split skewed dates.
        with scratch_tables(warehouse.spark) as materialize:
            updates_df = materialize(updates_df)
            replace_keys(table, updates_df.select(*PITCH_KEY), updates_df)

    run_available_now(
        alerts, table, "duplicate_alerts", upsert_alerts, "update", LARGE_STATE_SETTINGS
    )


def monitor_landings(table: Table, feed: DataFrame) -> None:
    """Maintain counts of total, late and incomplete-key rows per landing hour. The state is one row per hour."""
    is_late = datediff(col("landed_at").cast("date"), game_day()) > LOAD_DELAY_DAYS
    hourly_stats = feed.groupBy(window("landed_at", "1 hour")).agg(
        col("window.start").alias("window_start"),
        count("*").alias("row_count"),
        count_if(is_late).alias("late_rows"),
        count_if(~has_complete_key()).alias("incomplete_rows"),
        F.min(game_day()).alias("oldest_game_date"),
    )
    hourly_stats = hourly_stats.drop("window")
    table.create(hourly_stats.schema)
    run_available_now(
        hourly_stats,
        table,
        "landing_volume",
        lambda batch_df, _: table.overwrite(batch_df),
        "complete",
        SMALL_STATE_SETTINGS,
    )


class StreamingBatterCounts:
    """Incrementally maintains a season's batter counts and reconciles them with leaderboard control totals."""

    def __init__(self, warehouse: Warehouse, season: int):
        self.season = season
        self.table = warehouse.table(f"live_batter_counts_{season}")
        self._counted_days = warehouse.table(f"live_batter_counts_{season}_start_days")

    def start_from(self, pitches: DataFrame, leaderboards: DataFrame) -> None:
        """Initialize counts from stored pitches once, recording their dates so the feed doesn't double-count them."""
        if not self.table.exists():
            self._counted_days.overwrite(pitches.select("game_date").distinct())
            self._store(self._actual(pitches), self._control(leaderboards))

    def compare_with(self, leaderboards: DataFrame) -> None:
        """Refresh the control totals from newer leaderboards, preserving the actual counts."""
        self._store(
            self.table.read().drop(*_suffix_metric_names("control").values()),
            self._control(leaderboards),
        )

    def follow(self, feed: DataFrame) -> None:
        """Add feed counts for dates outside the initial load. Each batch writes one row per player, with no recount."""

        def add_batch_counts(pitches: DataFrame, batch: Batch) -> None:
            self._store(self.table.read(), self._actual(pitches), batch)

        # Safe to broadcast: at most one row per calendar day.
        counted_days = broadcast(self._counted_days.read())
        run_available_now(
            with_game_day(feed).join(counted_days, "game_date", "left_anti"),
            self.table,
            "new_days",
            add_batch_counts,
        )

    def _actual(self, pitches: DataFrame) -> DataFrame:
        season_pitches = pitches.filter(
            (col("game_year") == self.season) & col("batter").isNotNull()
        )
        return compute_season_counts(season_pitches).withColumnsRenamed(
            _suffix_metric_names("actual")
        )

    def _control(self, leaderboards: DataFrame) -> DataFrame:
        return leaderboards.filter(col("season") == self.season).withColumnsRenamed(
            _suffix_metric_names("control")
        )

    def _store(
        self, base_counts: DataFrame, new_counts: DataFrame, batch: Batch | None = None
    ) -> None:
        metric_columns = [
            *_suffix_metric_names("control").values(),
            *_suffix_metric_names("actual").values(),
        ]
        totals = (
            base_counts.unionByName(new_counts, allowMissingColumns=True)
            .groupBy("player_id")
            .agg(
                *[coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns]
            )
        )
        self.table.overwrite(
            totals.withColumn("diff", mismatched_metrics(BATTER_METRICS)), batch
        )


def _suffix_metric_names(suffix: str) -> dict[str, str]:
    return {metric: f"{metric}_{suffix}" for metric in BATTER_METRICS}
