"""The data quality gate that tables must pass after every load: three built-in checks plus any custom checks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorebook.baseball import FIRST_AUDITED_SEASON, TABLE_KEYS
from scorebook.functions.seasons import sample_audit_season
from scorebook.operators.checks import Check, verdicts
from scorebook.operators.keys import count_duplicate_keys
from scorebook.plans.audits import controls
from scorebook.session import run_concurrently
from scorebook.warehouse import Warehouse


class CustomCheck(NamedTuple):
    """A user-defined check on one table. ``find`` takes all audited tables by name and returns the failing rows."""

    name: str
    table_name: str
    find: Callable[[Mapping[str, DataFrame]], DataFrame]


@dataclass(frozen=True)
class AuditRegistry:
    """Additional ``tables``, unique ``keys`` and custom ``checks`` to include in the quality gate."""

    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    checks: Sequence[CustomCheck] = ()

    def __post_init__(self):
        check_names = [
            "duplicate_keys",
            "year_counts",
            "batter_counts",
            *(check.name for check in self.checks),
        ]
        if len(set(check_names)) < len(check_names) or not all(
            map(str.isidentifier, check_names)
        ):
            raise ValueError(
                "each check needs a plain name of its own, which its report takes"
            )
        if unknown_tables := set(self.keys) - {*TABLE_KEYS, *self.tables}:
            raise ValueError(
                f"keys are given for unknown tables: {', '.join(sorted(unknown_tables))}"
            )


EMPTY_REGISTRY = AuditRegistry()


def run_quality_gate(
    warehouse: Warehouse,
    pitches_df: DataFrame,
    injuries_df: DataFrame,
    total_pages_df: DataFrame,
    leader_pages_df: DataFrame,
    season: int,
    registry: AuditRegistry = EMPTY_REGISTRY,
    summarize: Callable[[Sequence[Check]], DataFrame] = verdicts,
) -> DataFrame:
    """Run all checks, even if some fail, and return a summary of the results (one row per check by default).

    Each check's detail rows are published as a warehouse report named after the check.
    """
    tables = {**registry.tables, "pitches": pitches_df, "injuries": injuries_df}

    def publish_check(
        name: str,
        details_df: DataFrame,
        message: str,
        table_name: str | None = "pitches",
    ) -> Check:
        return Check(name, warehouse.publish(name, details_df), message, table_name)

    def check_duplicate_keys() -> Check:
        details_df = count_duplicate_keys(tables, {**TABLE_KEYS, **registry.keys})
        return publish_check(
            "duplicate_keys",
            details_df,
            "At least one table holds a key more than once.",
            table_name=None,
        )

    def check_year_counts() -> Check:
        details_df = controls.compare_years(
            pitches_df, controls.extract_latest_totals(warehouse, total_pages_df)
        )
        return publish_check(
            "year_counts",
            details_df,
            "The stored pitches of some year don't add up to its published total.",
        )

    def check_batter_counts() -> Check:
        leaderboard_df = controls.extract_latest_leaderboards(
            warehouse, leader_pages_df, season
        )
        details_df = controls.find_batter_mismatches(pitches_df, leaderboard_df, season)
        return publish_check(
            "batter_counts",
            details_df,
            f"Some batters' counts of {season} differ from the leaderboards.",
        )

    def run_custom_check(check: CustomCheck) -> Check:
        details_df = check.find(tables).withColumn("passed", lit(False))
        return publish_check(
            check.name,
            details_df,
            f"The check {check.name} found faults.",
            check.table_name,
        )

    custom_checks = [partial(run_custom_check, check) for check in registry.checks]
    return summarize(
        run_concurrently(
            warehouse.spark,
            check_duplicate_keys,
            check_year_counts,
            check_batter_counts,
            *custom_checks,
        )
    )


def select_audit_season(spark: SparkSession, run_date: date, seed: int = 0) -> int:
    """Sample the season to audit when none is specified. Successive daily runs eventually cover every season."""
    season = (
        spark.range(1)
        .select(sample_audit_season(lit(run_date), FIRST_AUDITED_SEASON, seed))
        .first()[0]
    )
    if season is None:
        raise ValueError(f"no season can be audited yet on {run_date}")
    return season
