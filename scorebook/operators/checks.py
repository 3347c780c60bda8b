"""Evaluate data quality rules and summarise audit reports as pass/fail results."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    format_string,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

_SUMMARY_TEMPLATE = "%d out of %d tests passed."


@dataclass(frozen=True)
class Check:
    """An audit report with a boolean ``passed`` column, and the message to show if any row fails.

    A multi-table check has no ``table_name``. Its report has one row per ``table_name`` instead,
    with the failure count in a column named after the check.
    """

    name: str
    report: DataFrame
    message: str
    table_name: str | None = None


def failing_rows(report_df: DataFrame) -> DataFrame:
    """Return the report rows where ``passed`` is false or null."""
    return report_df.filter(_fails(col("passed")))


def verdicts(checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check, each with the overall ``summary``. An empty report passes."""
    row_count = count("*")
    result_dfs = [
        failing_rows(check.report).agg(
            lit(position).alias("position"),
            lit(check.name).alias("check_name"),
            row_count.alias("failing_rows"),
            (row_count == 0).alias("passed"),
            when(row_count > 0, check.message).alias("message"),
        )
        for position, check in enumerate(checks)
    ]
    suite_df = reduce(DataFrame.unionByName, result_dfs).agg(
        sort_array(collect_list(struct("*"))).alias("verdicts"),
        format_string(_SUMMARY_TEMPLATE, count_if("passed"), row_count).alias(
            "summary"
        ),
    )
    return suite_df.select(inline("verdicts"), "summary").drop("position")


def verdicts_by_table(checks: Sequence[Check]) -> DataFrame:
    """Return the ``failures`` per check and table, with a ``summary`` counting checks that passed on every table."""

    def count_failures(check: Check) -> DataFrame:
        check_name = lit(check.name).alias("check_name")
        if check.table_name is None:
            return check.report.select(
                check_name, "table_name", col(check.name).alias("failures")
            )
        agg_exprs = [
            lit(check.table_name).alias("table_name"),
            count("*").alias("failures"),
        ]
        return failing_rows(check.report).agg(check_name, *agg_exprs)

    results_df = reduce(DataFrame.union, map(count_failures, checks)).withColumn(
        "passed", col("failures") == 0
    )
    failed_check_count = size(collect_set(when(~col("passed"), col("check_name"))))
    summary = format_string(
        _SUMMARY_TEMPLATE, len(checks) - failed_check_count, lit(len(checks))
    )
    suite_df = results_df.agg(
        sort_array(collect_list(struct("*"))).alias("verdicts"),
        summary.alias("summary"),
    )
    return suite_df.select(inline("verdicts"), "summary")


def audit_rules(
    df: DataFrame, group_cols: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Count the rows where each rule is false or null in a single scan, returning one row per group and rule."""
    rule_results = [
        struct(
            lit(name).alias("rule"), count_if(_fails(condition)).alias("failing_rows")
        )
        for name, condition in rules.items()
    ]
    return (
        df.groupBy(*group_cols)
        .agg(count("*").alias("row_count"), array(*rule_results).alias("outcomes"))
        .select(*group_cols, "row_count", inline("outcomes"))
        .select(
            *group_cols,
            "rule",
            "row_count",
            "failing_rows",
            (col("failing_rows") == 0).alias("passed")
        )
    )


def _fails(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
