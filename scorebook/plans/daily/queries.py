"""Run the daily pipeline on a data directory. Writes go to a new scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans.daily.run import Landed, run_daily_pipeline
from scorebook.plans.defaults import CURRENT_SEASON, RUN_DATE
from scorebook.warehouse import Warehouse


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Load pitches and injuries, then run the three audits on the stored tables.

    Returns one row per step, even if a step failed; the CLI reports failures through its exit code.
    """
    warehouse = Warehouse.scratch(spark).with_pitches(data_dir).with_injuries(data_dir)
    return run_daily_pipeline(
        warehouse, Landed.in_folder(spark, data_dir), run_date, season
    )
