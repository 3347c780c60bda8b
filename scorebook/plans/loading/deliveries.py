"""Audit feed deliveries before writing, so that invalid data never reaches the pitch table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from scorebook.baseball import PITCH_KEY, has_complete_key
from scorebook.functions.columns import concat_matching_names
from scorebook.operators.joins import (
    broadcast_if_small,
    broadcast_materialized_if_small,
)
from scorebook.operators.schema import sanitize_columns
from scorebook.session import run_concurrently
from scorebook.sources.feed import with_game_day
from scorebook.storage.merge import (
    insert_new_keys,
    find_matching_partitions,
    replace_keys,
)
from scorebook.storage.scratch import checkpoint
from scorebook.warehouse import Warehouse

DELIVERY_KEY = ["game_pk", "landed_at"]
_ROW_KEY = ["game_pk", "feed_id"]


def audit_deliveries(feed: DataFrame) -> DataFrame:
    """Return one row per delivery, with ``published`` set to true if all its keys are complete and unique."""
    return (
        feed.groupBy("landed_at", *PITCH_KEY)
        .agg(count("*").alias("copies"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(when(has_complete_key(), 0).otherwise(col("copies"))).alias(
                "incomplete_rows"
            ),
            count_if(col("copies") > 1).alias("duplicate_keys"),
        )
        .withColumn(
            "published", (col("incomplete_rows") == 0) & (col("duplicate_keys") == 0)
        )
    )


def publish_deliveries(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Write valid deliveries to ``published_pitches``, quarantine invalid ones in full, and return the audit results.

    Writes are idempotent per ``feed_id``. Each delivery is audited together with any of its rows
    stored by earlier runs. If a late-arriving row invalidates a published delivery, the whole delivery
    is moved to quarantine; if that run is interrupted, the next one completes the move.
    """
    published = warehouse.table("published_pitches", "game_date")
    quarantine = warehouse.quarantine("deliveries")
    published.create(sanitize_columns(with_game_day(feed)).schema)
    quarantine.create(sanitize_columns(feed).withColumn("reason", lit("")).schema)
    published_rows = published.read(
        find_matching_partitions(published, feed.select("game_pk"))
    )

    audit_input = feed.select("feed_id", "landed_at", *PITCH_KEY)
    if published.has_files() or quarantine.has_files():
        existing = published_rows.select(*audit_input.columns).union(
            quarantine.read().select(*audit_input.columns)
        )
        prior_rows = existing.join(
            broadcast_if_small(feed.select(*DELIVERY_KEY).distinct()),
            DELIVERY_KEY,
            "left_semi",
        )
        audit_input = audit_input.unionByName(prior_rows).distinct()
    audit = warehouse.publish("deliveries", audit_deliveries(audit_input))

    reason = concat_matching_names(
        {
            "incomplete_key": col("incomplete_rows") > 0,
            "duplicate_key": col("duplicate_keys") > 0,
        }
    )
    rejected = broadcast_materialized_if_small(
        audit.filter(~col("published")).select(*DELIVERY_KEY, reason.alias("reason"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: insert_new_keys(
            published,
            with_game_day(feed).join(rejected, DELIVERY_KEY, "left_anti"),
            _ROW_KEY,
        ),
        lambda: insert_new_keys(
            quarantine, feed.join(rejected, DELIVERY_KEY), _ROW_KEY
        ),
    )
    invalidated_rows = checkpoint(published_rows.join(rejected, DELIVERY_KEY))
    if not invalidated_rows.isEmpty():
        insert_new_keys(quarantine, invalidated_rows, _ROW_KEY)
        replace_keys(
            published, invalidated_rows.select(*_ROW_KEY), published_rows.limit(0)
        )
    return audit
