"""Key-based merge operations whose cost scales with the changed data rather than the table size.

List the coarsest key column first, such as the game in a pitch key. Partition pruning uses only that
column, through a small index table that maps each value to its partitions. Key comparisons are
null-safe, and new columns are added to the table schema.
"""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, shiftright, struct, to_json, xxhash64
from pyspark.sql.types import AtomicType

from scorebook.functions.columns import column
from scorebook.operators.joins import KeySet, prefilter_by_ids
from scorebook.operators.keys import latest_per_key
from scorebook.operators.schema import align_to_schema, sanitize_columns
from scorebook.storage.scratch import checkpoint, scratch_tables
from scorebook.storage.table import Batch, Table, partition_text

# Rewrite the partition index once it is this many versions behind. Until then, changed partitions are scanned.
_MAX_PARTITION_INDEX_LAG = 8


def replace_keys(table: Table, keys_df: DataFrame, source_df: DataFrame) -> None:
    """Delete a partitioned table's rows that match ``keys_df`` and insert ``source_df`` in one commit.

    The keys are read several times, so they should come from a checkpoint or from files.
    """
    if not table.has_files():
        table.append(source_df, add_columns=True)
        return
    partitions = find_matching_partitions(table, keys_df.select(keys_df.columns[0]))
    unmatched_df = KeySet(keys_df).remove(table.read(partitions))
    table.rewrite_partitions(
        partitions, _align_and_union(unmatched_df, source_df), add_columns=True
    )


def sync_keys(table: Table, keys_df: DataFrame, source_df: DataFrame) -> None:
    """Replace rows like ``replace_keys``, but skip keys whose stored rows already equal those in ``source_df``.

    New keys are appended, and only partitions with deleted or replaced rows are rewritten. If nothing
    changed, nothing is committed. Both inputs are read several times. Changes are detected with
    64-bit row hashes, so the comparison shuffles only keys and hashes.
    Keys in ``source_df`` are synced whether or not they appear in ``keys_df``.
    """
    if not table.has_files():
        table.append(source_df, add_columns=True)
        return
    source_df = align_to_schema(
        sanitize_columns(source_df), table.schema, add_columns=True
    )
    key_columns = keys_df.columns
    key_prefixes = checkpoint(
        source_df.select(key_columns[0])
        .union(keys_df.select(key_columns[0]))
        .distinct()
    )
    candidates_df = KeySet(key_prefixes).narrow(
        table.read(find_matching_partitions(table, key_prefixes))
    )
    changed_keys = checkpoint(
        _find_changed_keys(
            align_to_schema(candidates_df, source_df.schema), keys_df, source_df
        )
    )
    stale_keys = KeySet(changed_keys.filter("_is_stored").select(*key_columns))
    _replace_matched_rows(
        table,
        candidates_df.select(*key_columns, _partition_value(table)),
        stale_keys,
        KeySet(changed_keys.select(*key_columns)).keep(source_df),
    )


def upsert(table: Table, source_df: DataFrame, key_columns: Sequence[str]) -> None:
    """Upsert ``source_df``, replacing all stored rows for matching keys and inserting rows with new keys."""
    if not table.has_files():
        table.append(source_df, add_columns=True)
        return
    with scratch_tables(source_df.sparkSession) as materialize:
        source_df = materialize(
            align_to_schema(sanitize_columns(source_df), table.schema, add_columns=True)
        )
        sync_keys(table, source_df.select(*key_columns).limit(0), source_df)


def upsert_latest(
    table: Table,
    source_df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    batch: Batch | None = None,
) -> None:
    """Upsert into a table with one row per key, keeping the row with the greatest ``order_by`` values.

    Only stored rows with matching keys are compared, and only partitions with superseded rows are rewritten.
    """
    if table.has_applied(batch):
        return
    table.create(sanitize_columns(source_df).schema)
    if not table.has_files():
        table.append(
            latest_per_key(source_df, key_columns, order_by),
            add_columns=True,
            batch=batch,
        )
        return
    matched_df = checkpoint(
        _read_matching_rows(table, source_df.select(*key_columns)).select(
            *key_columns, *order_by, _partition_value(table)
        )
    )
    # Only stored rows have a non-null _place (partition value), so they take precedence in a tie.
    latest_df = latest_per_key(
        _align_and_union(matched_df, source_df), key_columns, [*order_by, "_place"]
    )
    upserts_df = checkpoint(latest_df.filter(col("_place").isNull()).drop("_place"))
    _replace_matched_rows(
        table, matched_df, KeySet(upserts_df.select(*key_columns)), upserts_df, batch
    )


def insert_new_keys(
    table: Table,
    source_df: DataFrame,
    key_columns: Sequence[str],
    batch: Batch | None = None,
) -> None:
    """Append rows whose key is not already in the table. Key columns must not contain nulls."""
    if table.has_applied(batch):
        return
    if table.has_files():
        target_df = table.read(
            find_matching_partitions(table, source_df.select(key_columns[0]))
            if table.partition_by
            else None
        )
        source_df = source_df.join(
            prefilter_by_ids(
                target_df.select(*key_columns), key_columns[0], source_df
            ).distinct(),
            list(key_columns),
            "left_anti",
        )
    table.append(source_df, add_columns=True, batch=batch)


def find_matching_partitions(table: Table, values_df: DataFrame) -> list[str]:
    """Return the partitions containing a row that matches a row of ``values_df`` on all of its columns."""
    if not table.has_files():
        return []
    # Avoid a semi join: Spark would push it below the distinct and then shuffle every stored row.
    join_key = struct(*values_df.columns).alias("value")
    matched_df = (
        _get_partition_index(table, values_df.columns)
        .select(join_key, "_place")
        .join(values_df.distinct().select(join_key), "value")
    )
    return _collect_partitions(matched_df)


def _get_partition_index(table: Table, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``columns`` with each partition (``_place``) that contains them.

    The persisted index records the table version it covers, so writers don't need to maintain it:
    partitions changed since that version are read from the table itself.
    """
    index_table = Table(table.spark, f"{table.path}/places/{'-'.join(columns)}")
    changed_partitions = None
    indexed_version = index_table.last_batch("version")
    if 0 < indexed_version <= table.version:
        with suppress(ValueError):
            changed_partitions = table.partitions_changed_after(indexed_version)
    index_df = (
        table.read(changed_partitions)
        .select(*columns, _partition_value(table))
        .distinct()
    )
    if changed_partitions is not None:
        index_df = (
            index_table.read()
            .filter(~col("_place").isin(changed_partitions))
            .union(index_df)
        )
    if indexed_version < table.version and (
        changed_partitions is None
        or table.version - indexed_version >= _MAX_PARTITION_INDEX_LAG
    ):
        index_table.overwrite(index_df, Batch("version", table.version))
        return index_table.read()
    return index_df


def _partition_value(table: Table) -> Column:
    return partition_text(column(table.partition_by)).alias("_place")


def _collect_partitions(df: DataFrame) -> list[str]:
    return sorted(row["_place"] for row in df.select("_place").distinct().collect())


def _row_hash(df: DataFrame) -> Column:
    """Return a hash of all columns. Spark's hash skips nulls, so each column's null flag is hashed too."""
    atomic_columns = {
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    }
    values = [
        column(name) if name in atomic_columns else to_json(array(column(name)))
        for name in df.columns
    ]
    return xxhash64(*values, *[value.isNull() for value in values]).alias("_digest")


def _find_changed_keys(
    target_df: DataFrame, keys_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Return keys in ``keys_df`` or ``source_df`` whose source and target rows differ, with an ``_is_stored`` flag."""
    key_columns = keys_df.columns
    digest = col("_digest")
    sign = col("_sign")
    signed_digests = (
        target_df.select(*key_columns, _row_hash(source_df), lit(-1).alias("_sign"))
        .union(source_df.select(*key_columns, _row_hash(source_df), lit(1)))
        .union(keys_df.select(*key_columns, lit(0), lit(0)))
    )
    # Digests of identical rows cancel out. Sum the high and low 32 bits separately to avoid overflow.
    high_sum, low_sum = (
        F.sum(sign * half)
        for half in (shiftright(digest, 32), digest.bitwiseAND(2**32 - 1))
    )
    is_changed = (F.max(sign) >= 0) & ((high_sum != 0) | (low_sum != 0))
    comparison_df = signed_digests.groupBy(*key_columns).agg(
        (F.min(sign) < 0).alias("_is_stored"), is_changed.alias("_is_unequal")
    )
    return comparison_df.filter("_is_unequal").drop("_is_unequal")


def _read_matching_rows(table: Table, keys_df: DataFrame) -> DataFrame:
    candidates_df = table.read(
        find_matching_partitions(table, keys_df.select(keys_df.columns[0]))
    )
    return KeySet(keys_df).keep(candidates_df)


def _replace_matched_rows(
    table: Table,
    candidates_df: DataFrame,
    keys: KeySet,
    source_df: DataFrame,
    batch: Batch | None = None,
) -> None:
    """Replace rows matching ``keys`` with ``source_df``. ``candidates_df`` must include every stored match."""
    partitions = _collect_partitions(keys.keep(candidates_df))
    unmatched_df = keys.remove(table.read(partitions))
    table.rewrite_partitions(
        partitions,
        _align_and_union(unmatched_df, source_df),
        add_columns=True,
        batch=batch,
    )


def _align_and_union(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    aligned_df = align_to_schema(
        sanitize_columns(source_df), target_df.schema, add_columns=True
    )
    return target_df.unionByName(aligned_df, allowMissingColumns=True)
