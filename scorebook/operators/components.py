"""Connected components by randomised contraction.

Implements the local contraction of Łącki, Mirrokni and Włodarczyk, "Connected components at scale
via local contractions" (2018).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from scorebook.operators.joins import broadcast_if_small
from scorebook.storage.scratch import CheckpointFn, scratch_tables, write_and_read


def connected_components(
    df: DataFrame, group_cols: Sequence[str], src: str, dst: str
) -> DataFrame:
    """Return one row per group and ``vertex``, with its ``component`` (smallest vertex id) and component ``size``.

    Edges connect vertices only within a group; edges containing a null are ignored. Each iteration labels
    every vertex with the minimum-hash vertex within two hops and merges equal labels, until no edges remain.
    A star or clique takes one iteration and a long chain O(log n). Neighbours are aggregated, never
    collected into lists, and every join reads materialised tables so that Spark can split skewed keys.
    """
    with scratch_tables(df.sparkSession) as materialize:
        edges_df = materialize(
            _to_undirected_edges(
                df.dropna(subset=[*group_cols, src, dst]), group_cols, src, dst
            )
        )
        label_history = []
        while not label_history or not edges_df.isEmpty():
            labels_df = _choose_labels(
                materialize, edges_df, group_cols, seed=len(label_history)
            )
            edges_df = materialize(_relabel(edges_df, labels_df, group_cols))
            label_history.append(labels_df)

        # Resolve labels in reverse so the small, later label sets are joined first and the full set only once.
        members_df = label_history.pop()
        for labels_df in reversed(label_history):
            resolved_df = members_df.select(
                *group_cols, col("vertex").alias("label"), col("label").alias("final")
            )
            members_df = labels_df.join(
                resolved_df, [*group_cols, "label"], "left"
            ).select(*group_cols, "vertex", coalesce("final", "label").alias("label"))
        members_df = write_and_read(members_df)
    components_df = members_df.groupBy(*group_cols, "label").agg(
        F.min("vertex").alias("component"), count("*").alias("size")
    )
    return members_df.join(
        broadcast_if_small(components_df), [*group_cols, "label"]
    ).select(*group_cols, "vertex", "component", "size")


def _to_undirected_edges(
    df: DataFrame, group_cols: Sequence[str], src: str, dst: str
) -> DataFrame:
    endpoints = [col(src).cast("bigint"), col(dst).cast("bigint")]
    return df.select(
        *group_cols, least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    ).distinct()


def _choose_labels(
    materialize: CheckpointFn, edges_df: DataFrame, group_cols: Sequence[str], seed: int
) -> DataFrame:
    def select_min_hash(candidates_df: DataFrame) -> DataFrame:
        label = min_by("label", xxhash64(lit(seed), "label"))
        return materialize(
            candidates_df.groupBy(*group_cols, "vertex").agg(label.alias("label"))
        )

    endpoints = explode(array("low", "high"))
    adjacency_df = edges_df.withColumn("vertex", endpoints).select(
        *group_cols, "vertex", endpoints.alias("neighbour")
    )
    one_hop_df = select_min_hash(adjacency_df.withColumnRenamed("neighbour", "label"))
    return select_min_hash(
        adjacency_df.join(
            one_hop_df.withColumnRenamed("vertex", "neighbour"),
            [*group_cols, "neighbour"],
        )
    )


def _relabel(
    edges_df: DataFrame, labels_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    for end in ("low", "high"):
        edges_df = edges_df.join(
            labels_df.withColumnsRenamed({"vertex": end, "label": f"{end}_label"}),
            [*group_cols, end],
        )
    return _to_undirected_edges(
        edges_df.filter("low_label != high_label"),
        group_cols,
        "low_label",
        "high_label",
    )
