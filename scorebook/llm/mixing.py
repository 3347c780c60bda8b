"""Mix sources to target weights by allocating a token budget over a hierarchy such as domain, language, source.

Each node splits its budget among its children by weight. A child's capacity is the token count of its
leaves times the maximum number of epochs, and any excess is redistributed to its siblings. A shortfall
propagates up a level only when all siblings are at capacity. Each leaf then fills its quota from the
start of a sequence of epochs, each a seeded permutation of its documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    from_json,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from scorebook.functions.columns import column
from scorebook.operators.joins import broadcast_materialized_if_small
from scorebook.storage.scratch import CheckpointFn, scratch_tables, write_and_read

# Number of leading bits of the sampling hash used by each pass of the search for a leaf's cutoff.
_SEARCH_BITS = (12, 24, 64)


@dataclass(frozen=True)
class Mixture:
    """A source hierarchy, defined by the columns in ``levels``, with each node's weight relative to its siblings.

    ``weights`` is keyed by node path, such as ``("web", "en")``. Unlisted nodes use ``default_weight``,
    and a weight of 0 excludes a node. Null is treated as a regular value and is written as ``None``.
    """

    levels: Sequence[str]
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    max_epochs: float = 1.0

    def __post_init__(self):
        values = [*self.weights.values(), self.default_weight, self.max_epochs]
        if not self.levels or not all(0 <= value < float("inf") for value in values):
            raise ValueError(
                "a mixture needs levels, and weights and epochs that are finite and not negative"
            )


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, as a token count that needs no tokenizer."""
    return regexp_count(column(text), lit(r"[^\x20\x09-\x0D]+"))


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    tokens: Column,
    budget: int | None = None,
    share: float = 1.0,
    keys: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Return the sampled rows, once per zero-based ``epoch`` they appear in, with ``n_tokens`` and ``leaf_quota``.

    The token ``budget`` defaults to ``share`` times the total token count. Each leaf samples whole
    documents until it reaches its quota, so it overshoots by less than one document. The sampling order
    is a hash of ``seed``, epoch and ``keys``, so increasing a quota only extends the sample.

    Rows whose ``tokens`` are null or not positive, such as empty texts, are never sampled. Rows with
    equal keys are included or excluded together. Empty input returns an empty result. Input columns are
    preserved, except that the three output columns overwrite any of the same name. Leaves are never
    sorted, and the full rows are shuffled only if there are too many leaves to broadcast.
    """
    leaf = to_json(array(*[column(level).cast("string") for level in mixture.levels]))
    fingerprint = xxhash64(lit(seed), *map(column, keys))
    tokens = tokens.cast("long")
    with scratch_tables(docs.sparkSession) as materialize:
        sizes = materialize(
            docs.select(
                leaf.alias("leaf"),
                fingerprint.alias("fingerprint"),
                tokens.alias("tokens"),
            )
        )
        sizes = sizes.filter("tokens > 0")
        leaves = materialize(sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens")))
        if budget is None:
            budget = round(share * (leaves.agg(F.sum("tokens")).first()[0] or 0))
        quotas = allocate_leaf_quotas(
            leaves.withColumn("path", from_json("leaf", "array<string>")),
            mixture,
            budget,
        )
        plan = materialize(
            quotas.selectExpr(
                "leaf",
                "quota",
                "quota div tokens AS epochs",
                "quota % tokens AS wanted",
            )
        )
        plan = write_and_read(
            plan.join(
                _partial_epoch_cutoffs(materialize, sizes, plan), "leaf", "left"
            ).drop("wanted")
        )

    aliases = {name: f"{name}_{uuid4().hex}" for name in plan.columns}
    plan_leaf, quota, epochs, cutoff = (
        col(aliases[name]) for name in ("leaf", "quota", "epochs", "last_draw")
    )
    joined = docs.join(
        broadcast_materialized_if_small(plan.withColumnsRenamed(aliases)),
        leaf == plan_leaf,
    )
    repeats = epochs + when(xxhash64(fingerprint, epochs) <= cutoff, 1).otherwise(0)
    sampled = joined.filter(repeats > 0).withColumns(
        {aliases["epochs"]: repeats, "n_tokens": tokens, "leaf_quota": quota}
    )
    epoch_index = explode(
        when(col("n_tokens") > 0, sequence(lit(0), epochs.cast("int") - 1))
    )
    return sampled.withColumn("epoch", epoch_index).drop(*aliases.values())


def allocate_leaf_quotas(leaves: DataFrame, mixture: Mixture, budget: int) -> DataFrame:
    """Add each leaf's ``quota``, given its ``path`` array and its ``tokens``.

    The quotas are integers that sum to the budget, or to the leaves' total capacity if that is smaller.
    """
    if budget < 0:
        raise ValueError("the budget must not be negative")
    prefixes = [F.slice("path", 1, depth) for depth in range(len(mixture.levels) + 1)]
    is_included = reduce(
        and_, [_weight(prefix, mixture) > 0 for prefix in prefixes[1:]]
    )
    capacity = when(is_included, floor(col("tokens") * mixture.max_epochs)).otherwise(0)
    quotas = None
    for parent, node in zip(prefixes, prefixes[1:]):
        nodes = leaves.groupBy(parent.alias("parent"), node.alias("node")).agg(
            F.sum(capacity).alias("supply")
        )
        if quotas is None:
            nodes = nodes.withColumn("budget", lit(budget).cast("long"))
        else:
            nodes = nodes.join(quotas.toDF("parent", "budget"), "parent")
        quotas = _allocate_sibling_quotas(
            nodes.withColumn("weight", _weight(col("node"), mixture)).filter(
                "weight > 0"
            )
        )
    return leaves.join(quotas.toDF("path", "quota"), "path", "left").fillna(
        0, ["quota"]
    )


def _weight(path: Column, mixture: Mixture) -> Column:
    map_args = [
        arg
        for node, weight in mixture.weights.items()
        for arg in (
            array(*[lit(value).cast("string") for value in node]),
            lit(float(weight)),
        )
    ]
    default = lit(float(mixture.default_weight))
    return (
        coalesce(try_element_at(create_map(*map_args), path), default)
        if map_args
        else default
    )


def _allocate_sibling_quotas(nodes: DataFrame) -> DataFrame:
    """Allocate quotas by water-filling: saturated nodes get their capacity, and siblings split the rest by weight."""
    capacity = col("supply")
    weight = col("weight")
    budget = col("budget")
    siblings = Window.partitionBy("parent")
    cumulative = siblings.orderBy(capacity / weight, "node").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    remaining_weight = F.sum(weight).over(siblings) - F.sum(weight).over(cumulative)
    nodes = nodes.withColumn(
        "runs_dry",
        F.sum(capacity).over(cumulative) + capacity / weight * remaining_weight
        <= budget,
    )
    is_saturated = col("runs_dry")
    remaining_budget = budget - F.sum(when(is_saturated, capacity).otherwise(0)).over(
        siblings
    )
    active_weight = when(~is_saturated, weight)
    # Round the running total instead of each share so that the shares sum exactly to the remaining budget.
    running_total = F.round(
        remaining_budget
        * F.sum(active_weight).over(cumulative)
        / F.sum(active_weight).over(siblings)
    ).cast("long")
    nodes = nodes.withColumn("running", coalesce(running_total, lit(0)))
    node_share = col("running") - lag("running", default=0).over(
        siblings.orderBy(capacity / weight, "node")
    )
    return nodes.select(
        "node",
        when(is_saturated, capacity)
        .otherwise(least(node_share, capacity))
        .alias("quota"),
    )


def _partial_epoch_cutoffs(
    materialize: CheckpointFn, sizes: DataFrame, plan: DataFrame
) -> DataFrame:
    """Find the hash cutoff (``last_draw``) at which each leaf with a partial epoch reaches ``wanted`` tokens.

    Uses radix selection: each pass sums the tokens by a longer prefix of the sampling hash and keeps only
    the bin in which the quota is reached. A window therefore sees about 4,096 bins even for the largest leaf.
    """
    cutoffs = plan.filter("wanted > 0").select(
        "leaf", "epochs", "wanted", lit(0).alias("last_draw")
    )
    sample_hash = xxhash64("fingerprint", "epochs")
    hash_prefix = lit(0)
    for bits in _SEARCH_BITS:
        rows = sizes.join(broadcast_materialized_if_small(cutoffs), "leaf").filter(
            hash_prefix == col("last_draw")
        )
        hash_prefix = shiftright(sample_hash, 64 - bits)
        bins = rows.groupBy(
            "leaf", "epochs", "wanted", hash_prefix.alias("last_draw")
        ).agg(F.sum("tokens").alias("tokens"))
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy("last_draw")
        ) - col("tokens")
        cutoff_bins = bins.withColumn(
            "wanted", col("wanted") - preceding_tokens
        ).filter("wanted BETWEEN 1 AND tokens")
        cutoffs = materialize(cutoff_bins.drop("tokens"))
    return cutoffs.select("leaf", "last_draw")
