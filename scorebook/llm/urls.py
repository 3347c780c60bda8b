"""URL filtering in plain Spark SQL, using a few site-level rules and a blocklist of any size.

The blocklist is summarised in a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007), which stores all bits for a URL in one row. One lookup rules out
most URLs. The remaining candidates go through an exact hash join, which removes the false positives.
"""

import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from scorebook.functions.columns import column
from scorebook.operators.joins import (
    broadcast_if_small,
    broadcast_materialized_if_small,
)
from scorebook.storage.scratch import scratch_tables, write_and_read

ALLOW, BLOCK = "allow", "block"
_URL = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that only identify the traffic source.
_TRACKING_PARAM = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|\z)"
_WORDS_PER_BLOCK = 8


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    bits_per_url: int = 16,
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict``.

    Both tables must have the column ``url_col``. A page is ``listed`` if its canonical URL is on the
    blocklist; ``bits_per_url`` affects only performance. The longest matching rule sets the verdict, and
    block rules win ties. If no rule matches, listed pages are blocked and all others allowed.

    A URL that is null or has no ``://`` has an empty host and path, is never listed, and is allowed.
    URLs can be any length. Each input row yields one output row regardless of duplicates on either side,
    and either table may be empty. Existing columns with these six names are replaced; others are preserved.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"a rule needs a host, and {ALLOW} or {BLOCK} as its verdict")
    url = column(url_col)
    url_parts = {
        "host": url_host(url),
        "path": url_path(url),
        "canonical_url": canonical_url(url),
    }
    parsed_df = df.withColumns(url_parts).drop("listed")
    with scratch_tables(df.sparkSession) as materialize:
        entries_df = materialize(
            blocklist_df.select(canonical_url(url).alias("canonical_url"))
            .dropna()
            .distinct()
        )
        candidates_df = bloom_filter_candidates(
            parsed_df.select("canonical_url").dropna(), entries_df, bits_per_url
        ).distinct()
        hits_df = write_and_read(
            entries_df.join(
                candidates_df.hint("shuffle_hash"), "canonical_url", "left_semi"
            )
        )
    joined_df = parsed_df.join(
        broadcast_materialized_if_small(hits_df.withColumn("listed", lit(True))),
        "canonical_url",
        "left",
    )

    is_listed = col("listed").isNotNull()
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    verdict = coalesce(rule["verdict"], when(is_listed, BLOCK).otherwise(ALLOW))
    reordered_df = joined_df.select(*map(column, parsed_df.columns), "listed")
    return reordered_df.withColumns(
        {"listed": is_listed, "rule": rule["name"], "verdict": verdict}
    )


def bloom_filter_candidates(
    urls_df: DataFrame, entries_df: DataFrame, bits_per_url: int
) -> DataFrame:
    """Return the ``canonical_url`` values of ``urls_df`` that pass a Bloom filter built from ``entries_df``.

    A block is eight 64-bit words, and a URL sets one bit in each. The filter is a table of blocks, which
    is broadcast if its measured size is within the limit, and is otherwise shuffle-joined by block.
    """
    block_count = entries_df.count() * bits_per_url // (64 * _WORDS_PER_BLOCK) + 1
    block_id = pmod(xxhash64("canonical_url"), lit(block_count)).alias("block")
    bit_masks = {
        f"word_{n}": expr(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64(1, canonical_url), {6 * n}) & 63))"
        )
        for n in range(_WORDS_PER_BLOCK)
    }
    blocks_df = entries_df.groupBy(block_id).agg(
        *[bit_or(mask).alias(word) for word, mask in bit_masks.items()]
    )
    all_bits_set = reduce(
        and_, [col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()]
    )
    joined_df = urls_df.select("canonical_url", block_id).join(
        broadcast_if_small(blocks_df), "block"
    )
    return joined_df.filter(all_bits_set).select("canonical_url")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``, or '' if absent."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``, or '' if absent."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, ``www.``, a default port, trailing slashes, tracking parameters
    and the fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = rtrim(url_path(url), lit("/"))
    params = F.filter(
        split(_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL, group)


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    match_exprs = []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = concat(lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        match_exprs.append(when(is_match, rule_struct))
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
