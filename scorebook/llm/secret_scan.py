"""Credential detection and redaction in plain Spark SQL.

A high-recall regex extracts candidates: assigned values, private keys, and long tokens that contain a digit
or start with a known key prefix. Most candidates are checksums, identifiers or placeholders. A random
forest trained on labelled findings separates secrets from these using length, character transitions,
dictionary coverage, file path and surrounding words. The forest is evaluated as a column expression, so a
scan takes a single pass with no shuffle.
"""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    from_json,
    get,
    greatest,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from scorebook.functions.columns import evaluate_once, column
from scorebook.llm.tables import distinct_sample
from scorebook.storage.scratch import checkpoint

CONTEXT_CHARS = 48
# Words that are common in identifiers, prose and placeholders, but not in random keys.
DICTIONARY = """
    about access account action address admin and api app application auth backup base bucket build cache change class
    client cloud code com config connection content context count create data database default delete demo description
    dev dummy email enter env error event example false file folder for format from function get group handler here
    home host image index info input insert item key license list local log login mail main manager message model name
    net none null number object only optional org output page pass password path placeholder private project public
    read redacted release replace report request required response result sample secret server service session set
    source static storage string system table test text the this time todo token true type undefined update user
    value version with word write www your
""".split()

# Prefixes of common service API keys, JSON Web Tokens and private keys.
_KEY_PREFIX = "(?:A[KS]IA[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[_-]|AIza|eyJ|-----BEGIN)"
_ASSIGNMENT = r"""(?:=>|:=|=|:(?!//))[ \t]*+"""
_CANDIDATE = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        _ASSIGNMENT + r"""(?!["']?\w{2,12}://)(?:["'][^\s"']{6,}+|[^\s"',;&]{6,}+)""",
        rf"(?<![\w+/.-])(?=[\w+/.-]{{16}})(?={_KEY_PREFIX}|[A-Za-z_+/.-]*+\d)[\w+/.-]*[\w+/-](?:==?(?![^\s,;]))?",
    ]
)
_SECRET_KEYWORDS = r"(passw(or)?d|passphrase|pwd|secret|token|credentials?|bearer|(api|access|private|auth)[ _-]?key)"
_NON_SECRET_KEYWORDS = r"(sha\d*|md5|checksum|digest|hash|commit|etag|uuid|id|identifier|version|path|file|name|type)"
_PLACEHOLDER_KEYWORDS = r"(example|sample|dummy|placeholder|fake|mock)"
_KEYWORD_SUFFIX = r"""(_key| is)?["']?[\s:=>]*["']?\z"""
_NODE_SCHEMA = (
    "struct<feature: int, threshold: double, low: int, high: int, vote: double>"
)
_FINDINGS_SCHEMA = "array<struct<start: int, length: int, score: double>>"
_PREFIX_SUM_BLOCK_SIZE = 128


class Forest(NamedTuple):
    """Decision trees flattened into one JSON-serializable node list. Leaf nodes point to themselves."""

    nodes: list[dict]
    roots: list[int]
    depth: int


def train_forest(
    findings_df: DataFrame,
    trees: int = 31,
    depth: int = 10,
    max_findings: int = 100_000,
    seed: int = 0,
) -> Forest:
    """Train a random forest on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret`` columns.

    ``before`` and ``after`` hold the text around the value. The forest is fitted on a sorted, hash-based
    sample of at most ``max_findings`` distinct findings, so the result is independent of partitioning.
    Rows with a null value or label are dropped, and other nulls are treated as empty strings. With no
    training examples, the forest classifies every candidate as a secret.
    """
    labelled_df = findings_df.select(
        "value", "before", "after", "path", "is_secret"
    ).dropna(subset=["value", "is_secret"])
    sample_df = distinct_sample(labelled_df.fillna(""), max_findings, seed)
    features = _extract_features(col("value"), col("before"), col("after"), col("path"))
    train_df = sample_df.select(
        features.alias("features"), col("is_secret").cast("double").alias("label")
    )
    train_df = checkpoint(
        train_df.repartition(1).sortWithinPartitions("features", "label")
    )
    if train_df.isEmpty():
        return _parse_trees(["Predict: 1.0"], depth=1)
    classifier = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    model = classifier.fit(
        train_df.withColumn("features", array_to_vector(col("features")))
    )
    return _parse_trees([tree.toDebugString for tree in model.trees], depth)


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    text_column: str = "text",
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``n_candidates``, ``findings`` and ``redacted_text``, in which each finding is replaced by ``mask``.

    A candidate is a finding if its ``score``, the fraction of trees voting for it, is at least ``threshold``.
    Its zero-based ``start`` and its ``length`` are in code points. The secret itself is not reported.
    ``path`` names the column holding each text's source path; an omitted or null path is treated as empty.

    A null text has no findings and stays null. Long texts are not truncated. Rows are scanned independently,
    including duplicates, and empty input returns an empty result. The three output columns are overwritten
    if present; all others are preserved.
    """
    text = column(text_column).cast("string")
    source_path = coalesce(column(path).cast("string"), lit("")) if path else lit("")

    def build_result(count: Column, findings: Column, redacted: Column) -> Column:
        return struct(
            count.alias("n_candidates"),
            findings.alias("findings"),
            redacted.alias("redacted_text"),
        )

    def redact_and_report(candidates: Column, gaps: Column) -> Column:
        def redact_candidate(candidate: Column) -> Column:
            return concat(
                candidate.gap,
                when(candidate.score >= threshold, mask).otherwise(candidate.value),
            )

        redacted = concat(
            array_join(transform(candidates, redact_candidate), ""),
            element_at(gaps, -1),
        )
        findings = F.filter(_spans(candidates), lambda span: span.score >= threshold)
        return build_result(size(candidates), findings, redacted)

    def scan_matches(matches: Column) -> Column:
        def score_and_redact(gaps: Column) -> Column:
            return evaluate_once(
                _score_candidates(matches, gaps, source_path, forest),
                lambda scored: redact_and_report(scored, gaps),
            )

        no_match_result = build_result(lit(0), array().cast(_FINDINGS_SCHEMA), text)
        return when(
            array_size(matches) > 0,
            evaluate_once(split(text, _CANDIDATE), score_and_redact),
        ).otherwise(no_match_result)

    scanned_df = docs.withColumn(
        "findings",
        evaluate_once(regexp_extract_all(text, lit(_CANDIDATE), 0), scan_matches),
    )
    return scanned_df.withColumns(
        {
            name: col("findings")[name]
            for name in scanned_df.schema["findings"].dataType.names
        }
    )


def _score_candidates(
    matches: Column, gaps: Column, path: Column, forest: Forest
) -> Column:
    """Return a struct per match with its ``value``, ``gap`` (the text since the previous value) and ``score``."""

    def parse_match(match: Column, index: Column) -> Column:
        prefix = regexp_extract(match, f"""^{_ASSIGNMENT}["']?""", 0)
        return struct(
            concat(gaps[index], prefix).alias("gap"),
            substr(match, F.length(prefix) + 1).alias("value"),
        )

    def add_score(candidate: Column, index: Column) -> Column:
        before = right(
            concat_ws("", get(matches, index - 1), candidate.gap), lit(CONTEXT_CHARS)
        )
        features = evaluate_once(
            before,
            lambda context: _extract_features(
                candidate.value, context, gaps[index + 1], path
            ),
        )
        return candidate.withField(
            "score",
            evaluate_once(
                features, lambda vector: _predict_secret_score(forest, vector)
            ),
        )

    return transform(transform(matches, parse_match), add_score)


def _extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    before = right(before, lit(CONTEXT_CHARS))
    after = left(after, lit(CONTEXT_CHARS))
    length = greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def match_coverage(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    transition_patterns = [
        r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
        "[a-z](?=[A-Z])",
        r"[^\W_](?=[\W_])",
        r"(.)(?=\1)",
    ]
    char_classes = [r"\d", "[A-Z]", "[0-9a-fA-F]", "[aeiouAEIOU]", "[./-]"]
    dictionary_pattern = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
    context = concat_ws(" ", before, after)
    features = [
        length,
        *map(match_rate, transition_patterns),
        *map(match_coverage, [*char_classes, dictionary_pattern]),
        value.rlike(f"^{_KEY_PREFIX}"),
        value.rlike(r"^[$<{\[%*]|[(\[]\z|\)\z"),
        path.rlike(
            r"(?i)(^|[/_.-])(tests?|specs?|fixtures?|examples?|samples?|docs?|md|rst|lock)([/_.-]|\z)"
        ),
        path.rlike(
            r"(?i)(^|[/_.-])(env|config|settings|credentials|secrets?|ya?ml|ini|properties|pem)([/_.-]|\z)"
        ),
        before.rlike(f"(?i){_SECRET_KEYWORDS}{_KEYWORD_SUFFIX}|://[^\\s/:]+:\\z"),
        before.rlike(f"(?i){_NON_SECRET_KEYWORDS}{_KEYWORD_SUFFIX}"),
        before.rlike(r"""[=:>][ \t]*["']?\z"""),
        context.rlike(f"(?i){_SECRET_KEYWORDS}"),
        context.rlike(rf"(?i)\b{_PLACEHOLDER_KEYWORDS}\b(?!\.\w)"),
    ]
    return array(*[feature.cast("double") for feature in features])


def _parse_trees(debug_strings: list[str], depth: int) -> Forest:
    """Parse MLlib tree debug strings, which list nodes in preorder: split, low branch, high branch."""
    nodes = []

    def parse_node(matches: Iterator[re.Match]) -> int:
        feature, threshold, vote = next(matches).groups()
        node_id = len(nodes)
        nodes.append(
            {
                "feature": 0,
                "threshold": 0.0,
                "low": node_id,
                "high": node_id,
                "vote": float(vote or 0),
            }
        )
        if vote is None:
            nodes[node_id].update(
                feature=int(feature),
                threshold=float(threshold),
                low=parse_node(matches),
                high=parse_node(matches),
            )
        return node_id

    roots = [
        parse_node(re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", tree))
        for tree in debug_strings
    ]
    return Forest(nodes, roots, depth)


def _predict_secret_score(forest: Forest, features: Column) -> Column:
    """Return the fraction of trees that classify the feature vector as a secret."""

    def average_votes(nodes: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            return nodes[
                when(features[node.feature] <= node.threshold, node.low).otherwise(
                    node.high
                )
            ]

        def add_vote(votes: Column, root: Column) -> Column:
            return (
                votes
                + aggregate(
                    sequence(lit(1), lit(forest.depth)), nodes[root], descend
                ).vote
            )

        return aggregate(lit(forest.roots), lit(0.0), add_vote) / len(forest.roots)

    return evaluate_once(
        from_json(lit(json.dumps(forest.nodes)), f"array<{_NODE_SCHEMA}>"),
        average_votes,
    )


def _spans(candidates: Column) -> Column:
    """Return each candidate's ``start``, ``length`` and ``score``.

    The aggregation copies its accumulator array at every step, so the prefix sum is computed in blocks
    to avoid quadratic run time on texts with many candidates.
    """

    def add_candidate(state: Column, candidate: Column) -> Column:
        start = state.end + F.length(candidate.gap)
        length = F.length(candidate.value)
        span = struct(
            start.alias("start"), length.alias("length"), candidate.score.alias("score")
        )
        return struct(
            (start + length).alias("end"),
            concat(state.spans, array(span)).alias("spans"),
        )

    def init_state(end: Column) -> Column:
        return struct(end.alias("end"), array().cast(_FINDINGS_SCHEMA).alias("spans"))

    def add_block(state: Column, block_start: Column) -> Column:
        block = F.slice(candidates, block_start, _PREFIX_SUM_BLOCK_SIZE)
        return aggregate(
            block,
            init_state(state.end),
            add_candidate,
            lambda block_state: struct(
                block_state.end.alias("end"),
                concat(state.spans, block_state.spans).alias("spans"),
            ),
        )

    return aggregate(
        sequence(lit(1), size(candidates), lit(_PREFIX_SUM_BLOCK_SIZE)),
        init_state(lit(0)),
        add_block,
    ).spans
