"""Held-out accuracy tests for the positive-unlabelled toxicity model. The insults are synthetic."""

from random import Random

import pytest

from scorebook.llm.tables import distinct_sample
from scorebook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import create_df, values

INSULTS = ["grobnik", "Zuffle!", "«wexlop»", "quarglish", "quarglest"]


def text(number):
    """Generate text seeded by `number`, inserting an insult at a random position for every fifth seed."""
    rng = Random(number)
    words = prose(number, 60).split()
    if number % 5 == 0:
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with only half the toxic texts labelled. A third of the corpus duplicates one non-toxic text."""
    corpus = make_texts_df(
        spark, [*map(text, range(1000)), *EDGE_CASE_TEXTS, *[text(1)] * 500]
    )
    return fit_toxicity(
        corpus.filter("doc_id < 1000 AND doc_id % 10 = 0"),
        with_conflicting_columns(corpus, "term"),
        prior=0.2,
    )


def test_classifies_held_out_texts_correctly(spark, model):
    scored = score_toxicity(
        make_texts_df(spark, [text(seed) for seed in range(1000, 1500)]), model
    )
    assert values(scored.filter("predicted = 1"), "doc_id") == list(range(0, 500, 5))


def test_detects_single_insult_in_long_text_and_unseen_inflection(spark, model):
    long_text = prose(1, 400_000)
    scored = score_toxicity(
        make_texts_df(spark, [long_text, f"{long_text} GROBNIK.", "you quargling"]),
        model,
    )
    assert values(scored, "doc_id", "predicted") == [(0, 0), (1, 1), (2, 1)]


def test_edge_case_texts_get_same_low_score(spark, model):
    docs = with_conflicting_columns(
        create_df(
            spark,
            [(None, doc) for doc in EDGE_CASE_TEXTS * 2],
            "doc_id bigint, text string",
        ),
        "score",
    )
    scored = values(score_toxicity(docs, model), "score", "predicted")
    assert (
        len(scored) == 2 * len(EDGE_CASE_TEXTS)
        and len(set(scored)) == 1
        and 0 < scored[0][0] < 0.1
    )
    assert values(
        score_toxicity(docs.limit(1), model, threshold=scored[0][0]), "predicted"
    ) == [1]


def test_score_falls_back_to_prior_without_positive_examples(spark):
    empty_df = make_texts_df(spark, [])
    single_doc_df = make_texts_df(spark, ["grobnik"])
    untrained_model = fit_toxicity(empty_df, single_doc_df, prior=0.1)
    assert values(score_toxicity(single_doc_df, untrained_model), "score") == [
        pytest.approx(0.1)
    ]
    assert score_toxicity(empty_df, untrained_model).collect() == []


def test_keeps_all_discriminative_terms_regardless_of_sampling(spark):
    insults = [f"grob{i}" for i in range(5000)]
    corpus = make_texts_df(
        spark, [" ".join([prose(i), *insults * (i < 10)]) for i in range(200)]
    )
    model = fit_toxicity(
        corpus.filter("doc_id < 10"), corpus, prior=0.05, max_toxic=5, max_unlabelled=5
    )
    assert set(insults) <= set(model.terms)
    assert values(
        score_toxicity(make_texts_df(spark, [" ".join(insults[-100:])]), model),
        "predicted",
    ) == [1]


def test_training_sample_is_bounded_distinct_and_deterministic(spark):
    df = spark.range(5000).selectExpr("string(id % 2000) AS text")
    sample = values(distinct_sample(df, 50, seed=1))
    assert len(set(sample)) == len(sample) == 50 and sample == values(
        distinct_sample(df.repartition(3), 50, seed=1)
    )
