"""The toxic phrases in this file are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from playhead.llm import convolution
from playhead.llm.convolution import ConvolutionalClassifier, NetworkSettings
from playhead.llm.examples import collect_examples
from playhead.llm.queries import read_table, toxicity_scores
from playhead.llm.toxicity import (
    fit_toxicity,
    flag_toxic,
    language_thresholds,
    score_toxicity,
)
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_gradients_match_finite_differences():
    texts = pa.array(["a b c d", "b a", "d d a c b", "c"], pa.binary())
    labels = np.array([1, 0, 1, 0])
    model = ConvolutionalClassifier(
        texts, labels, 0.5, NetworkSettings(buckets=512, min_steps=5)
    )
    rows, offsets = model._rows(*model._hashes(texts))
    (gradient, *_), *_ = model._gradients(
        np.split(rows, offsets[1:-1], axis=1), labels, np.zeros((2, 513))
    )

    def step_and_compute_loss(step_size):
        model.filters += step_size * gradient / np.linalg.norm(gradient)
        return -np.log(np.abs(1 - labels - model(texts).to_numpy())).sum()

    assert (
        step_and_compute_loss(1e-3) - step_and_compute_loss(-2e-3)
    ) / 2e-3 == pytest.approx(np.linalg.norm(gradient), rel=0.02)


def test_wide_filters_learn_toxic_phrase_made_of_benign_words():
    rng = random.Random(0)
    labels = np.arange(1200) % 2
    phrases = ["off the buzz", "the buzz off"]
    texts = pa.array(
        [
            f"{generate_text(rng, 4)} {phrases[label]} {generate_text(rng, 4)}"
            for label in labels
        ],
        pa.binary(),
    )
    model = ConvolutionalClassifier(texts[:1000], labels[:1000], 0.5, NetworkSettings())
    assert ((model(texts[1000:]).to_numpy() > 0.5) == labels[1000:]).mean() > 0.95


@pytest.mark.parametrize("positions", [1, 2, 7, 50])
def test_scores_are_independent_of_window_boundaries(positions, monkeypatch):
    rng = random.Random(positions)
    texts = pa.array(
        [generate_text(rng, num_words) for num_words in (0, 1, 2, 90, 0, 5, 40, 3)],
        pa.binary(),
    )
    model = ConvolutionalClassifier(
        texts, np.arange(8) % 2, 0.5, NetworkSettings(min_steps=20)
    )
    expected_scores = model(texts).to_pylist()
    monkeypatch.setattr(convolution, "_POSITIONS_AT_ONCE", positions)
    assert model(texts).to_pylist() == pytest.approx(expected_scores, rel=1e-5)


def test_detects_toxic_word_at_end_of_long_text_and_does_not_flag_edge_cases(spark):
    rng = random.Random(1)
    train_texts = [
        generate_text(rng, 40) + " grobnak" * (doc_id % 4 == 0) for doc_id in range(200)
    ]
    labels_df = table(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] * 2
        + [(1, None), (2, 7), (999, 1)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(
        with_conflicting_columns(make_documents_df(spark, train_texts), "toxic"),
        labels_df,
    )

    long_text = generate_text(rng, 60_000)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [f"{long_text} GROBNAK!", long_text, *EDGE_CASE_TEXTS, "grobnak", None],
        ),
        "score",
    )
    scores = [
        score
        for _, score in sorted(
            collect_rows(score_toxicity(docs_df, model), "doc_id", "score")
        )
    ]
    assert [score >= 0.7 for score in scores] == [
        True,
        *[False] * (1 + len(EDGE_CASE_TEXTS)),
        True,
        False,
    ]
    assert scores[2] == scores[3] == scores[-1]
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels, expected", [([], 0), ([(0, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, expected):
    docs_df = make_documents_df(spark, ["some text", None])
    assert (
        collect_rows(
            score_toxicity(
                docs_df, fit_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))
            ),
            "score",
        )
        == [(expected,)] * 2
    )


def test_training_handles_texts_without_words():
    texts = pa.array(["!", "?"], pa.binary())
    model = ConvolutionalClassifier(
        texts, np.array([0, 1]), 0.5, NetworkSettings(min_steps=20)
    )
    assert model(texts).to_pylist() == pytest.approx([0.5, 0.5], abs=0.1)


def test_training_sample_respects_size_limits_and_keeps_minority_class(spark):
    docs_df = make_documents_df(spark, [f"{doc_id:020d}" for doc_id in range(2000)])
    labels_df = table(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(2000)], LABEL_SCHEMA
    )
    examples = collect_examples(docs_df, labels_df, max_examples=200, max_bytes=2000)
    assert np.bincount(examples.classes).tolist() == [
        50,
        20,
    ] and examples.priors.tolist() == [0.99, 0.01]


def test_per_language_thresholds_separate_classes(spark):
    scores_by_lang = {"low": (0.1, 0.35), "high": (0.845, 0.95), None: (0.2, 0.9)}
    rows = [
        (lang, score, toxic)
        for lang, scores in scores_by_lang.items()
        for toxic, score in enumerate(scores)
    ] * 20
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1), ("low", 0.3, None)]
    scored_df = table(spark, rows, "lang string, score double, toxic int")
    flagged_df = flag_toxic(
        with_conflicting_columns(scored_df, "threshold", "flagged"),
        language_thresholds(scored_df),
    )
    assert set(collect_rows(flagged_df, "lang", "threshold")) == {
        ("low", 0.35),
        ("high", 0.85),
        (None, 0.7),
        ("rare", 0.7),
    }
    assert set(collect_rows(flagged_df.where("flagged <> (toxic = 1)"), "lang")) == {
        ("rare",)
    }


def test_query_is_accurate_on_held_out_documents(spark, sample_tables):
    scored_df = toxicity_scores(spark, sample_tables("0.1"))
    labelled_pdf = (
        scored_df.join(
            read_table(spark, sample_tables("0.1"), "labels"), "doc_id", "left"
        )
        .toArrow()
        .to_pandas()
    )
    held_out_pdf = labelled_pdf[labelled_pdf.held_out]
    assert len(labelled_pdf) == 10_000 and labelled_pdf.score.between(0, 1).all()
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.8
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.01
