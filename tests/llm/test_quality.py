"""The low-quality texts in this file are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from playhead.llm import quality, tasks
from playhead.llm.queries import quality_scores, read_table
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values():
    texts = pa.array(
        ["", "Go to 42 ###\n\nwait here.\nwait here.", "other"], pa.binary()
    )
    empty_stats, stats, _ = quality.text_statistics(texts)
    expected = [
        np.log(9),
        np.log1p(27 / 8),
        np.log1p(8 / 3),
        20 / 27,
        1 / 20,
        2 / 27,
        3 / 27,
        2 / 27,
    ]
    assert (
        stats.tolist()
        == pytest.approx([*expected, 4 / 8, 2 / 8, 2 / 8, 0, 1 / 3, 2 / 3])
        and not empty_stats.any()
    )


def test_text_statistics_are_independent_of_other_texts_in_batch():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS * 2], pa.binary())
    per_text_stats = [
        quality.text_statistics(texts[i : i + 1]) for i in range(len(texts))
    ]
    assert np.array_equal(quality.text_statistics(texts), np.vstack(per_text_stats))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = quality.FourierFeatures.draw(bandwidths, 20_000)(points)[:, :-1]
    exact_kernel = np.exp(
        -(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2
    )
    assert np.abs(features @ features.T - exact_kernel).max() < 0.03


def test_isotonic_regression_pools_adjacent_violators():
    bins = np.array([(2, 0.0, 0), (1, 0.2, 1), (1, 0.3, 1), (2, 0.9, 0), (4, 4.0, 4)])
    knots, probabilities = quality.fit_isotonic_curve(bins)
    assert (knots.tolist(), probabilities.tolist()) == (
        pytest.approx([0, 0.35, 1]),
        [0, 0.5, 1],
    )


def test_tree_sum_aggregates_partition_sums(spark, monkeypatch):
    monkeypatch.setattr(tasks, "SUMS_PER_TASK", 2)
    total = tasks.tree_sum(
        spark.range(100),
        lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()]),
        5,
    )
    assert total.tolist() == [100, 4950]


def test_separates_low_quality_text_from_prose_and_scores_edge_cases(spark):
    rng = random.Random(0)
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:30] * 20,
    ]
    texts = [
        transforms[doc_id % 6](generate_text(rng, rng.randint(30, 200)))
        for doc_id in range(360)
    ]
    labels = [(doc_id, int(doc_id % 6 < 3)) for doc_id in range(240)] + [
        (0, 1),
        (1, None),
        (2, 5),
        (None, 0),
        (9999, 0),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS),
        "score",
        "quality",
        "statistics",
    )
    model = quality.fit_quality(docs_df, table(spark, labels, LABEL_SCHEMA))
    scores = [
        score
        for _, score in sorted(
            collect_rows(quality.score_quality(docs_df, model), "doc_id", "score")
        )
    ]
    assert [score >= quality.THRESHOLD for score in scores[240:360]] == [
        doc_id % 6 < 3 for doc_id in range(240, 360)
    ]
    assert scores[360:364] == [0] * 4 and all(0 <= score <= 1 for score in scores)
    assert quality.score_quality(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(0, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, expected):
    docs_df = make_documents_df(spark, ["some text", "MORE ###"])
    model = quality.fit_quality(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert (
        collect_rows(quality.score_quality(docs_df, model), "score")
        == [(expected,)] * 2
    )


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, sample_tables):
    scored_df = quality_scores(spark, sample_tables("0.1")).where("held_out")
    held_out_pdf = (
        scored_df.join(read_table(spark, sample_tables("0.1"), "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert (
        len(held_out_pdf) > 700
        and (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95
    )
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.quality.mean(), abs=0.02
    )
