import random
from collections import Counter

import numpy as np
import pytest

from playhead.llm import mixing
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

MEMBERSHIP_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"
LABEL_SCHEMA = "doc_id long, source string"


def fit_sampling_rates(spark, rows, targets, **options):
    rates_df = mixing.fit_rates(
        with_conflicting_columns(table(spark, rows, MEMBERSHIP_SCHEMA), "rate"),
        np.array(targets, float),
        **options,
    )
    return np.array(
        [rate for _, rate in sorted(collect_rows(rates_df, "doc_id", "rate"))]
    )


def test_rates_meet_targets_with_soft_domain_membership(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([3, 1, 0.5], 300)
    token_counts = rng.integers(0, 500, 300)
    target = token_counts.sum() / 3
    rates = fit_sampling_rates(
        spark,
        list(zip(range(300), token_counts.tolist(), posteriors.tolist())),
        [target] * 3,
        max_rate=10,
    )
    assert rates.min() == 0 and (rates * token_counts) @ posteriors == pytest.approx(
        [target] * 3, rel=0.003
    )


def test_infeasible_targets_yield_least_squares_solution(spark):
    rows = [(0, 100, [0.5, 0.5]), (1, 0, [1.0, 0.0]), (2, None, None)]
    assert fit_sampling_rates(spark, rows, [150, 50])[0] == pytest.approx(2, abs=0.01)
    assert fit_sampling_rates(spark, rows, [150, 50], max_rate=1.5)[0] == 1.5


def test_targets_sum_to_total_available_tokens():
    available_tokens = np.array([900.0, 100.0, 0.0])
    domains = ["big", "small", "absent"]
    assert mixing.token_targets(available_tokens, domains).tolist() == [750, 250, 0]
    capped_targets = mixing.token_targets(
        available_tokens,
        domains,
        {"big": 2, "small": 2, "absent": 1, "other": 5},
        max_rate=1,
    )
    assert capped_targets.tolist() == [900, 100, 0]
    assert not mixing.token_targets(available_tokens, domains, {}).any()


def test_shortfall_of_small_domains_is_redistributed_by_weight(caplog):
    available_tokens = np.array([6000.0, 3475.0, 500.0, 25.0])
    weights = {"big": 3, "middle": 1, "small": 1, "tiny": 1}
    assert mixing.token_targets(
        available_tokens, list(weights), weights
    ) == pytest.approx([5956.5, 1985.5, 1960, 98])
    assert (
        "small" in caplog.text and "tiny" in caplog.text and "middle" not in caplog.text
    )


@pytest.mark.parametrize("max_rate", [1, 4, np.inf])
def test_rare_domain_barely_affects_other_targets(max_rate):
    baseline_targets = mixing.token_targets(
        np.array([9e6, 1e6]), ["big", "small"], max_rate=max_rate
    )
    targets = mixing.token_targets(
        np.array([9e6, 1e6, 100]), ["big", "small", "rare"], max_rate=max_rate
    )
    assert targets[:2] == pytest.approx(
        baseline_targets, rel=0.005
    ) and targets.sum() == pytest.approx(10_000_100)


def test_overrepresented_source_is_downsampled_to_its_weight(spark):
    rng = random.Random(0)
    sources = rng.choices(["north", "south", "east"], [8, 1, 1], k=1500)
    texts = [generate_text(rng, rng.randint(10, 30), source) for source in sources]
    texts += [
        f"{generate_text(rng, 1)} {generate_text(rng, 1, 'east')}",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "copies", "rate", "posteriors"
    )
    weights = {"north": 2, "south": 1, "east": 1}
    plan_df = mixing.plan_mixture(
        docs_df,
        table(spark, [*enumerate(sources[:500]), (501, None)], LABEL_SCHEMA),
        weights,
    )

    plan_rows = sorted(
        collect_rows(plan_df, "doc_id", "n_tokens", "posteriors", "rate", "copies")
    )
    assert all(dict(row[2])[source] > 0.9 for row, source in zip(plan_rows, sources))
    total_tokens = sum(n_tokens for _, n_tokens, *_ in plan_rows)
    for source, weight in weights.items():
        expected_tokens = sum(
            rate * n_tokens * dict(posteriors)[source]
            for _, n_tokens, posteriors, rate, _ in plan_rows
        )
        sampled_tokens = sum(
            copies * n_tokens * dict(posteriors)[source]
            for _, n_tokens, posteriors, _, copies in plan_rows
        )
        assert (expected_tokens, sampled_tokens) == (
            pytest.approx(total_tokens * weight / 4, rel=0.005),
            pytest.approx(expected_tokens, rel=0.15),
        )

    mixed_df = mixing.apply_mixture(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(doc_id for (doc_id,) in collect_rows(mixed_df, "doc_id")) == Counter(
        {row[0]: row[4] for row in plan_rows}
    )


@pytest.mark.parametrize("texts", [[], ["one text", "one text", None]])
def test_every_document_is_sampled_once_without_labels(spark, texts):
    plan_df = mixing.plan_mixture(
        make_documents_df(spark, texts), table(spark, [], LABEL_SCHEMA), max_rate=1
    )
    assert collect_rows(plan_df, "posteriors", "rate", "copies") == [
        ([("unknown", 1)], 1, 1)
    ] * len(texts)
