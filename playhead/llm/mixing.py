"""Resample a corpus to target domain weights when domain membership is probabilistic.

A document sampled at ``rate`` contributes ``rate * n_tokens * posterior`` expected tokens to each domain.
The rates that bring those totals closest to the targets are found by accelerated projected gradient
descent (Beck and Teboulle, 2009). Each step is one small aggregation and a projection, written as
native DataFrame expressions, so the per-document rates are never collected to the driver.
"""

import logging
from collections.abc import Mapping, Sequence
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    struct,
    zeroifnull,
    zip_with,
)

from playhead.llm.domains import fit_domains, with_domains
from playhead.llm.examples import draw
from playhead.operators.keyed import broadcast_if_small
from playhead.runtime import materialize_and_reset_stats

logger = logging.getLogger(__name__)

STEPS_PER_CHECKPOINT = 8


def plan_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float] | None = None,
    max_rate: float = 4.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``posteriors`` by domain, ``rate`` and ``copies`` for each row of ``docs``.

    ``labels`` has two columns, id and domain (such as source or language), for a subset of the documents.
    Null or empty text has zero tokens, and its posteriors equal the domain priors.
    """
    model = fit_domains(docs, labels)
    scored_docs = materialize_and_reset_stats(
        with_domains(docs, model).select("doc_id", "n_tokens", "posteriors")
    )
    targets = token_targets(
        expected_domain_tokens(scored_docs, len(model.domains)),
        model.domains,
        weights,
        max_rate,
    )
    plan = with_copies(fit_rates(scored_docs, targets, max_rate))
    return plan.withColumn(
        "posteriors", map_from_arrays(lit(model.domains), "posteriors")
    )


def expected_domain_tokens(
    scored_docs: DataFrame, n_domains: int, rate: Column | float = 1.0
) -> np.ndarray:
    """Return the expected token count per domain when documents are sampled at ``rate``."""
    totals = (
        F.sum(rate * col("n_tokens") * get("posteriors", domain))
        for domain in range(n_domains)
    )
    return np.array(scored_docs.agg(*map(zeroifnull, totals)).first(), float)


def token_targets(
    available_tokens: np.ndarray,
    domains: Sequence[str],
    weights: Mapping[str, float] | None = None,
    max_rate: float = 4.0,
    temperature: float = 2.0,
) -> np.ndarray:
    """Return the target token count per domain, preserving the corpus total even if a domain is scarce.

    Without ``weights``, shares are proportional to the token counts raised to ``1 / temperature``, which
    upweights small domains. Domains missing from ``weights`` get 0, and domains with no tokens are ignored.

    A domain that cannot fill its share at ``max_rate`` is capped, and the shortfall is redistributed to the
    others in proportion to their shares. The total falls short only if every requested domain is capped.
    """
    if weights and min(weights.values()) < 0:
        raise ValueError("weights cannot be negative")
    shares = (
        available_tokens ** (1 / temperature)
        if weights is None
        else np.array([weights.get(name, 0.0) for name in domains])
    )
    is_active = (shares > 0) & (available_tokens >= 1)
    # Leave headroom: some of a domain's tokens are in documents dominated by other domains,
    # and cannot be upsampled independently.
    effective_max_rate = (
        max(0.98 * max_rate, min(1.0, max_rate)) if is_active.sum() > 1 else max_rate
    )
    targets = np.zeros(len(domains))
    caps = effective_max_rate * available_tokens
    while is_active.any():
        targets[is_active] = (
            shares[is_active]
            / shares[is_active].sum()
            * (available_tokens.sum() - targets[~is_active].sum())
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        logger.warning(
            "too few tokens to fill the share of %s",
            ", ".join(compress(domains, exceeds_cap)),
        )
        targets = np.minimum(targets, caps)
        is_active = is_active & ~exceeds_cap
    return targets


def fit_rates(
    scored_docs: DataFrame,
    targets: np.ndarray,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Add a sampling ``rate`` in ``[0, max_rate]`` to a materialized DataFrame of ``n_tokens`` and ``posteriors``.

    Minimizes the squared residuals against ``targets``, each divided by its domain's available tokens.
    With steps measured per token, this scaling makes a step size of 1 stable. Descent starts from rates
    of 1 and stops when every relative residual is within ``tolerance`` or, if the targets are infeasible,
    when the totals stop changing. Rows without tokens or posteriors contribute to no domain.
    """
    totals = expected_domain_tokens(scored_docs, len(targets))
    available_tokens = np.maximum(totals, 1)
    initial_rate = min(1.0, max_rate)
    rates_df = scored_docs.withColumns(
        {"rate": lit(initial_rate), "_ahead": lit(initial_rate)}
    )
    totals = totals * initial_rate
    momentum_steps = 0
    prev_loss = np.inf
    stalled_steps = 0
    for step in range(1, max_steps + 1):
        residuals = (totals - targets) / available_tokens
        loss = residuals**2 @ available_tokens
        within_tolerance = np.abs(residuals).max() <= tolerance
        if (within_tolerance and not momentum_steps) or stalled_steps > 2:
            break
        # Reset momentum after an overshoot, and to confirm convergence at the actual rates, not the lookahead.
        momentum_steps = (
            momentum_steps + 1 if loss < prev_loss and not within_tolerance else 0
        )
        momentum = max(momentum_steps - 1, 0) / (momentum_steps + 2)
        gradient = aggregate(
            zip_with(
                "posteriors", lit(residuals.tolist()), lambda p, residual: p * residual
            ),
            lit(0.0),
            _add,
        )
        projected = greatest(
            lit(0.0), least(lit(float(max_rate)), col("_ahead") - zeroifnull(gradient))
        )
        rates_df = rates_df.withColumns({"rate": projected, "_earlier": col("rate")})
        rates_df = rates_df.withColumn(
            "_ahead", col("rate") + momentum * (col("rate") - col("_earlier"))
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            rates_df = materialize_and_reset_stats(rates_df)
        prev_totals = totals
        prev_loss = loss
        totals = expected_domain_tokens(rates_df, len(targets), col("_ahead"))
        stalled_steps = (
            stalled_steps + 1
            if np.abs((totals - prev_totals) / available_tokens).max() <= tolerance / 10
            else 0
        )
    if (
        max_residual := np.abs((totals - targets) / available_tokens).max()
    ) > tolerance:
        logger.warning(
            "the closest mixture found misses a target by %.2f%% of its domain",
            100 * max_residual,
        )
    return rates_df.drop("_ahead", "_earlier")


def with_copies(rates_df: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` by reproducible stochastic rounding of ``rate``, so its expected value equals the rate."""
    return rates_df.withColumn(
        "copies", floor(col("rate") + draw(f"mixture {seed}", "doc_id")).cast("int")
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` in ``plan``. Rows missing from the plan are kept once.

    Rows with a duplicate id all use the maximum ``copies`` planned for that id.
    """
    overrides = (
        plan.groupBy("doc_id")
        .agg(F.max("copies").alias("copies"))
        .filter("copies <> 1")
    )
    overrides = broadcast_if_small(materialize_and_reset_stats(overrides))
    repeated_rows = array_repeat(
        struct(docs["*"]), coalesce(overrides["copies"], lit(1))
    )
    return docs.join(overrides, docs["doc_id"] == overrides["doc_id"], "left").select(
        inline(repeated_rows)
    )


def _add(total: Column, term: Column) -> Column:
    return total + term
