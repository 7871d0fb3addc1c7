"""URL filtering with allow and block rules, falling back to a likelihood ratio of character language models.

One Markov model is trained on accepted URLs and one on rejected URLs. A URL's score is the difference
of its per-character log-likelihoods, and a logistic curve fitted on held-out URLs converts the score to
the probability that the URL should be blocked. The held-out URLs also select the smoothing strength,
since n-grams seen only once or twice would otherwise overfit to noisy labels.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    exp,
    expr,
    lower,
    pmod,
    regexp_extract,
    startswith,
    transform,
    translate,
    when,
    xxhash64,
)

from cardmart.functions.sql import look_up, aliased_columns
from cardmart.llm.corpus import is_valid_text
from cardmart.llm.logistic import sigmoid
from cardmart.llm.markov import MarkovModel, fit_markov_models, with_likelihoods
from cardmart.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Rules are embedded in the query plan as a literal, so their number is capped.
MAX_RULES = 100_000

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_ARRAY_TYPE = (
    "array<struct<length: int, verdict: string, name: string, path: string>>"
)
# One in this many labelled URLs is held out from training for calibration.
_CALIBRATION_INTERVAL = 5
# Smoothing strengths to try, starting from plain Witten-Bell smoothing.
_SMOOTHING_CANDIDATES = (1.0, 4.0, 16.0, 64.0, 256.0)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"A rule needs a host, and the verdict {ALLOW!r} or {BLOCK!r}."
            )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest rule matching ``host`` and ``path``, using one hash lookup per host suffix."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"There may be at most {MAX_RULES} rules.")
    rules_by_host = defaultdict(list)
    for rule in rules:
        name = rule.host + rule.path
        rules_by_host[rule.host].append(
            {
                "length": len(name),
                "verdict": rule.verdict,
                "name": name,
                "path": rule.path,
            }
        )
    host_suffixes = (
        f"substring_index(host, '.', -{depth})"
        for depth in {host.count(".") + 1 for host in rules_by_host} or {1}
    )
    host_rules = concat(
        *(
            expr(
                f"coalesce({look_up(suffix, rules_by_host, _RULE_ARRAY_TYPE)}, array())"
            )
            for suffix in host_suffixes
        )
    )
    return array_max(
        F.filter(host_rules, lambda rule: startswith("path", rule["path"]))
    )


def apply_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, plus the name and ``verdict`` of the longest matching ``rule``, if any.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and
    the path from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    When matching rules tie on length, a block rule takes precedence.
    """
    host, path = (
        regexp_extract(is_valid_text("url"), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    url_parts = {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
    with_rules_df = pages_df.withColumns(url_parts).withColumn(
        "rule", _match_longest_rule(rules)
    )
    return with_rules_df.withColumns(
        {"rule": col("rule")["name"], "verdict": col("rule")["verdict"]}
    )


@dataclass(frozen=True)
class UrlModel:
    """Two language models, their smoothing, and a linear calibration from log-likelihood ratio to block log-odds."""

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0
    smoothing: float = 1.0

    def with_log_ratios(
        self, pages_df: DataFrame, output_col: str, smoothings: Sequence[float]
    ) -> DataFrame:
        """Add an array of each full, lowercased ``url``'s score per smoothing value. Null URLs are treated as empty."""
        scored_df = with_likelihoods(
            pages_df,
            output_col,
            lower(is_valid_text("url")),
            (self.rejected, self.accepted),
            smoothings,
        )
        return scored_df.withColumn(
            output_col, transform(output_col, lambda pair: pair[0] - pair[1])
        )

    def judge(self, pages_df: DataFrame) -> DataFrame:
        """Add each ``url``'s ``block_probability``."""
        output_col = "block_probability"
        log_odds = col(output_col)[0] * self.slope + self.intercept
        return self.with_log_ratios(pages_df, output_col, [self.smoothing]).withColumn(
            output_col, 1 / (1 + exp(-log_odds))
        )


def _calibrate(
    ratios: np.ndarray, counts: np.ndarray, blocked_counts: np.ndarray
) -> tuple[float, float, float]:
    """Fit Platt scaling, regularized towards slope 1 and intercept 0, and return (log loss, slope, intercept)."""
    inputs = np.column_stack([ratios, np.ones(len(ratios))])
    prior, weights = np.array([1.0, 0.0]), np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * predicted - blocked_counts) + weights - prior
        weights -= np.linalg.solve(
            (inputs.T * counts * predicted * (1 - predicted)) @ inputs + np.eye(2),
            gradient,
        )
    log_odds = inputs @ weights
    return (
        float(counts @ np.logaddexp(0, log_odds) - blocked_counts @ log_odds),
        *weights.tolist(),
    )


def fit_url_model(
    examples_df: DataFrame, max_context: int = 5, max_grams: int = 500_000
) -> UrlModel:
    """Train a model on every distinct ``url`` whose ``verdict`` is allow or block.

    If either class is missing, the returned model blocks nothing.
    See ``fit_markov_models`` for ``max_context`` and ``max_grams``.
    """
    labelled_df = examples_df.where(col("verdict").isin(ALLOW, BLOCK))
    labelled_df = materialize(
        labelled_df.select(
            "verdict", lower(is_valid_text("url")).alias("url")
        ).distinct()
    )
    is_holdout = pmod(xxhash64("url"), _CALIBRATION_INTERVAL) == 0
    model = UrlModel(
        *fit_markov_models(
            labelled_df.where(~is_holdout), (ALLOW, BLOCK), max_context, max_grams
        )
    )
    if model.accepted.is_uniform or model.rejected.is_uniform:
        return replace(model, slope=0.0, intercept=-np.inf)

    scored_df = model.with_log_ratios(
        labelled_df.where(is_holdout), "ratios", _SMOOTHING_CANDIDATES
    )
    trials_df = scored_df.selectExpr(
        "verdict", "posexplode_outer(ratios) AS (trial, ratio)"
    )
    # Per-character ratios fall in a narrow range, so rounding them keeps the histogram small.
    bins = trials_df.groupBy("trial", F.round("ratio", 3).alias("ratio"))
    histogram_df = bins.agg(
        *aliased_columns(count="count(*)", blocked=f"count_if(verdict = '{BLOCK}')")
    )
    trial_ids, *columns = (
        column.to_numpy() for column in histogram_df.toArrow().sort_by("ratio").columns
    )
    fits = [
        _calibrate(*(column[trial_ids == trial_id] for column in columns))
        for trial_id in range(len(_SMOOTHING_CANDIDATES))
    ]
    (_, slope, intercept), smoothing = min(zip(fits, _SMOOTHING_CANDIDATES))
    return replace(model, slope=slope, intercept=intercept, smoothing=smoothing)


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    max_probability: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules``, then block unmatched URLs whose ``block_probability`` exceeds ``max_probability``.

    If no model is given, one is trained on the pages that match a rule. Rows are scored independently,
    so duplicates are allowed; a null URL is treated as empty. Existing columns with the output column
    names are overwritten, and an empty input produces an empty result.
    """
    with_rules_df = apply_rules(pages_df, rules)
    scored_df = (model or fit_url_model(with_rules_df)).judge(with_rules_df)
    model_verdict = when(col("block_probability") > max_probability, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))
