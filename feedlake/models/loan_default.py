"""Predict a loan's probability of default from features known at origination.

A rate of 7% is high for a mortgage and low for a personal loan, so each feature is standardized
within its loan type. A logistic regression is then fitted on those z-scores together with the
loan type's own default rate.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    stddev,
    trim,
    try_divide,
    unix_date,
)

from feedlake.functions.text import normalize_code
from feedlake.functions.times import day_of
from feedlake.models.holdout import held_out
from feedlake.operators.versions import deduplicate_by_id
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import materialize

log = logging.getLogger(__name__)

_FEATURES = ("rate", "principal", "duration", "start")
# Pseudo-count for smoothing each loan type's default rate towards the overall rate.
_PRIOR_LOANS = 20
# Clip z-scores to this magnitude so that a single data entry error cannot dominate.
_MAX_DEVIATION = 4.0
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class EvaluationMetrics:
    """Model metrics on the holdout loans with a known outcome."""

    loans: int
    area_under_roc: float | None
    mean_score: float | None
    default_rate: float | None


def score_loans(loans: DataFrame) -> DataFrame:
    """Return one row per loan: ``loanid``, ``defaulted``, ``held_out`` and ``score`` (0 to 1)."""
    loan_features = materialize(
        deduplicate_by_id(loans, "loanid").select(
            "loanid",
            (lower(trim("status")) == "defaulted").alias("defaulted"),
            held_out("loanid"),
            coalesce(normalize_code("loantype"), lit("")).alias("kind"),
            col("interestrate").cast("double").alias("rate"),
            log1p(F.abs("principalamount")).alias("principal"),
            col("termmonths").cast("double").alias("duration"),
            unix_date(day_of("startdate")).cast("double").alias("start"),
        )
    )
    is_train = isnotnull("defaulted") & ~col("held_out")
    label = col("defaulted").cast("double")
    base_rate = loan_features.filter(is_train).agg(avg(label)).first()[0]
    output_cols = ["loanid", "defaulted", "held_out"]
    if base_rate in (None, 0.0, 1.0):
        return loan_features.select(
            *output_cols, lit(0.5 if base_rate is None else base_rate).alias("score")
        )

    type_stats = (
        loan_features.filter(is_train)
        .groupBy("kind")
        .agg(
            (
                (F.sum(label) + _PRIOR_LOANS * base_rate) / (count("*") + _PRIOR_LOANS)
            ).alias("risk"),
            *[avg(feature).alias(f"usual_{feature}") for feature in _FEATURES],
            *[stddev(feature).alias(f"spread_{feature}") for feature in _FEATURES],
        )
    )
    with_stats = skew_join(loan_features, type_stats, "kind", "left")
    smoothed_rate = coalesce("risk", lit(base_rate))
    features = [
        F.log(smoothed_rate / (1 - smoothed_rate)),
        *map(_clipped_z_score, _FEATURES),
    ]
    training_data = with_stats.filter(is_train).select(
        label.alias("label"), array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=0.005, tol=1e-4).fit(training_data)

    weighted = (x * float(w) for x, w in zip(features, model.coefficients, strict=True))
    log_odds = sum(weighted, lit(model.intercept))
    return with_stats.select(*output_cols, (1 / (1 + exp(-log_odds))).alias("score"))


def report_metrics(scores: DataFrame) -> EvaluationMetrics:
    """Log and return metrics for the holdout loans, computed from a histogram of their scores."""
    bins = (
        scores.filter(col("held_out") & isnotnull("defaulted"))
        .groupBy(floor(col("score") * _SCORE_BINS))
        .agg(count_if("defaulted"), count_if(~col("defaulted")), F.sum("score"))
        .collect()
    )
    num_pos = num_neg = concordant_pairs = score_sum = 0
    for _, bin_pos, bin_neg, bin_score_sum in sorted(bins):
        concordant_pairs += bin_pos * (num_neg + bin_neg / 2)
        num_pos = num_pos + bin_pos
        num_neg = num_neg + bin_neg
        score_sum = score_sum + bin_score_sum
    num_loans = num_pos + num_neg
    metrics = EvaluationMetrics(
        loans=num_loans,
        area_under_roc=(
            concordant_pairs / (num_pos * num_neg) if num_pos and num_neg else None
        ),
        mean_score=score_sum / num_loans if num_loans else None,
        default_rate=num_pos / num_loans if num_loans else None,
    )
    log.info("Loan default scores on held-out loans: %s", metrics)
    return metrics


def _clipped_z_score(term: str) -> Column:
    z_score = try_divide(col(term) - col(f"usual_{term}"), col(f"spread_{term}"))
    imputed = coalesce(z_score, lit(0.0))
    return greatest(least(imputed, lit(_MAX_DEVIATION)), lit(-_MAX_DEVIATION))
