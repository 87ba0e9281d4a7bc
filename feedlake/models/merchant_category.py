"""Predict a card transaction's merchant category from its description, amount and channel.

The model is naive Bayes over the words of the description. Merchant names make the vocabulary
grow with the data, so the weights are joined as a table instead of broadcast as a matrix.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    explode,
    floor,
    isnotnull,
    lit,
    log1p,
    regexp_extract_all,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)

from feedlake.models.holdout import held_out
from feedlake.operators.versions import deduplicate_by_id
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import ScratchDir, materialize

log = logging.getLogger(__name__)

# Pseudo-count for smoothing each feature's category counts towards the class priors.
_PRIOR_PAYMENTS = 1.0
# A feature present in every payment. It carries the class priors, so there is always a prediction.
_BIAS_FEATURE = ""


def impute_categories(transactions: DataFrame) -> DataFrame:
    """Return one row per card transaction with ``merchantcategory`` and ``predicted_category``.

    A transaction counts as a card transaction if any row of its type has a category. Payments with
    identical features are scored only once.
    """
    with ScratchDir(transactions.sparkSession, "categories") as scratch:
        labelled = transactions.filter(isnotnull("merchantcategory"))
        card_types = scratch.keep(labelled.select("transactiontypeid").distinct())
        card_transactions = skew_join(
            transactions, card_types, "transactiontypeid", "left_semi"
        )
        payments = scratch.keep(
            deduplicate_by_id(card_transactions, "transactionid")
            .select(
                "transactionid",
                "merchantcategory",
                held_out("transactionid"),
                _extract_features(),
            )
            .withColumn("pattern", xxhash64("clues"))
        )
        weights = scratch.keep(_fit_weights(payments))
        predictions = scratch.keep(_predict(payments, weights))
        imputed = skew_join(payments.drop("clues"), predictions, "pattern", "left")
        return materialize(imputed.drop("pattern"))


def report_accuracy(predictions: DataFrame) -> float | None:
    """Log and return the accuracy on labelled holdout rows."""
    is_correct = equal_null("merchantcategory", "predicted_category").cast("double")
    holdout = predictions.filter(col("held_out") & isnotnull("merchantcategory"))
    num_rows, accuracy = holdout.agg(count("*"), avg(is_correct)).first()
    log.info("Merchant category accuracy on %d held-out rows: %s", num_rows, accuracy)
    return accuracy


def _extract_features() -> Column:
    """Extract description words (no store numbers), a channel/amount bucket and a bias feature."""
    words = regexp_extract_all(
        upper(coalesce("description", lit(""))), lit(r"\p{L}+"), 0
    )
    amount_bucket = floor(log1p(F.abs("amount")))
    feature_cross = concat_ws("/", lit(""), upper(trim("channel")), amount_bucket)
    return array_union(words, array(feature_cross, lit(_BIAS_FEATURE))).alias("clues")


def _fit_weights(payments: DataFrame) -> DataFrame:
    """Compute the log-odds weight of each observed pair of feature (``clue``) and ``category``."""
    training_data = payments.filter(
        isnotnull("merchantcategory") & ~col("held_out")
    ).select(col("merchantcategory").alias("category"), "clues")
    priors = training_data.groupBy("category").agg(
        (count("*") / training_data.count()).alias("share")
    )
    exploded = training_data.select(explode("clues").alias("clue"), "category")
    counts = exploded.groupBy("clue", "category").count()
    feature_weight = log1p(col("count") / (_PRIOR_PAYMENTS * col("share")))
    weight = when(col("clue") == _BIAS_FEATURE, F.log("share")).otherwise(
        feature_weight
    )
    with_priors = skew_join(counts, priors, "category", keys_like=training_data)
    return with_priors.select("clue", "category", weight.alias("weight"))


def _predict(payments: DataFrame, weights: DataFrame) -> DataFrame:
    features = payments.select("pattern", explode("clues").alias("clue"))
    # Sum as decimals so that tie-breaking is deterministic regardless of row order.
    log_odds = F.sum(col("weight").cast("decimal(8,5)"))
    return (
        skew_join(features.distinct(), weights, "clue", keys_like=features)
        .groupBy("pattern", "category")
        .agg(log_odds.alias("log_odds"))
        .groupBy("pattern")
        .agg(
            F.max(struct("log_odds", "category"))["category"].alias(
                "predicted_category"
            )
        )
    )
