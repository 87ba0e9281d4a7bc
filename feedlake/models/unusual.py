"""Anomaly scoring of transactions against account and customer segment baselines.

A baseline covers five features: the payment *kind* (channel and direction), the typical amount for
that kind, the time of day, the currency, and the *pace* (distinct payees per day). Each feature
yields a surprise score, the negative log-likelihood of the transaction. Account baselines are
computed leave-one-out, so that an outlier cannot bias its own baseline. The first three features
are smoothed with a segment prior, which matters most for accounts with little history.

Transactions are shuffled by account once, and the baselines are computed with window functions.
Hot accounts that are too large for one task are aggregated instead, and the results joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    expm1,
    floor,
    greatest,
    hour,
    isnotnull,
    isnull,
    lag,
    lit,
    log,
    log1p,
    struct,
    when,
    xxhash64,
)

from feedlake.functions.text import normalize_code
from feedlake.functions.times import day_of
from feedlake.models.behaviour import CHANNEL_SHARES
from feedlake.operators.ledger import drop_null_rows
from feedlake.operators.versions import deduplicate_by_id
from feedlake.scaling.joins import has_hot_key, skew_join
from feedlake.scaling.scratch import materialize

# Weight of the segment prior, as an equivalent number of the account's own transactions.
_PRIOR_TRANSACTIONS = 5.0
# Variance floor for log amounts: allow about 25% variation even if an account's amounts are equal.
_MIN_VARIANCE = 0.25**2
# Priors: the probability of an additional payee on the same day, and the pseudocount for a
# currency that the account has not used.
_NEW_PAYEE_PROBABILITY = 0.2
_UNSEEN_CURRENCY_PRIOR = 0.1
_HOURS_PER_DAYPART = 6
_DEFAULT_SEGMENT = {"segment": "unknown"}
_ACCOUNT_DAY_KEY = ("accountid", "unit", "day")
_FEATURE_KEY = ("kind", "daypart")
_OUTPUT_COLUMNS = (
    "transactionid",
    "accountid",
    "transactiondatetime",
    "amount",
    "channel",
)


def score_transactions(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each transaction with an anomaly ``score``, the sum of its five surprise scores.

    Higher scores are more anomalous. ``usual_amount`` is the account's typical amount for this kind
    of payment, and ``main_reason`` names the largest component. Only amounts above the typical one
    add to the score. The score is null if the account or amount is null.
    """
    events = transactions.select(*_OUTPUT_COLUMNS, *_currency_and_payee_columns())
    account_segments = materialize(_get_account_segments(accounts, customers))
    valid_events = drop_null_rows(events, "accountid", "amount").withColumns(
        _feature_columns()
    )
    segmented = skew_join(valid_events, account_segments, "accountid", "left").fillna(
        _DEFAULT_SEGMENT
    )
    segment_baselines = materialize(
        _compute_baselines(segmented, "segment").withColumnRenamed("own", "habit")
    )

    is_hot_or_null = has_hot_key(transactions, ["accountid"]) | isnull("accountid")
    windowed = _add_stats_with_windows(events.filter(~is_hot_or_null), account_segments)
    enriched = windowed.unionByName(
        _add_stats_with_joins(events.filter(is_hot_or_null), account_segments)
    )

    log_amount = _log_amount()
    mean = _smoothed_mean("sum", log_amount, "of_kind")
    variance = greatest(
        _smoothed_mean("squares", log_amount**2, "of_kind") - mean**2,
        lit(_MIN_VARIANCE),
    )
    excess = when(log_amount > mean, log_amount - mean).when(log_amount <= mean, 0.0)
    scores = {
        "amount_surprise": excess**2 / (2 * variance),
        "channel_surprise": F.abs(log(_smoothed_mean("of_kind", 1, "overall"))),
        "time_surprise": F.abs(log(_smoothed_mean("at_daypart", 1, "overall"))),
        "currency_surprise": col("currency_surprise"),
        "pace_surprise": when(col("amount") < 0, col("pace_surprise")).otherwise(0.0),
    }
    named_scores = [
        struct(name, lit(name.removesuffix("_surprise"))) for name in scores
    ]
    top_score = greatest(
        *[pair.cast("struct<value double, name string>") for pair in named_scores]
    )
    return (
        skew_join(
            enriched,
            segment_baselines,
            ["segment", *_FEATURE_KEY],
            "left",
            keys_like=segmented,
        )
        .withColumns({"usual_amount": F.round(expm1(mean), 2), **scores})
        .select(*_OUTPUT_COLUMNS, "customerid", "segment", "usual_amount", *scores)
        .withColumn("score", sum(map(col, scores)))
        .withColumn("main_reason", when(isnotnull("score"), top_score["name"]))
    )


def _feature_columns() -> dict[str, Column]:
    """Build the ``kind``, ``daypart`` and ``day`` feature columns.

    Unknown channels share one category, so an account has at most a few dozen feature buckets.
    """
    channels = [
        channel.lower() for group in CHANNEL_SHARES.values() for channel in group
    ]
    channel = coalesce(array_position(lit(channels), normalize_code("channel")), lit(0))
    daypart = floor(hour("transactiondatetime") / _HOURS_PER_DAYPART)
    return {
        "kind": 2 * channel + (col("amount") < 0).cast("int"),
        "daypart": coalesce(daypart, lit(-1)),
        "day": coalesce(day_of("transactiondatetime").cast("string"), lit("")),
    }


def _currency_and_payee_columns() -> list[Column]:
    is_manual = isnotnull("transactiondatetime") & ~normalize_code(
        "channel"
    ).eqNullSafe("automated")
    payee = when(
        is_manual & (col("amount") < 0), xxhash64(normalize_code("description"))
    )
    return [
        coalesce(normalize_code("currency"), lit("")).alias("unit"),
        payee.alias("payee"),
    ]


def _log_amount() -> Column:
    return log1p(F.abs("amount"))


def _get_account_segments(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    account_customers = deduplicate_by_id(
        accounts.select("accountid", "customerid"), "accountid"
    )
    segments = customers.groupBy("customerid").agg(
        F.max(normalize_code("customersegment")).alias("segment")
    )
    return skew_join(
        account_customers, segments, "customerid", "left", keys_like=accounts
    )


def _add_stats_with_windows(
    events: DataFrame, account_segments: DataFrame
) -> DataFrame:
    """Add account baselines and daily scores using windows, then join the customer and segment."""
    payee = col("payee")
    has_amount = isnotnull("amount")
    previous_payee = lag(payee).over(
        Window.partitionBy(*_ACCOUNT_DAY_KEY).orderBy(payee)
    )
    counters = {
        "count": lit(1),
        "payees": (payee.isNotNull() & ~payee.eqNullSafe(col("before"))).cast("int"),
        "further": when(payee != col("before"), 1).otherwise(0),
    }
    return (
        events.repartition("accountid")
        .withColumns(_feature_columns())
        .withColumn("before", previous_payee)
        .withColumns(counters)
        .withColumns(_daily_anomaly_scores())
        .withColumn(
            "own",
            _baseline_stats(
                "accountid", when(has_amount, 1), _log_amount(), _log_amount() ** 2
            ),
        )
        .join(account_segments, "accountid", "left")
        .fillna(_DEFAULT_SEGMENT)
        .withColumns(
            {name: when(has_amount, col(name)) for name in ("customerid", "segment")}
        )
        .drop("before", *counters)
    )


def _add_stats_with_joins(events: DataFrame, account_segments: DataFrame) -> DataFrame:
    """Add the same columns as :func:`_add_stats_with_windows`, using aggregations and joins.

    Handles accounts of any size, and events with a null ``accountid``.
    """
    events = events.withColumns(_feature_columns())
    bucket_stats = _compute_baselines(
        drop_null_rows(events, "accountid", "amount"), "accountid"
    )
    baselines = materialize(
        bucket_stats.join(account_segments, "accountid", "left").fillna(
            _DEFAULT_SEGMENT
        )
    )
    daily_scores = materialize(
        drop_null_rows(events, "accountid")
        .groupBy(*_ACCOUNT_DAY_KEY)
        .agg(F.count("*").alias("count"), count_distinct("payee").alias("payees"))
        .withColumn("further", greatest(col("payees") - 1, lit(0)))
        .withColumns(_daily_anomaly_scores())
        .drop("count", "payees", "further")
    )
    enriched = skew_join(events, baselines, ["accountid", *_FEATURE_KEY], "left")
    return skew_join(enriched, daily_scores, _ACCOUNT_DAY_KEY, "left", keys_like=events)


def _daily_anomaly_scores() -> dict[str, Column]:
    """Build the currency and pace scores, which are shared per account, currency and day.

    Within each such group, ``count`` must sum to the number of transactions, ``payees`` to the
    number of distinct payees, and ``further`` to the number of distinct payees after the first.
    """

    def sum_outside_group(metric: str) -> Column:
        return _sum_over_partition(metric, "accountid") - _sum_over_partition(
            metric, *_ACCOUNT_DAY_KEY
        )

    def smoothed_count(*partition_by: str) -> Column:
        return (
            _sum_over_partition("count", "accountid", *partition_by)
            - 1
            + _UNSEEN_CURRENCY_PRIOR
        )

    probability = (
        sum_outside_group("further") + _PRIOR_TRANSACTIONS * _NEW_PAYEE_PROBABILITY
    ) / (sum_outside_group("payees") + _PRIOR_TRANSACTIONS)
    return {
        "currency_surprise": log(smoothed_count() / smoothed_count("unit")),
        "pace_surprise": _sum_over_partition("further", *_ACCOUNT_DAY_KEY)
        * F.abs(log(probability)),
    }


def _compute_baselines(events: DataFrame, group_key: str) -> DataFrame:
    """Compute :func:`_baseline_stats` per ``group_key`` and feature bucket, as column ``own``."""
    bucket_totals = events.groupBy(group_key, *_FEATURE_KEY).agg(
        F.count("*").alias("count"),
        F.sum(_log_amount()).alias("sum"),
        F.sum(_log_amount() ** 2).alias("squares"),
    )
    baseline = _baseline_stats(group_key, col("count"), col("sum"), col("squares"))
    return bucket_totals.select(group_key, *_FEATURE_KEY, baseline.alias("own"))


def _baseline_stats(
    group_key: str, count: Column, log_amounts: Column, squares: Column
) -> Column:
    """Build a struct of window totals per ``group_key``: overall, by daypart and by kind."""
    return struct(
        _sum_over_partition(count, group_key).alias("overall"),
        _sum_over_partition(count, group_key, "daypart").alias("at_daypart"),
        _sum_over_partition(count, group_key, "kind").alias("of_kind"),
        _sum_over_partition(log_amounts, group_key, "kind").alias("sum"),
        _sum_over_partition(squares, group_key, "kind").alias("squares"),
    )


def _sum_over_partition(metric: Column | str, *partition_by: str) -> Column:
    return F.sum(metric).over(Window.partitionBy(*partition_by))


def _smoothed_mean(
    metric: str, current_value: Column | int, count_field: str
) -> Column:
    """Return the account's leave-one-out mean of a metric, smoothed with the segment prior."""
    prior = col(f"habit.{metric}") / col(f"habit.{count_field}")
    other_total = col(f"own.{metric}") - current_value
    return (other_total + _PRIOR_TRANSACTIONS * prior) / (
        col(f"own.{count_field}") - 1 + _PRIOR_TRANSACTIONS
    )
