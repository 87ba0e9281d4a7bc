"""Customer clustering by transaction channel usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from feedlake.operators.details import get_account_customer_pairs
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import materialize

#: Maps each customer feature column to the channels that count towards it.
CHANNEL_SHARES = {
    "pos_share": ("POS",),
    "digital_share": ("Online", "Mobile"),
    "cash_share": ("ATM", "Branch"),
    "automated_share": ("Automated",),
}


def compute_channel_shares(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the share of transactions per channel group for each customer with a transaction."""
    account_counts = transactions.groupBy("accountid").agg(
        count("*").alias("transactions"),
        *[
            count_if(col("channel").isin(*channels)).alias(name)
            for name, channels in CHANNEL_SHARES.items()
        ],
    )
    joined = skew_join(
        get_account_customer_pairs(accounts),
        account_counts,
        "accountid",
        keys_like=accounts,
    )
    shares = [
        (F.sum(name) / F.sum("transactions")).alias(name) for name in CHANNEL_SHARES
    ]
    return joined.groupBy("customerid").agg(*shares)


def cluster_customers(
    transactions: DataFrame, accounts: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Run k-means on :func:`compute_channel_shares` and add the cluster id as ``group_no``."""
    shares = materialize(compute_channel_shares(transactions, accounts))
    # Spark's k-means fails with fewer than two distinct points.
    if shares.select(*CHANNEL_SHARES).distinct().limit(2).count() < 2:
        return shares.withColumn("group_no", lit(0))
    features = VectorAssembler(
        inputCols=list(CHANNEL_SHARES), outputCol="features"
    ).transform(shares)
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="group_no"
    ).fit(features)
    return model.transform(features).drop("features")
