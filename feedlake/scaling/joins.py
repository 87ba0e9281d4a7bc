"""Equi-joins that broadcast small tables and salt hot keys to mitigate skew."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from feedlake.functions.text import quoted, unique_column_name
from feedlake.scaling.scratch import ScratchDir
from feedlake.scaling.sizes import (
    block_rows,
    fits_broadcast,
    fits_one_task,
    shuffle_partitions,
)

_SAMPLES_PER_BLOCK = 32
_MAX_HOT_KEYS = 1024
_SALTS_PER_PARTITION = 4
_BLOOM_FILTER_WORDS = 2**21


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    keys_like: DataFrame | None = None,
    right_like: DataFrame | None = None,
    spread_right: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed ``left`` to ``right`` on keys with matching names and types.

    The right side is broadcast if it fits ``spark.sql.autoBroadcastJoinThreshold``. Otherwise
    the left side is sampled for hot keys; their left rows are salted and their right rows are
    replicated once per salt. Adaptive query execution is not reliable here: it skips joins
    adjacent to an aggregate, and with thousands of shuffle partitions it sees only average
    block sizes. Sampling affects only partitioning, never the join result.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``condition`` is an extra
    join predicate. ``keys_like`` is sampled instead of a left side that is expensive to compute.
    If the right side of an inner join may also be skewed, pass ``right_like`` to sample for its
    hot keys. ``spread_right`` samples the right side itself, and also supports a left join with
    no condition. The result has the left columns followed by the non-key right columns.
    """
    allowed_join_types = (
        ("inner", "left", "left_semi", "left_anti")
        if right_like is None
        else ("inner",)
    )
    if spread_right:
        right_like = right
        allowed_join_types = ("inner", "left") if condition is None else ("inner",)
    if how not in allowed_join_types:
        raise ValueError(
            f"A {how} join would return rows that were repeated for their salts"
        )
    keys = [on] if isinstance(on, str) else list(on)
    salt_cols = []
    is_right_hot_key = None
    if fits_broadcast(right):
        right = broadcast(right)
    else:
        if hot_keys := _find_hot_keys(left if keys_like is None else keys_like, keys):
            salt_cols.append(unique_column_name("join_salt", left, right))
            left, right = _add_salt(left, right, keys, hot_keys, salt_cols[-1])
        if right_like is not None and (
            hot_keys := _find_hot_keys(right_like.dropna(subset=keys), keys)
        ):
            salt_cols.append(unique_column_name("second_join_salt", left, right))
            right, left = _add_salt(right, left, keys, hot_keys, salt_cols[-1])
            is_right_hot_key = expr(_key_hash_sql(keys)).isin(*hot_keys)

    right_aliases = {
        key: unique_column_name(f"right_{key}", left, right)
        for key in (*keys, *salt_cols)
    }
    join_conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    joined = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    if how == "left" and is_right_hot_key is not None:
        # A replicated left row matches on at least one salt, so drop its unmatched copies.
        joined = joined.filter(~is_right_hot_key | isnotnull(right_aliases[keys[0]]))
    return joined.drop(*salt_cols, *right_aliases.values())


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, scratch: ScratchDir
) -> DataFrame:
    """Filter a large ``df`` to the keys in ``keys_df``, so a later join need not shuffle all of it.

    Returns ``df`` unchanged if it is small enough to broadcast or the key set is too large to.
    """
    distinct_keys = keys_df.select(key).distinct()
    if fits_broadcast(df) or not fits_broadcast(distinct_keys):
        return df
    return scratch.keep(df.join(broadcast(distinct_keys), key, "left_semi"))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that cannot.

    Each key sets one of 2**27 bits, so the broadcast has at most 2**21 rows regardless of the
    number of keys. The key columns must have the same types in both DataFrames.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_col, bits_col = (
        unique_column_name(name, df, keys_df) for name in ("sieve_word", "sieve_bits")
    )
    word_index = pmod(shiftright(key_hash, 6), _BLOOM_FILTER_WORDS).alias(word_col)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias(bits_col))
    probed = df.select("*", word_index).join(broadcast(bitmap), word_col, "left")
    might_match = coalesce(bits_col, lit(0)).bitwiseAND(bit_mask) != 0
    output_cols = list(map(quoted, df.columns))
    return probed.filter(might_match).select(output_cols), probed.filter(
        ~might_match
    ).select(output_cols)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate for rows whose key :func:`skew_join` would salt."""
    hot_keys = _find_hot_keys(df, keys)
    return expr(_key_hash_sql(keys)).isin(*hot_keys) if hot_keys else lit(False)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return salt counts by key hash for the most frequent keys that exceed one block of rows.

    Any key dropped by the limit holds under 0.1% of the rows and is joined without salting.
    """
    if fits_one_task(df):
        return {}
    spark = df.sparkSession
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_rows(spark))
    sample = df.select(*keys).sample(
        fraction=samples_per_block / block_rows(spark), seed=0
    )
    key_counts = (
        sample.groupBy(expr(_key_hash_sql(keys)))
        .count()
        .filter(col("count") > samples_per_block)
    )
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(spark)
    return {
        key_hash: min(math.ceil(count / samples_per_block), max_salts)
        for key_hash, count in key_counts.orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    }


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Build SQL that hashes keys as strings, so integers of different widths hash the same."""
    return f"xxhash64({', '.join(f'string({quoted(key)})' for key in keys)})"


def _add_salt(
    skewed_side: DataFrame,
    replicated_side: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row of the skewed side and replicate the other side once per salt."""
    hash_sql = _key_hash_sql(keys)
    hot_hashes_sql = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    salt_counts_sql = ", ".join(
        f"{key_hash}L, {num_salts}" for key_hash, num_salts in hot_keys.items()
    )
    num_salts = expr(
        f"if({hash_sql} IN ({hot_hashes_sql}), map({salt_counts_sql})[{hash_sql}], 1)"
    )
    # Unlike a random salt, a hash is deterministic across task retries. Including the partition
    # ID also distributes duplicate rows.
    hashable_cols = (
        name
        for name, dtype in skewed_side.dtypes
        if not re.search("map<|variant", dtype)
    )
    entropy_col = next((name for name in hashable_cols if name not in keys), keys[0])
    salt_hash = xxhash64(lit(salt_col), spark_partition_id(), quoted(entropy_col))
    return (
        skewed_side.withColumn(salt_col, pmod(salt_hash, num_salts).cast("int")),
        replicated_side.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
    )
