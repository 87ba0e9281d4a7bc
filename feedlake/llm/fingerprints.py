"""Weighted MinHash fingerprints by consistent weighted sampling (Ioffe, 2010), in native Spark.

Each text is a bag of words weighted by term frequency. For every sample, a term with weight ``w``
gets two Gamma(2, 1) variates ``c`` and ``r`` and a uniform ``beta``, all seeded by the term::

    t = floor(ln(w) / r + beta)        a = c / exp(r * (t - beta + 1))

The term with the lowest ``a`` is sampled together with its ``t``. Two texts get the same sample
with a probability equal to their generalised Jaccard similarity.

The variates are built from three exponentials as ``c = e1 + e2``, ``r = e3 + ln(c / e1)`` and
``beta = e3 / r``, which makes them independent and correctly distributed. ``a`` then simplifies to
``e1 * exp(-r * t)``. Most terms occur once and have ``t = 0``, so they need no logarithms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    floor,
    format_string,
    get,
    length,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from feedlake.llm.documents import (
    KEY,
    join_results,
    select_key_and_text,
    deterministic_uniform,
)

#: Hexadecimal digits per sample.
SAMPLE_DIGITS = 8

# Samples are computed in bands, because the JVM does not JIT-compile very long generated methods.
_BAND = range(4)


def fingerprint_documents(docs: DataFrame, num_samples: int = 64) -> DataFrame:
    """Add a ``fingerprint`` string of each full text, for use with :func:`fingerprint_similarity`.

    Text is lowercased and split on ASCII whitespace. Null, empty and blank texts share one
    fingerprint. Identical texts, and therefore duplicate rows, have identical fingerprints. See
    :mod:`feedlake.llm` for the conventions on ids and columns.
    """
    return join_results(
        docs,
        compute_signatures(
            compute_term_weights(select_key_and_text(docs), [KEY]), [KEY], num_samples
        ),
    )


def compute_term_weights(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys, hash (``term``) and count (``weight``) for each distinct word in ``text``.

    Words are counted within each row to avoid a shuffle. Text without words gets a placeholder term.
    """
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(r"\S+"), 0)
    hashes = sort_array(transform(words, lambda word: xxhash64(word)))
    run_ends = F.filter(
        sequence(lit(0), size("hashes")),
        lambda end: ~get("hashes", end - 1).eqNullSafe(get("hashes", end)) & (end > 0),
    )
    run_start = coalesce(get("ends", col("run") - 1), lit(0))
    return (
        texts.select(*keys, hashes.alias("hashes"))
        .withColumn("ends", run_ends)
        .select("*", posexplode_outer("ends").alias("run", "end"))
        .select(
            *keys,
            coalesce(get("hashes", run_start), lit(0)).alias("term"),
            coalesce(col("end") - run_start, lit(1)).alias("weight"),
        )
    )


def compute_signatures(
    terms: DataFrame, keys: Sequence[str], num_samples: int = 64
) -> DataFrame:
    """Compute one ``fingerprint`` per group of ``keys`` from its terms and their positive weights.

    Each sample is stored as a hash of its ``a``, which is equal only for the same term and ``t``.
    """
    if num_samples < 1 or num_samples % len(_BAND):
        raise ValueError(f"The number of samples must be a multiple of {len(_BAND)}")
    bands = explode(lit(list(range(num_samples // len(_BAND))))).alias("band")
    non_unit_weight = col("weight") != 1
    df = terms.select(
        *keys, "term", when(non_unit_weight, log("weight")).alias("log_weight")
    )
    df = df.select("*", bands).withColumn("seed", xxhash64("term", "band"))
    for step in zip(*(_sampling_steps(sample_idx).items() for sample_idx in _BAND)):
        df = df.withColumns(dict(step))

    hex_samples = [
        format_string(f"%0{SAMPLE_DIGITS}x", F.hash(F.max(f"rank{n}"))) for n in _BAND
    ]
    sorted_bands = sort_array(collect_list(struct("band", "digits")))["digits"]
    return (
        df.groupBy(*keys, "band")
        .agg(concat(*hex_samples).alias("digits"))
        .groupBy(*keys)
        .agg(array_join(sorted_bands, "").alias("fingerprint"))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two texts as the fraction of matching fingerprint samples."""
    starts = sequence(lit(1), length(left), lit(SAMPLE_DIGITS))

    def samples_match(start: Column) -> Column:
        return substring(left, start, SAMPLE_DIGITS) == substring(
            right, start, SAMPLE_DIGITS
        )

    return array_size(F.filter(starts, samples_match)) / array_size(starts)


def _sampling_steps(sample_idx: int) -> dict[str, Column]:
    """Return the column expressions that compute one sample's ``rank``, which is ``exp(-a)``.

    When the weight is 1, all columns except the last short-circuit to null.
    """
    u1, u2, u3 = (
        deterministic_uniform(col("seed").bitwiseXOR(3 * sample_idx + n))
        for n in range(3)
    )
    e1, e3, r, t = (col(f"{name}_{sample_idx}") for name in ("e1", "e3", "r", "t"))
    log_weight = col("log_weight")
    return {
        f"e1_{sample_idx}": when(log_weight.isNotNull(), -log(u1)),
        f"e3_{sample_idx}": when(log_weight.isNotNull(), -log(u3)),
        f"r_{sample_idx}": e3 + log((e1 - log(u2)) / e1),
        f"t_{sample_idx}": floor((log_weight + e3) / r),
        f"rank{sample_idx}": when(t != 0, exp(-e1 * exp(-r * t))).otherwise(u1),
    }
