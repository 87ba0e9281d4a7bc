"""Mix sources to target weights, using weighted sampling for the final partial epoch.

A source whose target is 2.4 times its size contributes every document twice. The remaining 0.4 is
sampled without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential key
divided by its quality, and documents are selected in key order until the budget is met.

Only keys and sizes are sorted. This yields a cutoff key per source that documents are compared
against map-side, so no text is shuffled as long as there are few enough sources to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    md5,
    nanvl,
    regexp_count,
    regexp_replace,
    sequence,
    sqrt,
    struct,
    substring,
    try_divide,
    unhex,
    when,
)

from feedlake.functions.constants import inline_table
from feedlake.functions.text import unique_column_name
from feedlake.llm.documents import KEY, document_key, deterministic_uniform
from feedlake.scaling.blocks import BLOCK_COLUMN, assign_blocks
from feedlake.scaling.joins import skew_join
from feedlake.scaling.scans import scan
from feedlake.scaling.scratch import ScratchDir, materialize

#: Takes one row per ``source``, with its ``source_size``, and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Replaces a null, NaN, zero or negative quality. Such documents are sampled last.
MIN_QUALITY = 1e-9

# Null-safe join key that keeps the null source distinct from every named source.
_SOURCE_KEY = "coalesce('+' || string(source), '')"


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = inline_table(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        join_condition = col("source").eqNullSafe(col("name"))
        return sources.join(broadcast(lookup), join_condition, "left").drop("name")

    return add_weights


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keys, order = ["all"], ["unnamed", "name"]
        keyed = sources.withColumns(
            {"all": lit(0), "unnamed": isnull("source"), "name": expr(_SOURCE_KEY)}
        )
        ranked = scan(
            assign_blocks(keyed, keys, order), keys, order, total={"rank": lit(1)}
        )
        weight = get(
            lit(list(map(float, cycle))), (col("rank") % len(cycle)).cast("int")
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def prose_ratio(text: Column | str = "text") -> Column:
    """Return a simple quality score: the fraction of characters that are letters or whitespace."""
    non_prose_chars = length(regexp_replace(text, r"[\p{L}\p{M}\s]+", ""))
    return 1 - try_divide(non_prose_chars, length(text))


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``repeats``, how often each document appears in the mix, and the statistics behind it.

    A document's ``size`` is its word count. A total of ``budget`` times the corpus size is split
    across sources by weight. Each ``target`` is capped at ``max_epochs`` times its ``source_size``,
    and the excess is redistributed to the other sources by weight. Each source ends up within half
    a document of its target.

    A null source is treated as a separate source. Sources with no words or no positive weight
    contribute nothing. Duplicate rows are sampled together, as one document of their combined size.
    Ties between keys are broken by content, so results are deterministic regardless of
    partitioning, provided ``quality`` depends only on the row. See :mod:`feedlake.llm` for the
    rules on ids and columns.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sample_key = _sampling_key(lit(1) if quality is None else quality, seed)
    source_key = expr(_SOURCE_KEY)
    doc_sizes = docs.groupBy("source", sample_key.alias("lot")).agg(
        F.sum(size).alias("words")
    )
    with ScratchDir(docs.sparkSession, "mix") as scratch:
        doc_sizes = scratch.keep(doc_sizes.withColumn("source_key", source_key))
        sources = doc_sizes.groupBy("source", "source_key").agg(
            F.sum("words").alias("source_size"), count("*").alias("documents")
        )
        weighted = scratch.keep(weights(scratch.keep(sources)))
        quotas = materialize(
            _compute_source_quotas(
                doc_sizes, _allocate_word_targets(weighted, budget, max_epochs)
            )
        )

    join_key = unique_column_name("source_key", docs)
    quota_col = unique_column_name("quota", docs)
    quota = col(quota_col)
    output_cols = {
        "size": size,
        "source_size": quota["source_size"],
        "target": quota["target"],
        "repeats": quota["epochs"]
        + when(quota["last_lot"] >= sample_key, 1).otherwise(0),
    }
    joined = skew_join(
        docs.withColumn(join_key, source_key),
        quotas.toDF(join_key, quota_col),
        join_key,
    )
    return joined.withColumns(output_cols).drop(join_key, quota_col)


def mix_sources(
    docs: DataFrame, weights: WeightFunction, **options: object
) -> DataFrame:
    """Explode each row of :func:`plan_mix` into ``repeats`` rows with a zero-based ``epoch``."""
    epochs = F.slice(sequence(lit(0), "repeats"), 1, col("repeats"))
    return plan_mix(docs, weights, **options).withColumn("epoch", explode(epochs))


def _sampling_key(quality: Column, seed: int) -> Column:
    """Return a struct of the document's exponential key, ``draw``, and a tie-breaking digest."""
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))
    draw = -log(deterministic_uniform(lit(seed), _row_key())) / least(
        weight, lit(1 / MIN_QUALITY)
    )
    return struct(draw.alias("draw"), _row_key().alias(KEY))


def _row_key() -> Column:
    """Append a source hash to the document key so rows differing only by source sample apart."""
    return concat(document_key(), substring(unhex(md5(expr(_SOURCE_KEY))), 1, 8))


def _allocate_word_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", least(weight * level, cap.cast("double"))
            )
        level = next_level


def _compute_source_quotas(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the ``quota`` per source key: size, target, full ``epochs``, cutoff ``last_lot``."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.drop("source").withColumn("epochs", epochs.cast("int"))
    # A source of n documents splits into a multiple of sqrt(n) blocks, each smaller than sqrt(n).
    block = floor(log("lot.draw") * sqrt("documents"))
    blocked = skew_join(doc_sizes, targets, "source_key").withColumn(
        BLOCK_COLUMN, block
    )
    running_totals = scan(
        blocked, ["source_key"], ["lot"], total={"before": col("words")}
    )

    remainder = col("target") - col("epochs") * col("source_size")
    sampled = running_totals.filter(col("before") + col("words") / 2 < remainder)
    cutoffs = sampled.groupBy("source_key").agg(F.max("lot").alias("last_lot"))
    quota = struct("source_size", "target", "epochs", "last_lot").alias("quota")
    return targets.join(cutoffs, "source_key", "left").select("source_key", quota)
