"""Read documents and join computed results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    md5,
    shiftrightunsigned,
    substring,
    unhex,
    xxhash64,
)

from feedlake.functions.text import unique_column_name
from feedlake.scaling.joins import skew_join
from feedlake.scaling.sizes import estimated_bytes
from feedlake.sources.dataset import Dataset

KEY = "doc_key"
KEY_BYTES = 12

# A Parquet file of up to this size may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 2**27
_MIN_PARTITION_BYTES = 2**20


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning a single small file to parallelise costly text processing."""
    df = Dataset(spark, data_dir).read(table_name)
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_PARTITION_BYTES
    )
    if (
        num_partitions > 1
        and size_bytes <= _ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(num_partitions, df.columns[0])
    return df


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Return a 96-bit digest of a document's id and text, for use as a join key.

    Unlike the id, it is never null and distinguishes different texts that share an id. Rows with
    the same key get the same results, so joining on it neither drops nor duplicates rows.
    """
    payload = concat_ws(
        "|", xxhash64(text_col).cast("string"), col(id_col).cast("string")
    )
    return unhex(substring(md5(payload), 1, 2 * KEY_BYTES)).alias(KEY)


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the key and text of each document."""
    return docs.select(document_key(), "text")


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join results, which must have at most one row per key. Unmatched documents get nulls.

    A heavily duplicated row creates a hot key, which the skew join spreads over several tasks.
    """
    join_key = unique_column_name("key", docs, results)
    result_columns = [column for column in results.columns if column != KEY]
    keyed_docs = docs.withColumn(join_key, document_key()).drop(*result_columns)
    return skew_join(
        keyed_docs, results.withColumnRenamed(KEY, join_key), join_key, "left"
    ).drop(join_key)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unique_column_name("working", docs)
    # Explode a single-element array so a later filter on a field does not recompute the struct.
    df = docs.withColumn(temp_col, explode(array(struct)))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic uniform sample in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) * 2.0**-52
