"""Input tables, document keys and labelled sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from panelrank.sizes import count_full_splits
from panelrank.storage import materialize

DOC_ID = "doc_id"
TEXT = "text"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

NUM_FOLDS = 5
_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from a folder."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input smaller than one split across all cores, for expensive per-row work."""
    if count_full_splits(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a table in shared storage and clean up its shuffle files.

    The table survives executor loss, so the shuffle files are never read again. By default Spark
    keeps them until garbage collection, so they accumulate in jobs with many steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sanitized_text() -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(TEXT), lit("")).alias(TEXT)


def document_key() -> Column:
    """Return the key that identifies and sorts documents: id (nulls last), then a text hash.

    Rows with the same id and text are treated as duplicates of one document.
    """
    return struct(
        coalesce(col(DOC_ID).cast("bigint"), lit(_MAX_ID)).alias("id"),
        xxhash64(isnull(DOC_ID), TEXT).alias("variant"),
    )


def join_documents(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents with ``results_df``, which must have at most one row per ``doc`` key.

    A shuffle hash join avoids sorting the texts, and its hash table holds only one partition of
    the results.
    """
    join_key = unique_column_name(docs_df, "doc")
    results_df = results_df.withColumnRenamed("doc", join_key)
    keyed_df = docs_df.drop(*results_df.columns).withColumn(join_key, document_key())
    return keyed_df.join(results_df.hint("shuffle_hash"), join_key, how).drop(join_key)


def join_summary(
    df: DataFrame, summary_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join with ``summary_df``, an aggregate with one row per combination of ``keys``.

    Spark only splits a skewed key when the join has its own shuffles. Packing the join key into a
    struct prevents the join from reusing the aggregate's partitioning.
    """
    join_key = unique_column_name(df, "key")
    packed_df = summary_df.select(
        struct(*keys).alias(join_key), *summary_df.drop(*keys).columns
    )
    return df.join(packed_df, struct(*keys) == col(join_key), how).drop(join_key)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def in_fold(fold: int) -> Column:
    """Test fold membership by the decimal id's CRC-32 modulo ``NUM_FOLDS``. False for null ids."""
    return (crc32(col(DOC_ID).cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents as ``text``, 0/1 ``label`` and sampling key ``draw``.

    Null ids and null labels are dropped. Duplicate ids resolve to the maximum label and the
    minimum text. The sampling key is a hash of the id, so the sample is deterministic.
    """
    sampled_labels_df = (
        labels_df.dropna(subset=[DOC_ID, label_col])
        .groupBy(DOC_ID)
        .agg((F.max(label_col) > 0).cast("int").alias("label"))
        .withColumn("draw", xxhash64(DOC_ID))
        .orderBy("draw")
        .limit(max_rows)
    )
    return (
        docs_df.select(DOC_ID, TEXT)
        .join(broadcast(sampled_labels_df), DOC_ID)
        .groupBy("draw", "label")
        .agg(F.min(sanitized_text()).alias(TEXT))
    )
