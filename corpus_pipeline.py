"""Corpus pipeline: quality filter, line dedup, near-dedup, decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. Every stage but the last returns the retained documents and preserves all input
columns, regardless of name. Texts are never truncated. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from panelrank.llm.bpe import BytePairCodec
from panelrank.llm.corpus import DOC_ID, TEXT, read_table, sanitized_text
from panelrank.llm.decontamination import find_contamination
from panelrank.llm.line_dedup import remove_repeated_runs
from panelrank.llm.near_dedup import drop_near_duplicates
from panelrank.llm.queries import quality_classifier
from panelrank.storage import intermediate_scope, resolve_output_folder, write_table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in ``sf_dir``.

    Rows are scored on their text only. Null text is treated as empty.
    """
    classifier = quality_classifier(spark, sf_dir)
    return _apply_preserving_columns(
        docs, lambda df: classifier.score(df).filter("predicted = 1")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and update ``n_chars`` for modified texts.

    Documents reduced to whitespace are dropped; those that were already null or empty are kept.
    Rows with the same id and text count as one document and are kept or dropped together.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_modified = size("removed_runs") > 0
        df = remove_repeated_runs(df).filter(~is_modified | col(TEXT).rlike(r"\S"))
        if "n_chars" not in df.columns:
            return df
        length = F.length(TEXT).cast(df.schema["n_chars"].dataType)
        return df.withColumn(
            "n_chars", when(is_modified, length).otherwise(col("n_chars"))
        )

    return _apply_preserving_columns(docs, deduplicate_lines)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, with the lowest id, from each cluster of exact or near duplicates.

    Null ids sort last. Documents without words never match another document and are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a passage from the benchmark table. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``token_ids`` and ``n_tokens``, and flag whether it round-trips.

    Null text is treated as empty and duplicate rows are kept. Only the id column is passed through.
    """
    encoded = BytePairCodec.compile(docs).round_trip(docs.select(DOC_ID, TEXT))
    round_trips = (col("decoded") == sanitized_text()).alias("round_trips")
    return encoded.select(DOC_ID, "n_tokens", "token_ids", round_trips)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages: Sequence[Stage] | None = None,
) -> DataFrame:
    """Run the stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes a Parquet table named after it for the next stage to read, then drops its
    intermediate tables. ``output_dir`` defaults to a new directory on shared storage.

    In the default ``STAGES`` order, line dedup strips a near duplicate's shared lines before
    documents are compared, so its edited lines usually survive. To drop the whole document, pass
    ``stages`` with ``near_dedup`` first.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages or STAGES:
        with intermediate_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs


def _apply_preserving_columns(
    docs: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func`` with pass-through columns temporarily renamed to avoid name collisions."""
    used_cols = (DOC_ID, TEXT, "n_chars")
    aliases = [
        name if name in used_cols else f"given_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return func(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
