"""Predefined jobs over a directory of corpus tables, each a function of ``(spark, data_dir)``.

Jobs that train a scoring model hold out one fold of documents and flag its rows as ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
)

from panelrank.llm.bpe import BytePairCodec
from panelrank.llm.chat import ChatFormatter
from panelrank.llm.corpus import DOC_ID, TEXT, in_fold, read_table, store
from panelrank.llm.decontamination import find_contamination
from panelrank.llm.lexical_search import search
from panelrank.llm.line_dedup import remove_repeated_runs
from panelrank.llm.lm_scoring import LanguageModel
from panelrank.llm.mixing import plan_mix
from panelrank.llm.near_dedup import find_near_duplicate_groups
from panelrank.llm.neighbours import nearest_neighbours
from panelrank.llm.passage_dedup import remove_repeated_passages
from panelrank.llm.quality import QualityClassifier
from panelrank.llm.quantisation import ProductQuantiser
from panelrank.llm.toxicity import ToxicityLexicon
from panelrank.operators.groups import lookup

CLASSIFIER_FOLD = 0
LANGUAGE_MODEL_FOLD = 1
# Mixing weights, assigned cyclically to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under the attention model and a unigram baseline."""
    docs_df = _read_documents(spark, data_dir)
    held_out = in_fold(LANGUAGE_MODEL_FOLD)
    scores_df = LanguageModel.train(docs_df.filter(~held_out)).score(docs_df)
    return scores_df.select(
        DOC_ID, held_out.alias("held_out"), *scores_df.drop(DOC_ID).columns
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=20)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format and tokenise each conversation, restricting the loss to assistant turns."""
    return ChatFormatter().format(read_table(spark, data_dir, "conversations"))


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labelled documents outside the held-out fold."""
    return QualityClassifier.fit(
        _read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    scores_df = quality_classifier(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return scores_df.select(
        DOC_ID, in_fold(CLASSIFIER_FOLD).alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence and reporting the removed lines."""
    deduped_df = remove_repeated_runs(_read_documents(spark, data_dir))
    n_removed = expr(
        "aggregate(removed_runs, 0L, (n, run) -> n + run.n_lines) AS removed_lines"
    )
    return deduped_df.select(DOC_ID, n_removed, "removed_runs", TEXT)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    overlap_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        DOC_ID,
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs_df = _read_documents(spark, data_dir)
    encoded_df = BytePairCodec.compile(docs_df).round_trip(docs_df)
    return encoded_df.select(
        DOC_ID,
        "n_tokens",
        _list_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, using a lexicon learned from labels."""
    docs_df = _read_documents(spark, data_dir)
    scores_df = ToxicityLexicon.learn(
        docs_df, _read_training_labels(spark, data_dir)
    ).score(docs_df)
    return scores_df.select(
        DOC_ID, in_fold(CLASSIFIER_FOLD).alias("held_out"), "score", "predicted"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines and passages, keeping the first and reporting the removed spans."""
    deduped_df = remove_repeated_passages(_read_documents(spark, data_dir))
    n_removed = expr(
        "aggregate(removed_spans, 0L, (n, span) -> n + span.stop - span.start)"
    )
    return deduped_df.select(
        DOC_ID, n_removed.alias("removed_chars"), "removed_spans", TEXT
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return search(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), k=10
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise embeddings to four-byte codes, with the error per vector and in total per label."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    quantiser = ProductQuantiser.train(vectors_df)
    encoded_df = store(quantiser.encode(vectors_df).drop("embedding"))
    encoded_df = encoded_df.withColumn("label", struct("label"))
    label_errors_df = store(
        encoded_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return lookup(encoded_df, label_errors_df, ["label"], spread_by="vec_id").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(quantiser.digest).alias("codebooks_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a weighted mix 1.5 times the corpus size."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).drop(
        "doc", "draw"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(DOC_ID, TEXT)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~in_fold(CLASSIFIER_FOLD))


def _list_digest(strings: Column) -> Column:
    return sha2(concat_ws(",", strings), 256)
