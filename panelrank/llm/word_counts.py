"""Count words across a corpus and collect a bounded list of the most frequent ones."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from panelrank.llm.batches import split_batches
from panelrank.llm.corpus import TEXT, repartition_small_input, store, sanitized_text

# Pre-aggregating more text at once sends fewer rows per word back to the JVM.
_CHUNKS_PER_BATCH = 8


def count_words(
    docs_df: DataFrame, split_words: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return a materialized DataFrame of each ``word`` (binary) and its ``count`` in the corpus."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in batched(split_batches(batches), _CHUNKS_PER_BATCH):
            words = [split_words(chunk[TEXT]).cast(pa.binary()) for chunk in chunks]
            word_counts = pc.value_counts(pa.chunked_array(words))
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    counts_df = repartition_small_input(docs_df.select(sanitized_text())).mapInArrow(
        compute_partial_counts, "word binary, count long"
    )
    return store(counts_df.groupBy("word").agg(F.sum("count").alias("count")))


def most_frequent(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows with the highest counts, sorted by word.

    The cutoff comes from a histogram of the counts, which avoids sorting the full vocabulary.
    Words with tied counts are either all included or all excluded.
    """
    min_count = (
        counts_df.groupBy("count")
        .agg(count("*").alias("words"))
        .withColumn("words", F.sum("words").over(Window.orderBy(desc("count"))))
        .filter(col("words") <= limit)
        .agg(F.min("count"))
        .first()[0]
    )
    return counts_df.filter(col("count") >= lit(min_count)).toArrow().sort_by("word")
