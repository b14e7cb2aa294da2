"""Score documents with a self-attention language model and a unigram baseline.

Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. Each
word is prefixed with a space and encoded as byte-level subwords.

Training uses every training document. Documents are hash-partitioned into shards, each task trains
a copy of the weights on one shard, and the copies are averaged after each wave of shards. The model
therefore depends on the documents but not on their input partitioning or the cluster size.
Scoring does not shuffle text: only each document's rare words are joined with their counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from panelrank.llm.attention import AttentionSettings, Blocks, Network
from panelrank.llm.batches import (
    Columns,
    annotate,
    broadcast,
    hash_strings,
    list_lengths,
    to_list_array,
    offsets_of,
    split_batches,
    split_words,
)
from panelrank.llm.corpus import (
    DOC_ID,
    TEXT,
    repartition_small_input,
    store,
    sanitized_text,
)
from panelrank.llm.learning import Weights
from panelrank.llm.lexicon import Lexicon, SubwordEncoder
from panelrank.llm.vocabulary import Vocabulary, read_tokenizer
from panelrank.llm.word_counts import count_words, most_frequent

FREQUENT_WORDS = 1_000_000
SHARD_WORDS = 2_000_000
WAVES = 3

# Words with more subwords are never cached, which caps the lexicon at about 60 bytes per word.
_MAX_CACHED_SUBWORDS = 16
# A corpus smaller than a shard trains for up to this many epochs to match a shard's step count.
_MAX_EPOCHS = 6
# Weight deltas are quantized to multiples of this so that their sum is order-independent.
_FIXED_POINT_UNIT = 2.0**-24
_WEIGHTS_PER_ROW = 512


@dataclass(frozen=True)
class LanguageModel:
    """An attention network with the ``count`` of every ``word`` in the training corpus."""

    network: Network
    words: DataFrame
    lexicon: Broadcast[Lexicon]
    totals: "_Totals"

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        settings: AttentionSettings = AttentionSettings(),
        frequent_words: int = FREQUENT_WORDS,
        shard_words: int = SHARD_WORDS,
        waves: int = WAVES,
    ) -> "LanguageModel":
        """Train on all rows, including duplicates. Null texts are treated as empty.

        Each task caches at most ``frequent_words`` words, which affects performance but not results.
        With no training documents, the model gives all subwords roughly equal probability.
        """
        encoder = SubwordEncoder(Vocabulary(read_tokenizer(tokenizer_path)))
        words = store(
            _encode_words(
                count_words(docs, lambda texts: split_words(texts)[0]), encoder
            )
        )
        n_distinct, n_words = words.agg(count("*"), F.sum("count")).first()
        totals = _Totals(docs.count(), n_words or 0, n_distinct)
        cached_words = most_frequent(
            words.filter(F.size("ids") <= _MAX_CACHED_SUBWORDS), frequent_words
        )
        lexicon_bc = broadcast(docs.sparkSession, Lexicon(encoder, cached_words))

        network = Network.untrained(_count_subwords(words, totals, encoder), settings)
        n_shards = math.ceil(totals.tokens / shard_words)
        hashed_docs = docs.select(
            xxhash64(DOC_ID, TEXT).alias("draw"), sanitized_text()
        )
        for shards in _schedule_waves(n_shards, waves):
            shard = pmod("draw", lit(n_shards)).cast("int") - shards.start
            wave = hashed_docs.filter(shard.between(0, len(shards) - 1))
            wave = wave.repartitionById(len(shards), shard)
            epochs = min(max(shard_words // totals.tokens, 1), _MAX_EPOCHS)
            network = _apply_mean_deltas(
                network,
                _compute_weight_deltas(wave, network, lexicon_bc, epochs),
                len(shards),
            )
        return cls(network, words.drop("ids"), lexicon_bc, totals)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row of scores per input row, regardless of its id. Extra columns are dropped.

        ``score`` is the network's log10 probability of the full, untruncated text; null texts are
        treated as empty. ``base_score`` is the unigram log10 probability of its ``n_tokens`` tokens,
        with add-0.5 smoothing. ``n_known`` counts those seen among the ``train_tokens`` training
        tokens.
        """
        lexicon_bc = self.lexicon
        network_bc = broadcast(docs.sparkSession, self.network)

        # Doubling the smoothed counts makes each numerator 2c + 1, so unseen tokens add log(1) = 0.
        def score_batch(batch: pa.RecordBatch) -> Columns:
            subwords, n_words, hashes, counts = lexicon_bc.value.read(batch[TEXT])
            log_probs = network_bc.value.log_probabilities(
                _blocks(subwords, network_bc.value)
            )
            score = np.add.reduceat(
                log_probs, subwords.offsets.to_numpy()[:-1]
            ) / math.log(10)
            rows = np.repeat(np.arange(len(batch)), n_words)
            cached_log_sums = np.bincount(rows, np.log10(2 * counts + 1), len(batch))
            n_uncached = np.bincount(rows[counts == 0], minlength=len(batch))
            uncached = to_list_array(
                hashes[counts == 0].view(np.int64), offsets_of(n_uncached)
            )
            return n_words, n_words - n_uncached, cached_log_sums, score, uncached

        score_schema = "n_words long, n_held long, held_logs double, score double, others array<long>"
        scored = annotate(docs.select(DOC_ID, TEXT), score_batch, score_schema).drop(
            TEXT
        )
        scored = store(scored.withColumn("row", monotonically_increasing_id()))
        rare_word_stats = (
            scored.select("row", explode("others").alias("word"))
            .join(self.words.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                expr("count(*) AS n_rare"),
                expr("sum(log10(2 * count + 1)) AS rare_logs"),
            )
        )
        totals = self.totals
        log_numerator = expr("held_logs + coalesce(rare_logs, 0)") + math.log10(
            2 * totals.documents + 1
        )
        log_denominator = math.log10(2 * totals.tokens + totals.distinct_tokens + 1)
        return scored.join(rare_word_stats, "row", "left").select(
            DOC_ID,
            expr("n_words + 1 AS n_tokens"),
            expr(
                f"n_held + coalesce(n_rare, 0) + {int(totals.documents > 0)} AS n_known"
            ),
            lit(totals.tokens).cast("long").alias("train_tokens"),
            (log_numerator - (col("n_words") + 1) * log_denominator).alias(
                "base_score"
            ),
            "score",
        )


class _Totals(NamedTuple):
    """Training corpus statistics. Token counts include one end token per document."""

    documents: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        return self.words + self.documents

    @property
    def distinct_tokens(self) -> int:
        return self.distinct_words + (self.documents > 0)


def _encode_words(counts: DataFrame, encoder: SubwordEncoder) -> DataFrame:
    """Replace each word in ``counts`` with its hash and add its subword ``ids``."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes = hash_strings(batch[TEXT]).view(np.int64)
            ids = encoder.ids_of(batch[TEXT])
            yield pa.record_batch(
                [hashes, batch["count"], ids], ["word", "count", "ids"]
            )

    words = repartition_small_input(counts.withColumnRenamed("word", TEXT))
    return words.mapInArrow(encode_partition, "word long, count long, ids array<int>")


def _count_subwords(
    words: DataFrame, totals: _Totals, encoder: SubwordEncoder
) -> np.ndarray:
    by_id = (
        words.select(explode("ids").alias("id"), "count")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(encoder.end_id + 1, np.int64)
    counts[by_id[0].to_numpy()], counts[encoder.end_id] = (
        by_id[1].to_numpy(),
        totals.documents,
    )
    return counts


def _blocks(subwords: pa.ListArray, network: Network) -> Blocks:
    return Blocks.of(
        subwords.flatten().to_numpy(), list_lengths(subwords), network.settings.block
    )


def _schedule_waves(n_shards: int, waves: int) -> list[range]:
    """Group shards into waves. The first shard runs alone to warm-start the copies averaged later."""
    size = max(1, math.ceil((n_shards - 1) / max(waves - 1, 1)))
    later_waves = [
        range(start, min(start + size, n_shards)) for start in range(1, n_shards, size)
    ]
    return [range(1), *later_waves] if n_shards else []


def _compute_weight_deltas(
    wave: DataFrame, network: Network, lexicon_bc: Broadcast[Lexicon], epochs: int
) -> DataFrame:
    """Train on each shard and return its delta (``change``) per ``row`` of the flattened weights."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = [
            pa.table(
                {
                    "draw": batch["draw"],
                    "ids": lexicon_bc.value.read(batch[TEXT]).subwords,
                }
            )
            for batch in split_batches(batches)
        ]
        if not tokenized:
            return
        subwords = pa.concat_tables(tokenized).sort_by("draw")["ids"].combine_chunks()
        trained = network.trained(_blocks(subwords, network), epochs)
        deltas = np.rint(
            (_flatten_weights(trained.weights) - _flatten_weights(network.weights))
            / _FIXED_POINT_UNIT
        )
        updated_rows = np.flatnonzero(deltas.any(axis=1))
        row_deltas = to_list_array(
            deltas[updated_rows].ravel(),
            np.arange(len(updated_rows) + 1) * _WEIGHTS_PER_ROW,
        )
        yield pa.record_batch([updated_rows, row_deltas], ["row", "change"])

    return wave.mapInArrow(train_shard, "row long, change array<float>")


def _apply_mean_deltas(network: Network, deltas: DataFrame, n_shards: int) -> Network:
    delta_sum = vector_to_array(Summarizer.sum(array_to_vector(col("change"))))
    totals = store(deltas.groupBy("row").agg(delta_sum.alias("change"))).toArrow()
    summed = (
        totals["change"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _WEIGHTS_PER_ROW)
    )
    flat = _flatten_weights(network.weights)
    flat[totals["row"].to_numpy()] += np.rint(summed) * _FIXED_POINT_UNIT / n_shards
    parts = np.split(
        flat.ravel(), np.cumsum([tensor.size for tensor in network.weights.values()])
    )
    named_parts = zip(network.weights.items(), parts)
    return replace(
        network,
        weights={
            name: part.reshape(tensor.shape) for (name, tensor), part in named_parts
        },
    )


def _flatten_weights(weights: Weights) -> np.ndarray:
    values = np.concatenate([tensor.ravel() for tensor in weights.values()])
    return np.pad(values, (0, -len(values) % _WEIGHTS_PER_ROW)).reshape(
        -1, _WEIGHTS_PER_ROW
    )
