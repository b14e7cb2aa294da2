"""Byte-level BPE encoding and decoding, with a compiled lexicon of frequent words.

A single pass counts the words in the corpus. The most frequent are pre-encoded and compiled into a
minimal transducer, which every executor memory-maps. Encoding applies BPE merges only to words
missing from this lexicon. The lexicon is purely a cache: the ids match those of the ``tokenizers``
library for the same file, with special tokens recognised in the input but never added.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, length

from panelrank.llm.batches import Columns, annotate, list_lengths, merge_adjacent_lists
from panelrank.llm.corpus import TEXT
from panelrank.llm.pretokens import WordSplitter
from panelrank.llm.transducer import Transducer
from panelrank.llm.vocabulary import SHORT_WORD_BYTES, Vocabulary, read_tokenizer
from panelrank.llm.word_counts import count_words, most_frequent
from panelrank.storage import distribute_file

LEXICON_WORDS = 100_000

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long"


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, splitter: WordSplitter, lexicon: Transducer
) -> pa.ListArray:
    """Encode texts to token ids by lexicon lookup, falling back to BPE merges on a miss."""
    words, text_offsets = splitter.split(texts)
    dict_encoded = words.dictionary_encode()
    is_cached, cached_ids = lexicon.look_up(dict_encoded.dictionary)
    merged_ids = vocabulary.merge(dict_encoded.dictionary.filter(~is_cached))
    indices = (
        np.where(
            is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
        )
        - 1
    )
    ids = pa.concat_arrays([cached_ids, merged_ids]).take(
        indices[dict_encoded.indices.to_numpy()]
    )
    return merge_adjacent_lists(ids, text_offsets)


def special_token_lexicon(vocabulary: Vocabulary) -> dict[bytes, list[int]]:
    """Return the special token entries. Every lexicon needs them, as no merge produces them."""
    return {
        token.encode(): [token_id] for token, token_id in vocabulary.special_ids.items()
    }


@dataclass(frozen=True)
class Encoder:
    """A vocabulary, its word splitter and the name of its lexicon file on the executors."""

    vocabulary: Vocabulary
    splitter: WordSplitter
    lexicon_file: str

    def ids_of(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        lexicon = Transducer.open(SparkFiles.get(self.lexicon_file))
        return encode_texts(texts, self.vocabulary, self.splitter, lexicon)


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder for DataFrames.

    Rows are processed independently, including duplicates, and texts are never truncated. Empty
    input produces empty output.
    """

    encoder: Encoder

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        lexicon_words: int = LEXICON_WORDS,
    ) -> "BytePairCodec":
        """Build a codec that caches up to ``lexicon_words`` frequent words from ``docs``."""
        vocabulary = Vocabulary(read_tokenizer(tokenizer_path))
        splitter = WordSplitter(vocabulary.special_ids)
        word_counts = count_words(docs, lambda texts: splitter.split(texts)[0])
        short_word_counts = word_counts.filter(length("word") <= SHORT_WORD_BYTES)
        top_words = most_frequent(short_word_counts, lexicon_words)[
            "word"
        ].combine_chunks()

        lexicon = dict(
            zip(top_words.to_pylist(), vocabulary.merge(top_words).to_pylist())
        )
        content = Transducer.compile(
            lexicon | special_token_lexicon(vocabulary)
        ).array.tobytes()
        return cls(
            Encoder(
                vocabulary,
                splitter,
                distribute_file(docs.sparkSession, "lexicon", content),
            )
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens``. Null text is treated as empty and yields no ids."""
        encoder = self.encoder

        def encode_chunk(chunk: pa.RecordBatch) -> Columns:
            ids = encoder.ids_of(chunk[TEXT])
            return ids, list_lengths(ids)

        return annotate(docs, encode_chunk, _ENCODED_SCHEMA)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` to ``decoded``. Null arrays count as empty; null ids are skipped."""
        vocabulary = self.encoder.vocabulary

        @arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return pa.array(vocabulary.decode(ids), pa.string())

        return df.withColumn("decoded", decode_ids(coalesce("token_ids", array())))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Combine :meth:`encode` and :meth:`decode` in a single Python UDF."""
        encoder = self.encoder

        def round_trip_chunk(chunk: pa.RecordBatch) -> Columns:
            ids = encoder.ids_of(chunk[TEXT])
            return ids, list_lengths(ids), encoder.vocabulary.decode(ids)

        return annotate(docs, round_trip_chunk, f"{_ENCODED_SCHEMA}, decoded string")
