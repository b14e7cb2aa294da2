"""Tests for byte-level BPE, using the tokenizers library as the reference."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelrank.llm import queries
from panelrank.llm.batches import merge_adjacent_lists
from panelrank.llm.bpe import BytePairCodec
from panelrank.llm.pretokens import WordSplitter
from panelrank.llm.transducer import Transducer
from panelrank.llm.vocabulary import Vocabulary, read_tokenizer
from panelrank.session import create_local_dataframe
from tests.llm.building import assert_input_columns_preserved, documents, random_text

REFERENCE_TOKENIZER = Tokenizer.from_str(read_tokenizer())
VOCABULARY = Vocabulary(read_tokenizer())
SPLITTER = WordSplitter(VOCABULARY.special_ids)

FRAGMENTS = (
    *" \n\t\r\x0b\x1c\x85\xa0 　\x00'stmdS1²!.é日😀́",
    *("'re", "'ve", "'ll", "  ", "the", "<|endoftext|>", "<|endof", "text|>"),
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


def encode_with_reference(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_with_bpe(texts: list[str]) -> pa.ListArray:
    words, offsets = SPLITTER.split(pa.array(texts, pa.string()))
    special_ids = {
        token.encode(): [token_id] for token, token_id in VOCABULARY.special_ids.items()
    }
    ids = map(special_ids.get, words.to_pylist(), VOCABULARY.merge(words).to_pylist())
    return merge_adjacent_lists(pa.array(ids, pa.list_(pa.int32())), offsets)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_encoding_matches_reference_and_round_trips(texts):
    ids = encode_with_bpe(texts)
    assert ids.to_pylist() == [encode_with_reference(text) for text in texts]
    assert VOCABULARY.decode(ids) == texts


def test_words_too_long_for_batched_merge_match_reference():
    texts = [
        "a" * 65,
        "=" * 1001,
        random_text(random.Random(1), 4000).replace(" ", ""),
        " " * 300 + "x",
    ]
    assert encode_with_bpe(texts).to_pylist() == [
        encode_with_reference(text) for text in texts
    ]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 3), max_size=4)
    ),
    st.lists(st.text("abéc", max_size=6)),
)
def test_transducer_maps_only_lexicon_words(lexicon, extra_words):
    transducer = Transducer.compile(
        {word.encode(): ids for word, ids in lexicon.items()}
    )
    lookup_words = [*extra_words, *lexicon]
    is_known, ids = transducer.look_up(pa.array(lookup_words, pa.string()))
    assert is_known.tolist() == [word in lexicon for word in lookup_words]
    assert ids.to_pylist() == [
        lexicon[word] for word in lookup_words if word in lexicon
    ]


def test_transducer_shares_suffix_states(tmp_path):
    stems = {b"talk": 1, b"walk": 2}
    suffixes = {b"ed": 8, b"ing": 9}
    lexicon = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    Transducer.compile(lexicon).array.tofile(tmp_path / "lexicon")
    transducer = Transducer.open(str(tmp_path / "lexicon"))
    # States: start, one after each of t/w, a, l, k, e, i and n, one for the last letter, and accept.
    assert transducer.n_states == 10
    assert transducer.look_up(pa.array([b"walking"]))[1].to_pylist() == [[2, 9]]


@pytest.mark.parametrize("lexicon_words", [0, 500])
def test_edge_case_rows_match_reference_for_any_lexicon_size(spark, lexicon_words):
    long_text = random_text(random.Random(2), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "it's<|endoftext|> 日本"),
        (3, long_text),
        *[(4, "a b")] * 2,
    ]
    docs = documents(spark, rows)
    codec = BytePairCodec.compile(docs, lexicon_words=lexicon_words)
    actual = codec.decode(codec.encode(docs)).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert_input_columns_preserved(actual)
    for row in actual:
        assert row.token_ids == encode_with_reference(row.text) and row.n_tokens == len(
            row.token_ids
        )
        assert row.decoded == (row.text or "")


def test_codec_from_empty_corpus_decodes_like_reference(spark):
    codec = BytePairCodec.compile(documents(spark, []))
    assert codec.round_trip(documents(spark, [])).count() == 0
    partial_char_ids = encode_with_reference("😀")[:1]
    rows = [(None,), ([],), ([None, 64, 99_999],), (partial_char_ids,)]
    decoded = codec.decode(
        create_local_dataframe(spark, rows, "token_ids array<int>")
    ).collect()
    assert [row.decoded for row in decoded] == [
        "",
        "",
        "a",
        REFERENCE_TOKENIZER.decode(partial_char_ids),
    ]


def test_rejects_unsupported_tokenizer():
    nfc_tokenizer_json = REFERENCE_TOKENIZER.to_str().replace(
        '"normalizer":null', '"normalizer":{"type":"NFC"}'
    )
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(nfc_tokenizer_json)


def test_token_round_trip_digests_match_reference(spark, tiny_market):
    def compute_expected_digests(text: str) -> tuple:
        ids = encode_with_reference(text)
        hash_inputs = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    docs = pq.read_table(f"{tiny_market}/documents.parquet").to_pylist()
    actual = {
        row.doc_id: row[1:]
        for row in queries.token_round_trip(spark, tiny_market).collect()
    }
    assert actual == {
        doc["doc_id"]: compute_expected_digests(doc["text"]) for doc in docs
    }
