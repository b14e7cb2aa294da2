"""Format conversations for fine-tuning as text, token ids and a loss mask.

Each conversation is rendered in full and tokenized once, tracking token byte offsets. Both the
loss spans and the tokens are sorted, so binary search maps each span to its tokens.
The template's markers are special tokens, so no token crosses a message boundary.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from panelrank.llm.batches import (
    flatten_strings,
    list_lengths,
    to_list_array,
    offsets_of,
    split_batches,
    ranges,
)
from panelrank.llm.bpe import encode_texts, special_token_lexicon
from panelrank.llm.corpus import TEXT, store, sanitized_text
from panelrank.llm.pretokens import WordSplitter
from panelrank.llm.transducer import Transducer
from panelrank.llm.vocabulary import Vocabulary, read_tokenizer
from panelrank.operators.groups import number_rows
from panelrank.sizes import get_shuffle_partitions

TURNS_PER_PART = 1024

_PART_SCHEMA = "conv_id long, part long, is_whole boolean"
_RENDERED_SCHEMA = f"{_PART_SCHEMA}, n_turns long, text string, span_edges array<long>"
_FORMATTED_SCHEMA = f"{_PART_SCHEMA}, n_turns long, text string, token_ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = f"{_PART_SCHEMA}, text string, loss_text string"
_DIGESTS_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long,
    loss_sha256 string, formatted_chars long"""
_DIGESTS_OR_TEXTS_SCHEMA = (
    f"{_DIGESTS_SCHEMA}, part long, text string, loss_text string"
)
_BATCH_SIZE = 1 << 20
_EXAMPLES_PER_BATCH = 256

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``start``, role, ``separator``, text, ``end``.

    Every special token starts with ``<|``. In roles and texts this is escaped as ``<\\|`` and
    backslashes are doubled, so content cannot inject a marker and round-trips losslessly.

    The loss covers the texts of ``learned_roles``, plus their end markers if ``learn_end`` is set.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False

    def __post_init__(self) -> None:
        if (
            len(
                {
                    marker
                    for marker in self.markers
                    if re.fullmatch(r"<\|\w+\|>", marker)
                }
            )
            != 3
        ):
            raise ValueError(
                f"markers must differ and look like <|name|>: {self.markers}"
            )

    @property
    def markers(self) -> list[str]:
        """The start, separator and end special tokens."""
        return [self.start, self.separator, self.end]

    def render(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray]:
        """Return the formatted text and its sorted loss spans as ``[start, stop)`` byte offsets."""
        rendered, spans, length = [], [], 0
        for role, text in turns:
            header = f"{self.start}{escape(role)}{self.separator}"
            rendered.append(f"{header}{escape(text)}{self.end}")
            start = length + len(header.encode())
            length = length + len(rendered[-1].encode())
            if role in self.learned_roles:
                spans.append(
                    (
                        start,
                        length if self.learn_end else length - len(self.end.encode()),
                    )
                )
        return "".join(rendered), np.array(spans, np.int64).reshape(-1, 2)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse formatted text back into turns."""
        turns = (
            turn.removeprefix(self.start) for turn in formatted.split(self.end)[:-1]
        )
        return [tuple(map(unescape, turn.split(self.separator))) for turn in turns]


def escape(content: str) -> str:
    """Escape backslashes and special-token prefixes in a role or text."""
    return content.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(content: str) -> str:
    """Reverse :func:`escape`. Also works on concatenated escaped texts."""
    return re.sub(r"\\([\\|])", r"\1", content)


class ChatFormatter:
    """Pairs a template with a byte-level BPE tokenizer, adding its markers as special tokens."""

    def __init__(
        self, template: ChatTemplate = ChatTemplate(), tokenizer_path: str | None = None
    ) -> None:
        tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_path))
        tokenizer.add_special_tokens(template.markers)
        self.template = template
        self.tokenizer_json = tokenizer.to_str()
        self._codec = _MaskCodec(Vocabulary(self.tokenizer_json))

    def format(
        self, conversations_df: DataFrame, part_turns: int = TURNS_PER_PART
    ) -> DataFrame:
        """Convert rows of ``conv_id, turn, role, text`` into training examples.

        Returns ``conv_id``, ``part``, ``n_turns``, the formatted ``text``, ``token_ids`` and
        ``loss_mask``. A conversation of up to ``part_turns`` turns yields one row with ``is_whole``
        set. Longer ones are split into parts of that size, which are formatted in parallel.
        Concatenating them in ``part`` order reproduces the full text, ids and mask exactly.

        Every row is a turn, including duplicates. Null turn numbers sort last, and ties are broken
        by role and text. A null role or text is treated as empty. Rows with a null ``conv_id`` form
        one conversation. Texts are never truncated. Other columns are dropped, and empty input
        produces empty output.
        """
        turns_df = conversations_df.select(
            col("conv_id").cast("long"),
            "turn",
            coalesce(make_valid_utf8("role"), lit("")).alias("role"),
            sanitized_text(),
        )
        sorted_df = (
            _assign_parts(turns_df, part_turns)
            .repartition(get_shuffle_partitions(turns_df), "conv_id", "part")
            .sortWithinPartitions("conv_id", "part", *_turn_order())
        )
        template, codec = self.template, self._codec
        schema = _arrow_schema(_RENDERED_SCHEMA)

        def format_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts = groupby(_rows(batches), itemgetter("conv_id", "part", "is_whole"))
            rendered = ((*key, *_render_turns(template, rows)) for key, rows in parts)
            return map(codec.encode, _batch_rows(rendered, schema))

        return sorted_df.mapInArrow(format_partition, _FORMATTED_SCHEMA)

    def decode(self, examples_df: DataFrame) -> DataFrame:
        """Decode token ids into the full ``text`` and the ``loss_text`` selected by the mask."""
        return _select_encoded_columns(examples_df).mapInArrow(
            self._codec.decode, _DECODED_SCHEMA
        )

    def audit(self, examples_df: DataFrame) -> DataFrame:
        """Compute per-conversation digests of the model input to reconcile with the source rows.

        ``turns_sha256`` covers each turn's role and text, both followed by a newline.
        ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask.
        Unsplit conversations are hashed without a shuffle. Hashing is sequential, so the parts of a
        split conversation stream through one task, without all being held in memory at once.
        """
        template, codec = self.template, self._codec
        mixed_schema = _arrow_schema(_DIGESTS_OR_TEXTS_SCHEMA)
        digest_schema = _arrow_schema(_DIGESTS_SCHEMA)

        def digest_or_pass_through(part: dict) -> tuple:
            if part["is_whole"]:
                return part["conv_id"], *_digest(template, [part]), None, None, None
            return tuple(map(part.get, mixed_schema.names))

        def digest_unsplit(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _batch_rows(
                map(digest_or_pass_through, _rows(codec.decode(batches))), mixed_schema
            )

        def digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            conversations = groupby(_rows(batches), itemgetter("conv_id"))
            digests = (
                (conv_id, *_digest(template, parts)) for conv_id, parts in conversations
            )
            return _batch_rows(digests, digest_schema)

        decoded_df = store(
            _select_encoded_columns(examples_df).mapInArrow(
                digest_unsplit, _DIGESTS_OR_TEXTS_SCHEMA
            )
        )
        parts_df = decoded_df.where("part IS NOT NULL").repartition("conv_id")
        split_digests_df = parts_df.sortWithinPartitions("conv_id", "part").mapInArrow(
            digest_parts, _DIGESTS_SCHEMA
        )
        return (
            decoded_df.where("part IS NULL")
            .select(*digest_schema.names)
            .union(split_digests_df)
        )


class _MaskCodec:
    """Encodes rendered texts and loss spans as token ids and masks, and decodes them to text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._splitter = WordSplitter(vocabulary.special_ids)
        self._markers = Transducer.compile(special_token_lexicon(vocabulary))
        self._token_bytes = np.diff(flatten_strings(vocabulary.tokens)[1])

    def encode(self, rendered: pa.RecordBatch) -> pa.RecordBatch:
        """Replace spans with token ids and a loss mask. Offsets are cumulative across the batch."""
        ids = encode_texts(
            rendered[TEXT], self._vocabulary, self._splitter, self._markers
        )
        token_offsets = offsets_of(self._token_bytes[ids.flatten().to_numpy()])
        edges, (_, text_offsets) = rendered["span_edges"], flatten_strings(
            rendered[TEXT]
        )
        edges = edges.flatten().to_numpy() + np.repeat(
            text_offsets[:-1], list_lengths(edges)
        )

        starts = np.searchsorted(token_offsets[1:], edges[::2], "right")
        stops = np.searchsorted(token_offsets[:-1], edges[1::2], "left")
        mask = np.zeros(len(token_offsets) - 1, bool)
        mask[ranges(starts, stops - starts)] = True
        encoded = rendered.drop_columns("span_edges").append_column("token_ids", ids)
        return encoded.append_column(
            "loss_mask", to_list_array(mask, offsets_of(list_lengths(ids)))
        )

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace token ids and masks with the full text and the text selected by the mask."""
        for batch in batches:
            for start in range(0, len(batch), _EXAMPLES_PER_BATCH):
                chunk = batch[start : start + _EXAMPLES_PER_BATCH]
                ids = chunk["token_ids"]
                loss_idx = np.flatnonzero(chunk["loss_mask"].flatten())
                offsets = np.searchsorted(loss_idx, offsets_of(list_lengths(ids)))
                loss_token_ids = to_list_array(ids.flatten().take(loss_idx), offsets)
                chunk = chunk.drop_columns(["token_ids", "loss_mask"])
                for name, token_ids in ((TEXT, ids), ("loss_text", loss_token_ids)):
                    chunk = chunk.append_column(
                        name, pa.array(self._vocabulary.decode(token_ids))
                    )
                yield chunk


def _select_encoded_columns(examples_df: DataFrame) -> DataFrame:
    return examples_df.select("conv_id", "part", "is_whole", "token_ids", "loss_mask")


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", TEXT]


def _assign_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a ``part``. Only long conversations need row numbering."""
    counts_df = turns_df.groupBy(col("conv_id").alias("long_id")).count()
    long_ids_df = store(counts_df.where(col("count") > part_turns))
    join_condition = expr("conv_id <=> long_id")
    unsplit_df = turns_df.join(long_ids_df, join_condition, "anti").selectExpr(
        "*", "0L AS part", "true AS is_whole"
    )
    if long_ids_df.count() == 0:
        return unsplit_df
    long_turns_df = turns_df.join(long_ids_df, join_condition, "semi").withColumn(
        "is_whole", lit(False)
    )
    numbered_df = number_rows(long_turns_df, ["conv_id"], _turn_order(), "part")
    return unsplit_df.unionByName(
        numbered_df.withColumn("part", expr(f"part DIV {part_turns}"))
    )


def _render_turns(
    template: ChatTemplate, rows: Iterable[dict]
) -> tuple[int, str, np.ndarray]:
    turns = [(row["role"], row[TEXT]) for row in rows]
    text, spans = template.render(turns)
    return len(turns), text, spans.ravel()


def _digest(
    template: ChatTemplate, parts: Iterable[dict]
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for role, text in template.parse(part[TEXT]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = unescape(part["loss_text"])
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(part[TEXT])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in split_batches(batches))


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of about ``_BATCH_SIZE`` characters."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if size >= _BATCH_SIZE:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)
