"""Product quantisation for compressing vectors to a few bytes each.

Each vector is split into equal-length subvectors, and each subvector is encoded as the index of the
nearest centroid in its subspace's codebook (Jégou, Douze and Schmid, 2011). The codebooks are
trained with k-means over all rows. Each iteration is a single scan in which tasks assign subvectors
using a :class:`CellCache` and return only partial sums per centroid. Components are scaled to
integers, so the sums are exact and the result does not depend on partitioning.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    asc_nulls_last,
    lit,
    size,
    when,
)

from panelrank.llm.batches import (
    flatten_strings,
    list_lengths,
    offsets_of,
    to_binary_array,
)
from panelrank.llm.corpus import unique_column_name, repartition_small_input
from panelrank.llm.grid_cells import CellCache
from panelrank.storage import claim_output_path, read_text, write_text

CODEBOOKS_FILE = "codebooks.json"


@dataclass(frozen=True)
class CodeSettings:
    """Quantiser settings. Codes have ``parts`` bytes; components scale to ``floor(scale * x)``."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                f"a code needs a part, and from 1 to 256 entries for each: {self}"
            )


@dataclass(frozen=True)
class ProductQuantiser:
    """A product quantiser with integer ``codebooks`` indexed by subspace, centroid and dimension.

    Input DataFrames have ``vec_id`` and ``embedding`` columns. Rows are dropped if the vector is
    null or has a null or non-finite component. All other rows are used, including duplicates and
    rows with a null id. Vectors are zero-padded to the maximum length, rounded up to a multiple of
    ``parts``. A component large enough to overflow 64-bit distances raises ``ValueError``; lower
    ``scale`` to avoid this.
    """

    codebooks: np.ndarray
    settings: CodeSettings

    @classmethod
    def train(
        cls, vectors_df: DataFrame, settings: CodeSettings = CodeSettings()
    ) -> "ProductQuantiser":
        """Run k-means over all rows, seeded with the vectors with the lowest ids (nulls last).

        With fewer rows than ``entries`` there is one centroid per row, so an empty table gives
        empty codebooks. Each iteration moves every centroid to the floored mean of its assigned
        subvectors. Centroids of empty clusters are left unchanged.
        """
        valid_df = _filter_valid_vectors(vectors_df.select("vec_id", "embedding"))
        max_dim = valid_df.agg(F.max(size("embedding"))).first()[0]
        sub_dim = math.ceil((max_dim or 1) / settings.parts)
        seed_df = valid_df.orderBy(asc_nulls_last("vec_id"), "embedding").limit(
            settings.entries
        )
        seeds = seed_df.toArrow()["embedding"].combine_chunks()

        quantiser = cls(_split_subvectors(seeds, sub_dim, settings), settings)
        for _ in range(settings.rounds if len(seeds) else 0):
            quantiser = quantiser._refined(
                repartition_small_input(valid_df.select("embedding"))
            )
        return quantiser

    @property
    def digest(self) -> str:
        """SHA-256 of the comma-joined codebook values. Codes are only valid for the same digest."""
        serialised = ",".join(map(str, self.codebooks.ravel().tolist()))
        return hashlib.sha256(serialised.encode()).hexdigest()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the codebooks to ``folder`` so later jobs can encode and decode with them."""
        payload = {
            "settings": asdict(self.settings),
            "shape": self.codebooks.shape,
            "components": self.codebooks.ravel().tolist(),
        }
        write_text(
            spark, claim_output_path(spark, folder, CODEBOOKS_FILE), json.dumps(payload)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, digest: str | None = None
    ) -> "ProductQuantiser":
        """Load saved codebooks. Raise ``ValueError`` if ``digest`` is given and does not match."""
        payload = json.loads(read_text(spark, f"{folder}/{CODEBOOKS_FILE}"))
        codebooks = np.array(payload["components"], np.int64).reshape(payload["shape"])
        quantiser = cls(codebooks, CodeSettings(**payload["settings"]))
        if digest not in (None, quantiser.digest):
            raise ValueError(
                f"{folder} holds the codebooks {quantiser.digest}, not {digest}"
            )
        return quantiser

    def encode(self, vectors_df: DataFrame) -> DataFrame:
        """Return the valid rows with a binary ``code`` and its squared ``error`` in scaled units.

        Ties resolve to the lowest centroid index. Existing ``code`` and ``error`` columns are
        overwritten and all others are preserved. Both are null if the vector exceeds the trained
        dimension or the codebooks are empty.
        """
        codebooks = self.codebooks
        settings = self.settings

        @arrow_udf("code binary, error long")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for _, indexes, distances in _assign_centroids(
                batches, codebooks, settings
            ):
                offsets = np.arange(indexes.shape[1] + 1) * settings.parts
                codes = to_binary_array(indexes.T.astype(np.uint8).ravel(), offsets)
                yield pa.StructArray.from_arrays(
                    [codes, distances.sum(axis=0)], ["code", "error"]
                )

        n_subspaces, n_centroids, sub_dim = codebooks.shape
        encoded = lit(None).cast("struct<code: binary, error: long>")
        if n_centroids:
            # Truncate the input, since Spark runs a Python UDF on every row even inside F.when.
            udf_result = encode_udf(F.slice("embedding", 1, n_subspaces * sub_dim))
            encoded = when(size("embedding") <= n_subspaces * sub_dim, udf_result)
        temp_col = unique_column_name(vectors_df, "coded")
        encoded_df = (
            repartition_small_input(_filter_valid_vectors(vectors_df))
            .withColumn(temp_col, encoded)
            .drop("code", "error")
        )
        return encoded_df.select("*", f"{temp_col}.*").drop(temp_col)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``approximation``, the vector reconstructed from each ``code``.

        It is null if the code is null, has the wrong length or has an out-of-range centroid index.
        """
        codebooks = self.codebooks
        scale = self.settings.scale

        @arrow_udf("array<double>")
        def decode_udf(codes: pa.Array) -> pa.Array:
            n_subspaces, n_centroids, sub_dim = codebooks.shape
            data, offsets = flatten_strings(codes.fill_null(b""))
            rows = np.flatnonzero(np.diff(offsets) == n_subspaces)
            indexes = data[offsets[rows, None] + np.arange(n_subspaces)].astype(np.intp)
            is_valid = (indexes < n_centroids).all(axis=1)
            components = (
                codebooks[np.arange(n_subspaces), indexes[is_valid]].ravel() / scale
            )
            lengths = (
                np.bincount(rows[is_valid], minlength=len(codes))
                * n_subspaces
                * sub_dim
            )
            list_offsets = pa.array(offsets_of(lengths), pa.int32())
            return pa.ListArray.from_arrays(
                list_offsets, components, mask=pa.array(lengths == 0)
            )

        return encoded_df.withColumn("approximation", decode_udf("code"))

    def _refined(self, embeddings_df: DataFrame) -> "ProductQuantiser":
        codebooks = self.codebooks
        settings = self.settings
        n_subspaces, n_centroids, sub_dim = codebooks.shape

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Compute the partition's sum and count of the subvectors assigned to each centroid."""
            totals = np.zeros((n_subspaces, n_centroids, sub_dim + 1), np.int64)
            vectors = (batch["embedding"] for batch in batches)
            for subvectors, indexes, _ in _assign_centroids(
                vectors, codebooks, settings
            ):
                for subspace_totals, points, assignments in zip(
                    totals, subvectors, indexes
                ):
                    for sums, components in zip(subspace_totals.T, [*points.T, 1]):
                        np.add.at(sums, assignments, components)
            flat_indexes = np.flatnonzero(totals)
            yield pa.record_batch(
                [flat_indexes, totals.ravel()[flat_indexes]], ["place", "total"]
            )

        partial_sums_df = embeddings_df.mapInArrow(
            sum_partition, "place long, total long"
        )
        global_sums = (
            partial_sums_df.groupBy("place")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        totals = np.zeros((n_subspaces, n_centroids, sub_dim + 1), np.int64)
        totals.ravel()[global_sums["place"].to_numpy()] = global_sums[
            "total"
        ].to_numpy()
        sums, counts = totals[..., :-1], totals[..., -1:]
        means = sums // np.maximum(counts, 1)
        return replace(self, codebooks=np.where(counts > 0, means, codebooks))


def _assign_centroids(
    batches: Iterator[pa.Array], codebooks: np.ndarray, settings: CodeSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each batch's subvectors, nearest centroid indexes and distances by subspace and row."""
    caches = []
    for embeddings in filter(len, batches):
        caches = caches or [CellCache(centroids) for centroids in codebooks]
        subvectors = _split_subvectors(embeddings, codebooks.shape[2], settings)
        yield subvectors, *map(
            np.array, zip(*map(CellCache.nearest, caches, subvectors))
        )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    # With no match, array_contains is NULL if the array is or contains null, so those rows drop too.
    non_finite = [
        array_contains("embedding", value) for value in (math.nan, math.inf, -math.inf)
    ]
    return vectors_df.filter(~(non_finite[0] | non_finite[1] | non_finite[2]))


def _split_subvectors(
    embeddings: pa.ListArray, sub_dim: int, settings: CodeSettings
) -> np.ndarray:
    """Pad, scale and split embeddings into an array indexed by subspace, row and dimension."""
    padded = np.zeros((len(embeddings), settings.parts * sub_dim))
    has_value = np.arange(padded.shape[1]) < list_lengths(embeddings)[:, None]
    padded[has_value] = embeddings.flatten().to_numpy()
    scaled = np.floor(padded * settings.scale)
    if np.abs(scaled).max(initial=0) > math.sqrt(2**63 / padded.shape[1]) / 4:
        raise ValueError(
            f"{np.abs(padded).max()} is too large for a scale of {settings.scale}"
        )
    return (
        scaled.reshape(-1, settings.parts, sub_dim)
        .swapaxes(0, 1)
        .astype(np.int64, order="C")
    )
