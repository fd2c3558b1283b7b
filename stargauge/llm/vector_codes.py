"""Vector compression to a few bytes with product quantization (Jegou et al., 2011), trained on all rows.

Vectors are split into subvectors, and one codebook per subspace is trained with integer k-means. Each iteration is one
pass over a checkpointed table that stores every subvector's nearest centroids and their distance bounds (see
``adaptive_bounds``), plus one aggregation with a map-side combine. Vectors are never shuffled. Only the codebooks,
whose size is independent of the row count, pass through the driver, and losing an executor only requires recomputing
part of one iteration.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.llm.adaptive_bounds import (
    MAX_ENTRIES,
    Closest,
    search_incremental,
    search_exhaustive,
    squared_distances,
)
from stargauge.llm.rows import nest_columns, unnest_columns
from stargauge.llm.vectors import as_lists, as_matrix, is_valid_vector, quantize_vector
from stargauge.workspace import RollingCheckpoint

_STATE_SCHEMA = "vector array<int>, code array<smallint>, error bigint, depths array<smallint>, entries binary, bounds binary"
_ROW_BATCH_SIZE = 1024

# Keep enough bounds to cover this fraction of the subvectors that bounds resolved in the previous iteration.
_TARGET_RESOLVED_FRACTION = 0.99


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantization parameters.

    A code has ``n_parts`` bytes, each indexing one of ``n_entries`` centroids trained for ``n_rounds`` iterations.
    Components are multiplied by ``scale`` and rounded down. In addition to its nearest centroid, each subvector
    tracks ``first_rivals`` runner-up centroids initially, and between ``min_rivals`` and ``max_rivals`` in later
    iterations. These three settings affect only performance.
    """

    n_parts: int = 4
    n_entries: int = MAX_ENTRIES
    n_rounds: int = 4
    scale: float = 1024
    first_rivals: int = 8
    min_rivals: int = 2
    max_rivals: int = 16

    def __post_init__(self) -> None:
        if (
            self.n_parts < 1
            or self.n_rounds < 0
            or not 1 <= self.n_entries <= MAX_ENTRIES
        ):
            raise ValueError(
                f"A code needs a part or more, 1 to {MAX_ENTRIES} entries, and no fewer than 0 rounds."
            )
        if not 1 <= self.min_rivals <= self.first_rivals <= self.max_rivals:
            raise ValueError(
                "The first number of rivals must lie between the least, 1 or more, and the most."
            )


class IterationStats(NamedTuple):
    """Statistics for one k-means iteration.

    Attributes:
        n_rivals: The number of runner-up centroids tracked per subvector.
        n_settled: The number of subvectors resolved by each bound, followed by the number left unresolved.
    """

    n_rivals: int
    n_settled: list[int]


@dataclass(frozen=True)
class VectorCodes:
    """Compressed vectors.

    Attributes:
        rows: The input rows, with ``embedding`` replaced by ``code`` (one centroid index per subvector) and
            ``error`` (the squared reconstruction error).
        codebooks: The integer centroids, indexed by subspace, centroid and dimension.
        rounds: Bound pruning statistics for each training iteration.
    """

    rows: DataFrame
    codebooks: np.ndarray
    rounds: list[IterationStats]

    def decoded(self, code: Column) -> Column:
        """Reconstruct the scaled vector from a code."""
        n_parts, n_entries, subvector_dim = self.codebooks.shape
        components = F.from_json(F.lit(f"[{self._listed()}]"), "array<bigint>")
        centroids = [
            F.slice(
                components,
                (code[part] + part * n_entries) * subvector_dim + 1,
                subvector_dim,
            )
            for part in range(n_parts)
        ]
        return F.concat(*centroids)

    def checksum(self) -> str:
        """Return the SHA-256 of all codebook components, serialized as comma-separated decimal integers."""
        return hashlib.sha256(self._listed().encode()).hexdigest()

    def _listed(self) -> str:
        return ",".join(map(str, self.codebooks.ravel().tolist()))


def compress_vectors(
    embeddings: DataFrame, settings: QuantizationSettings = QuantizationSettings()
) -> VectorCodes:
    """Train codebooks on all rows of ``vec_id, embedding`` and encode those rows.

    Codebooks are initialized from the rows with the smallest ids; with too few rows, there is one centroid per row.
    Each iteration assigns every subvector to its nearest centroid (the lowest index on ties) and updates each
    centroid to the mean of its subvectors, rounded down. The centroid of an empty cluster is left unchanged.

    A row is dropped if its vector is null or has a null or non-finite component. Vectors, including empty ones, are
    zero-padded to a common length divisible by ``n_parts``. All other rows are returned, including duplicates. During
    initialization, rows with equal ids are ordered by vector and null ids sort last. Empty input yields no rows and
    no centroids. Other columns are passed through, and output columns overwrite existing columns of the same name.

    Raises:
        ValueError: If components are so large that a distance could overflow 63 bits.
    """
    vector = F.col("embedding")
    checkpoint = RollingCheckpoint()
    valid_rows = embeddings.filter(is_valid_vector(vector))
    rows = checkpoint.advance(
        nest_columns(
            valid_rows,
            without=["embedding"],
            vector=quantize_vector(vector, settings.scale),
        )
    )
    codebooks = _init_codebooks(rows, settings)
    prev_codebooks = None
    n_rivals = settings.first_rivals
    iteration_stats = []
    for _ in range(settings.n_rounds):
        rows = checkpoint.advance(
            _assign_codes(rows, prev_codebooks, codebooks, n_rivals)
        )
        prev_codebooks, (codebooks, n_resolved) = codebooks, _update_codebooks(
            rows, codebooks, n_rivals
        )
        iteration_stats.append(IterationStats(n_rivals, n_resolved))
        n_rivals = _adapt_bound_count(iteration_stats[-1], settings)
    encoded = checkpoint.advance(
        _assign_codes(rows, prev_codebooks, codebooks, n_rivals).select(
            "row", "code", "error"
        )
    )
    return VectorCodes(
        unnest_columns(encoded, "code", "error"), codebooks, iteration_stats
    )


def _init_codebooks(rows: DataFrame, settings: QuantizationSettings) -> np.ndarray:
    max_abs = F.greatest(
        F.array_max("vector").cast("double"), -F.array_min("vector").cast("double")
    )
    max_length, max_abs = rows.select(F.max(F.size("vector")), F.max(max_abs)).first()
    subvector_dim = math.ceil((max_length or 0) / settings.n_parts)
    if max_abs and max_length * (2 * max_abs) ** 2 >= 2**63:
        raise ValueError(
            "The components are too large for exact distances; choose a smaller scale."
        )
    seed_rows = (
        rows.orderBy(F.asc_nulls_last("row.vec_id"), "vector")
        .limit(settings.n_entries)
        .select("vector")
        .collect()
    )
    vectors = as_matrix(
        pa.array([row.vector for row in seed_rows], pa.list_(pa.int64())),
        settings.n_parts * subvector_dim,
    )
    return vectors.reshape(len(seed_rows), settings.n_parts, subvector_dim).swapaxes(
        0, 1
    )


def _assign_codes(
    rows: DataFrame, earlier: np.ndarray | None, codebooks: np.ndarray, n_rivals: int
) -> DataFrame:
    """Assign each subvector to its nearest centroid and return the updated row state.

    ``earlier`` holds the previous iteration's codebooks, if any. Pass-through columns stay in the JVM, so they may
    have any type.
    """
    search = partial(_search_codebooks, earlier, codebooks, n_rivals)

    def assign_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets = range(0, len(batch), _ROW_BATCH_SIZE)
            yield pa.concat_arrays(
                [search(batch[offset : offset + _ROW_BATCH_SIZE]) for offset in offsets]
            )

    prev_state = (
        F.struct("vector")
        if earlier is None
        else F.struct("vector", "entries", "bounds")
    )
    state = F.arrow_udf(assign_batches, StructType.fromDDL(_STATE_SCHEMA))(prev_state)
    return rows.select("row", state.alias("state")).select("row", "state.*")


def _search_codebooks(
    earlier: np.ndarray | None,
    codebooks: np.ndarray,
    n_rivals: int,
    known: pa.StructArray,
) -> pa.Array:
    n_rows, (n_parts, _, subvector_dim) = len(known), codebooks.shape
    vectors = as_matrix(known.field("vector"), n_parts * subvector_dim)
    subvectors = vectors.reshape(n_rows, n_parts, subvector_dim)
    entries, bounds = (
        np.empty((n_rows, n_parts, n_rivals + 1), dtype) for dtype in ("u1", "<f4")
    )
    depths = np.full((n_rows, n_parts), n_rivals + 1, np.int16)

    def deserialize_field(name: str, template: np.ndarray) -> np.ndarray:
        return np.frombuffer(
            b"".join(known.field(name).to_pylist()), template.dtype
        ).reshape(n_rows, n_parts, -1)

    if earlier is None:
        for part, codebook in enumerate(codebooks):
            entries[:, part], bounds[:, part] = search_exhaustive(
                subvectors[:, part], codebook, n_rivals
            )
    else:
        prev_entries = deserialize_field("entries", entries)
        prev_bounds = deserialize_field("bounds", bounds)
        for part, codebook in enumerate(codebooks):
            prev_closest = Closest(prev_entries[:, part], prev_bounds[:, part]).resized(
                n_rivals
            )
            closest, depths[:, part] = search_incremental(
                subvectors[:, part], prev_closest, earlier[part], codebook
            )
            entries[:, part], bounds[:, part] = closest

    code = entries[:, :, 0].astype(np.int16)
    state = {
        "vector": as_lists(vectors.astype(np.int32)),
        "code": as_lists(code),
        "error": squared_distances(subvectors, codebooks[np.arange(n_parts), code]).sum(
            axis=1
        ),
        "depths": as_lists(depths),
        "entries": [row.tobytes() for row in entries],
        "bounds": [row.tobytes() for row in bounds],
    }
    return pa.record_batch(state).to_struct_array()


def _update_codebooks(
    rows: DataFrame, codebooks: np.ndarray, n_rivals: int
) -> tuple[np.ndarray, list[int]]:
    """Return the codebooks updated to the cluster means, and the number of subvectors resolved by each bound."""
    subvector_dim = codebooks.shape[2]
    part = F.col("part")
    sums = [
        F.sum(F.col("vector")[part * subvector_dim + position])
        for position in range(subvector_dim)
    ]
    counts = [
        F.count_if(F.col("depths")[part] == depth) for depth in range(n_rivals + 2)
    ]
    assignments = rows.select(
        "vector", "depths", F.posexplode("code").alias("part", "entry")
    )
    updated = codebooks.copy()
    n_resolved = np.zeros(n_rivals + 2, np.int64)
    for part_idx, entry_idx, total, depth_counts in (
        assignments.groupBy("part", "entry")
        .agg(F.array(sums), F.array(counts))
        .collect()
    ):
        updated[part_idx, entry_idx] = np.array(total, np.int64) // sum(depth_counts)
        n_resolved += depth_counts
    return updated, n_resolved.tolist()


def _adapt_bound_count(stats: IterationStats, settings: QuantizationSettings) -> int:
    """Choose the next ``n_rivals``: drop rarely used bounds, or double it if even the outermost bound was needed."""
    cumulative_resolved = np.cumsum(stats.n_settled[:-1])
    if not cumulative_resolved[-1]:
        return stats.n_rivals
    n_needed = int(
        np.searchsorted(
            cumulative_resolved, _TARGET_RESOLVED_FRACTION * cumulative_resolved[-1]
        )
    )
    return (
        max(n_needed, settings.min_rivals)
        if n_needed < stats.n_rivals
        else min(2 * n_needed, settings.max_rivals)
    )
