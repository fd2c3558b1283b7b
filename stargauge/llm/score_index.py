"""A distributed GNAT index for exact top-k inner product search within score windows.

The root's split points partition all rows into cells, and its distance range table is aggregated over all rows. The
root is small, and routes each query to the cells it must search. Each cell is stored as parts of bounded size, each
with its own tree (see ``gnat``), so dense regions and heavily duplicated vectors never end up in a single task.
Queries are joined to the parts in blocks, and each task emits only the top rows per window.

The root's split points are chosen from a sample of three rows per split point. Sampling affects the shape of the
tree, but never the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.gnat import (
    GnatNode,
    Rows,
    TopKRangeSearch,
    Tree,
    angular_distances,
    select_farthest_points,
    lift_to_sphere,
)
from stargauge.llm.vectors import as_lists, as_matrix
from stargauge.operators.grouping import repartition_by_keys, top_k_per_group
from stargauge.workspace import materialize

# Exclusive upper bound on the absolute value of a score.
SCORE_LIMIT = 2**62

_ROW_SCHEMA = "id bigint, label bigint, vector array<int>"
_QUERY_SCHEMA = f"number bigint, {_ROW_SCHEMA}, lows array<bigint>, highs array<bigint>"
_PARTITION_KEYS = ["cell", "part"]


@dataclass(frozen=True)
class IndexSettings:
    """Tree shape settings, which affect performance only.

    A node has ``arity`` split points; on large inputs the root has more, up to ``max_cells``. A leaf holds at most
    ``leaf_size`` rows and a part about ``part_size``. Queries are batched into blocks of about ``block_size``.
    """

    arity: int = 8
    max_cells: int = 256
    leaf_size: int = 512
    part_size: int = 16_384
    block_size: int = 2048

    def __post_init__(self) -> None:
        if (
            self.arity < 2
            or min(self.max_cells, self.leaf_size, self.part_size, self.block_size) < 1
        ):
            raise ValueError("The arity must be at least 2, and all sizes at least 1.")


class _VectorSpace(NamedTuple):
    """The maximum dimension of the vectors and an upper bound on their norm."""

    n_dims: int
    radius: float

    def rows(self, table: pa.Table | pa.RecordBatch) -> Rows:
        return Rows(
            table["id"].to_numpy(),
            table["label"].to_numpy(),
            as_matrix(table["vector"], self.n_dims),
        )

    def points(self, table: pa.Table | pa.RecordBatch) -> np.ndarray:
        return lift_to_sphere(as_matrix(table["vector"], self.n_dims), self.radius)

    def search(self, queries: pa.RecordBatch, k: int = 1) -> TopKRangeSearch:
        """Create a search for a batch of queries, padding those that have fewer windows with empty ones."""
        n_windows = pc.max(pc.list_value_length(queries["lows"])).as_py() or 1
        lows = as_matrix(queries["lows"], n_windows, SCORE_LIMIT)
        highs = as_matrix(queries["highs"], n_windows)
        return TopKRangeSearch(self.rows(queries), lows, highs, self.radius, k)


@dataclass(frozen=True)
class ScoreIndex:
    """A built inner product index.

    Attributes:
        rows: All indexed rows, each with a unique ``number`` and its ``cell``.
        trees: The serialized ``tree`` for each ``cell`` and ``part``.
        n_parts: The number of parts in each cell.
    """

    rows: DataFrame
    trees: DataFrame
    n_parts: list[int]
    root: GnatNode
    space: _VectorSpace
    settings: IndexSettings

    @classmethod
    def build(
        cls, df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "ScoreIndex":
        """Build an index over the non-null, integer-valued columns ``id``, ``label`` and ``vector``.

        Shorter vectors are zero-padded. Raises ``ValueError`` if a norm is so large that a score could overflow 63 bits.
        """
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") ** 2
        )
        n_rows, n_dims, max_score = df.select(
            F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
        ).first()
        if n_rows and max_score >= SCORE_LIMIT / 2:
            raise ValueError(
                "The vectors are too long for exact scores; choose a smaller scale."
            )
        space = _VectorSpace(n_dims or 0, math.sqrt(max_score or 1))
        df = df.selectExpr("bigint(id)", "bigint(label)", "cast(vector as array<int>)")

        n_cells = min(
            max(math.ceil(n_rows / settings.part_size), settings.arity),
            settings.max_cells,
        )
        sample = (
            df.orderBy(F.xxhash64("id")).limit(3 * n_cells).select("vector").collect()
        )
        vectors = pa.array([row.vector for row in sample] or [[]], pa.list_(pa.int32()))
        splits = select_farthest_points(
            space.points(pa.table({"vector": vectors})), n_cells
        )
        assigned_df = df.mapInArrow(
            partial(_assign_cells, space, splits), f"{_ROW_SCHEMA}, cell bigint"
        )
        assigned_df = materialize(
            assigned_df.withColumn("number", F.monotonically_increasing_id())
        )

        cell_sizes = dict(assigned_df.groupBy("cell").count().collect())
        n_parts = [
            math.ceil(cell_sizes.get(cell, 0) / settings.part_size)
            for cell in range(n_cells)
        ]
        parts_df = repartition_by_keys(
            assigned_df.withColumn(
                "part", F.pmod(F.xxhash64("number"), _lookup_by_cell(n_parts))
            ),
            *_PARTITION_KEYS,
        )
        tree_schema = "cell bigint, part bigint, tree binary, nearest array<double>, farthest array<double>"
        trees_df = materialize(
            parts_df.groupBy(*_PARTITION_KEYS).applyInArrow(
                lambda part: _build_tree(space, splits, settings, part), tree_schema
            )
        )
        return cls(
            assigned_df,
            trees_df.select(*_PARTITION_KEYS, "tree"),
            n_parts,
            _build_root(splits, trees_df),
            space,
            settings,
        )

    def best(self, queries_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return ``number, rank, id, score`` of the top ``k`` rows per query. Queries are a subset of ``rows``.

        Each query searches its own cell first. The ``k``-th score found there is the lower bound for the other cells.
        """
        queries_df = queries_df.withColumns(
            {"lows": F.lit([-SCORE_LIMIT]), "highs": F.lit([SCORE_LIMIT])}
        )
        n_queries = queries_df.count()
        own_cell_matches_df = materialize(
            _top_k_per_window(self._visit(queries_df, n_queries, k, same_label), k)
        )
        bounds_df = own_cell_matches_df.filter(F.col("rank") == k).select(
            "number", F.array("score").alias("bound")
        )
        bounded_df = queries_df.join(bounds_df, "number", "left").withColumn(
            "lows", F.coalesce("bound", "lows")
        )
        other_cell_matches_df = self._visit(
            self._routed(bounded_df, but=F.col("cell")), n_queries, k, same_label
        )
        return _top_k_per_window(
            own_cell_matches_df.drop("rank").union(other_cell_matches_df), k
        ).select("number", "rank", "id", "score")

    def best_within(self, queries_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return ``number, window, rank, id, score`` of the top ``k`` rows in each score window of each query.

        A query is one of the index's ``rows`` plus the arrays ``lows`` and ``highs``, the score bounds of its
        zero-indexed windows. It matches rows with a different id, and with the same or a different label depending
        on ``same_label``. Results are ranked by descending score, then ascending id.
        """
        queries_df = materialize(queries_df)
        return _top_k_per_window(
            self._visit(
                self._routed(queries_df, but=F.lit(-1)),
                queries_df.count(),
                k,
                same_label,
            ),
            k,
        )

    def _routed(self, queries_df: DataFrame, but: Column) -> DataFrame:
        """Replicate each query to every ``cell`` that the root cannot prune, excluding the cell ``but``."""
        input_df = queries_df.select(*_field_names(_QUERY_SCHEMA), but.alias("skipped"))
        return input_df.mapInArrow(
            partial(_route_to_cells, self.space, self.root),
            f"{_QUERY_SCHEMA}, cell bigint",
        )

    def _visit(
        self, routed_df: DataFrame, n_queries: int, k: int, same_label: bool
    ) -> DataFrame:
        """Search every part of each query's ``cell``. Trees are shuffled once, regardless of the number of blocks."""
        block_id = F.pmod(
            F.xxhash64("number"),
            F.lit(max(math.ceil(n_queries / self.settings.block_size), 1)),
        )
        blocks_df = routed_df.groupBy("cell", block_id).agg(
            F.collect_list(F.struct(*_field_names(_QUERY_SCHEMA))).alias("queries")
        )
        replicated_df = blocks_df.withColumn(
            "part", F.explode(F.sequence(F.lit(0), _lookup_by_cell(self.n_parts) - 1))
        )
        joined_df = repartition_by_keys(replicated_df, *_PARTITION_KEYS).join(
            repartition_by_keys(self.trees, *_PARTITION_KEYS).hint("merge"),
            _PARTITION_KEYS,
        )
        match_schema = "number bigint, window bigint, id bigint, score bigint"
        return joined_df.select("tree", "queries").mapInArrow(
            partial(_search_trees, self.space, k, same_label), match_schema
        )


def _field_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _lookup_by_cell(values: list[int]) -> Column:
    return F.lit(values)[F.col("cell")].cast("bigint")


def _top_k_per_window(matches_df: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches_df, ["number", "window"], [F.desc("score"), "id"], k)


def _build_root(splits: np.ndarray, trees_df: DataFrame) -> GnatNode:
    """Build the root by aggregating the parts' distance ranges per cell. Empty cells are always pruned."""
    nearest, farthest = (
        np.full((len(splits), len(splits)), fill_value)
        for fill_value in (np.inf, -np.inf)
    )
    part_ranges_df = trees_df.select(
        "cell",
        F.posexplode(F.arrays_zip("nearest", "farthest")).alias("split", "range"),
    )
    cell_ranges_df = part_ranges_df.groupBy("split", "cell").agg(
        F.min("range.nearest"), F.max("range.farthest")
    )
    for split, cell, min_distance, max_distance in cell_ranges_df.collect():
        nearest[split, cell], farthest[split, cell] = min_distance, max_distance
    return GnatNode(splits, nearest, farthest)


def _assign_cells(
    space: _VectorSpace, splits: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "cell",
            pa.array(angular_distances(space.points(batch), splits).argmin(axis=1)),
        )


def _build_tree(
    space: _VectorSpace, splits: np.ndarray, settings: IndexSettings, part: pa.Table
) -> pa.Table:
    tree = Tree.build(
        space.rows(part.sort_by("number")),
        space.radius,
        settings.arity,
        settings.leaf_size,
    )
    distances = angular_distances(space.points(part), splits)
    ranges = {
        "nearest": distances.min(axis=0, keepdims=True),
        "farthest": distances.max(axis=0, keepdims=True),
    }
    columns = {name: part[name][:1] for name in _PARTITION_KEYS} | {
        "tree": [tree.to_bytes()]
    }
    return pa.table(
        columns | {name: as_lists(bounds) for name, bounds in ranges.items()}
    )


def _route_to_cells(
    space: _VectorSpace, root: GnatNode, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        search = space.search(batch)
        query_indices = np.arange(len(batch))
        skipped_cells = batch["skipped"].to_numpy()
        _, lower_bounds, upper_bounds = root.reach(search.points)
        for cell in range(len(root.splits)):
            routed = batch.filter(
                search.meets(
                    query_indices, lower_bounds[:, cell], upper_bounds[:, cell]
                )
                & (skipped_cells != cell)
            )
            yield routed.drop_columns("skipped").append_column(
                "cell", pa.repeat(cell, len(routed))
            )


def _search_trees(
    space: _VectorSpace, k: int, same_label: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, block in zip(batch["tree"], batch["queries"], strict=True):
            queries = pa.RecordBatch.from_struct_array(block.values)
            search = space.search(queries, k)
            for active_queries, leaf in Tree.from_bytes(tree.as_py()).leaves(
                search, np.arange(len(queries))
            ):
                search.offer(active_queries, leaf, same_label)
            query_indices, window_indices, ids, scores = search.results()
            query_numbers = queries["number"].take(query_indices)
            yield pa.record_batch(
                {
                    "number": query_numbers,
                    "window": window_indices,
                    "id": ids,
                    "score": scores,
                }
            )
