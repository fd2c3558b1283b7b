"""Best-fit packing of documents into training sequences (Ding et al., 2024), planned on a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing only needs the count for each length. The plan
size depends on the sequence length, not on the corpus size. Each piece is then assigned a slot by its rank among
pieces of the same length. The result is equivalent to a single best-fit pass over the whole corpus.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.rows import nest_columns, unnest_columns
from stargauge.llm.text import text_or_empty
from stargauge.llm.tokenizing import Encoder
from stargauge.operators.grouping import add_running_totals
from stargauge.workspace import materialize

SEQUENCE_LENGTH = 4096


class SlotRun(NamedTuple):
    """An assignment of ``n_pieces`` equal-length pieces, starting at ``first_rank``, to consecutive sequences.

    Each sequence, beginning with ``first_sequence``, holds ``per_sequence`` pieces starting at ``first_offset``.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def resolve_tokenizer_path(
    name: str = "word_bpe_49k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int = 1,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into ``doc_id, piece, start, length, ids``; other columns are ignored.

    Each document is encoded as its token ids followed by ``eos_id``. Only documents longer than ``capacity`` are
    split, into full-length pieces plus a remainder. ``ids`` holds little-endian uint32 values. Null or empty text
    yields only ``eos_id``. Every row is treated as a document, even if its id is null or duplicated, and empty input
    produces empty output. The tokenizer file is read once on the driver and sent to the executors.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos = np.array([eos_id], "<u4")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            row_offset = 0
            for id_lists in encoder.encode(batch["text"]):
                row_indices, starts, pieces = [], [], []
                for row_index, text_ids in enumerate(
                    id_lists.to_numpy(zero_copy_only=False), row_offset
                ):
                    ids = np.concatenate([text_ids, eos], dtype="<u4")
                    for start in range(0, len(ids), capacity):
                        row_indices.append(row_index)
                        starts.append(start)
                        pieces.append(ids[start : start + capacity].tobytes())
                row_offset += len(id_lists)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_indices),
                        "start": starts,
                        "ids": pieces,
                    }
                )

    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    schema = (
        f"doc_id {texts.schema[0].dataType.simpleString()}, start bigint, ids binary"
    )
    return texts.mapInArrow(tokenize_batches, schema).selectExpr(
        "doc_id",
        f"cast(start div {capacity} as int) as piece",
        "start",
        "length(ids) div 4 as length",
        "ids",
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_LENGTH
) -> list[SlotRun]:
    """Run best-fit decreasing on a length histogram, tracking runs of sequences with equal free space.

    Each length splits at most two runs, and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths,
    so the plan size is bounded regardless of the counts.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    plan: list[SlotRun] = []
    runs_by_free_space = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, n_sequences = runs_by_free_space.pop(
                bisect_left(runs_by_free_space, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            n_filled = min(n_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotRun(
                    length,
                    rank,
                    n_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_filled * per_sequence
            insort(
                runs_by_free_space,
                (free_space - per_sequence * length, first_sequence, n_filled),
            )
            if n_filled < n_sequences:
                insort(
                    runs_by_free_space,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )
    return plan


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and an ``offset``, both contiguous from 0.

    Pieces of equal length are assigned slots in ``doc_id, piece`` order. Ranking is distributed so that a frequent
    length or id does not skew a single task. Other columns, such as the token ids, bypass the ranking and are
    attached in a single join. Duplicate rows each get their own slot, and empty input produces empty output. A null
    or out-of-range length raises an error. Output columns overwrite existing columns of the same name.
    """
    rank_columns = {name: F.col(name) for name in ("length", "doc_id", "piece")}
    rows = materialize(
        nest_columns(pieces, **rank_columns, number=F.monotonically_increasing_id())
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    plan = plan_slots(dict(rows.groupBy(valid_length).count().collect()), capacity)
    plan_columns = np.array(plan, np.int64).reshape(-1, len(SlotRun._fields)).T
    slot_runs = pieces.sparkSession.createDataFrame(
        pa.table(list(plan_columns), names=SlotRun._fields)
    )

    ranked = add_running_totals(
        rows.drop("row"),
        ["length"],
        ["doc_id", "piece", "number"],
        {"n_so_far": F.lit(1)},
    )
    slots = (
        ranked.join(F.broadcast(slot_runs), "length")
        .withColumn("turn", F.col("n_so_far") - 1 - F.col("first_rank"))
        .filter("turn >= 0 and turn < n_pieces")
        .withColumn("sequence_id", F.expr("first_sequence + turn div per_sequence"))
        .withColumn("offset", F.expr("first_offset + turn % per_sequence * length"))
    )
    return unnest_columns(
        rows.select("row", "number").join(slots, "number"), "sequence_id", "offset"
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate placed pieces into ``sequence_id, ids, doc_ids, offsets`` rows.

    ``doc_ids`` and ``offsets`` are for building attention masks. Empty input produces empty output.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
