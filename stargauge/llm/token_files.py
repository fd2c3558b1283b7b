"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

A token file directory contains two Parquet tables, so it works with any file system and any Parquet reader:

* ``segments`` has one row per run of whole documents, with their ``doc_ids`` and ``lengths``, their token ids as
  ``blocks`` (see ``patched_blocks``), and the offsets ``block_starts``. Segments are ordered by ``segment``.
* ``index`` has each segment's stream offset, ``first_token``. It is written last and marks the directory as complete.

Texts are sorted once. Each task then tokenizes and packs its own range partition independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.byte_tokenizing import ByteLevelEncoder
from stargauge.llm.patched_blocks import BLOCK_SIZE, pack, unpack
from stargauge.llm.text import text_or_empty
from stargauge.operators.grouping import skew_join, semi_join, add_preceding_totals
from stargauge.workspace import materialize

# Approximate amount of text that a task tokenizes at a time.
_MAX_BATCH_BYTES = 2 << 20

# Bin size, in tokens, for the range join between spans and segments.
_RANGE_BIN_SIZE = 1 << 16

# Blocks do not compress any further, and small row groups limit writer and reader memory.
_SEGMENT_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TokenLayout:
    """A block's bit width fits this ``percentile`` of its ids, and a segment holds about ``segment_tokens`` tokens."""

    percentile: float = 90
    segment_tokens: int = 1 << 16


@dataclass(frozen=True)
class TokenFiles:
    """A directory of token files. Token ids are always returned as little-endian unsigned 32-bit integers."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        output_dir: str,
        tokenizer_path: str,
        end_id: int = 0,
        layout: TokenLayout = TokenLayout(),
    ) -> "TokenFiles":
        """Tokenize ``doc_id, text`` rows into a new directory, ordered by id; other columns are ignored.

        Each document is stored as its untruncated token ids followed by ``end_id``. A null or empty text is stored as
        ``end_id`` alone. Every row is a document: null ids sort first, and duplicate ids are ordered by text hash.
        Empty input gives an empty stream. Existing token files are never overwritten.
        """
        files = cls(docs_df.sparkSession, output_dir)
        texts_df = docs_df.select(
            "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
        )
        sort_keys = ["doc_id", "text_hash"]
        partitioned_df = texts_df.withColumn(
            "text_hash", F.xxhash64("text")
        ).repartitionByRange(*sort_keys)
        vocabulary = files.spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_path).read_text("utf-8")}
        )
        id_type = texts_df.schema["doc_id"].dataType.simpleString()
        segments_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            partial(_encode_segments, vocabulary, end_id, layout),
            f"n_tokens bigint, doc_ids array<{id_type}>, lengths array<bigint>, block_starts array<int>, blocks binary",
        )
        numbered_df = segments_df.withColumn("segment", F.monotonically_increasing_id())
        numbered_df.write.options(**_SEGMENT_WRITE_OPTIONS).parquet(
            f"{output_dir}/segments"
        )
        vocabulary.destroy()

        sizes_df = files._table("segments").select("segment", "n_tokens")
        add_preceding_totals(
            sizes_df, [], ["segment"], {"first_token": F.col("n_tokens")}
        ).write.parquet(f"{output_dir}/index")
        return files

    def documents(self, **derived_cols: Column) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

        Any ``derived_cols`` are computed from ``ids`` at read time and returned in place of ``ids``.
        """
        segments_df = self._table("segments")
        id_type = segments_df.schema["doc_ids"].dataType.elementType.simpleString()
        decoded_df = segments_df.mapInArrow(
            _decode_documents,
            f"doc_id {id_type}, segment bigint, offset bigint, ids binary",
        )
        output_cols = {"n_tokens": F.expr("length(ids) div 4")} | (
            derived_cols or {"ids": F.col("ids")}
        )
        joined_df = skew_join(
            decoded_df.withColumns(output_cols),
            self._table("index").drop("n_tokens"),
            "segment",
        )
        return joined_df.select(
            "doc_id",
            (F.col("first_token") + F.col("offset")).alias("start"),
            *output_cols,
        )

    def spans(self, requested_df: DataFrame) -> DataFrame:
        """Return ``start, length, ids`` for each distinct requested span of the stream, such as a training window.

        Only the blocks that overlap a span are decoded. Spans that extend beyond the stream are truncated. Spans that
        are empty, fully out of range or contain a null are dropped. Empty input gives empty output. Other columns
        are ignored.
        """
        start = F.col("start")
        first_token = F.col("first_token")
        spans_df = (
            requested_df.select(start.cast("bigint"), F.col("length").cast("bigint"))
            .filter("length > 0")
            .distinct()
        )
        segment_bins_df = _explode_range_bins(
            self._table("index"), first_token, F.col("n_tokens")
        )
        candidates_df = skew_join(
            _explode_range_bins(spans_df, start, F.col("length")),
            segment_bins_df,
            "stretch",
            "inner",
        ).selectExpr(
            "start",
            "length",
            "segment",
            "greatest(start - first_token, 0) as begin",
            "least(start + length - first_token, n_tokens) as end",
        )
        parts_df = materialize(candidates_df.filter("begin < end").distinct())

        segments_df = semi_join(
            self._table("segments").select("segment", "block_starts", "blocks"),
            parts_df,
            "segment",
        )
        first_block = F.expr(f"int(begin div {BLOCK_SIZE})")
        last_block = F.expr(f"int((end - 1) div {BLOCK_SIZE})")
        block_starts = F.col("block_starts")
        sliced_df = skew_join(parts_df, segments_df, "segment", "inner").withColumns(
            {
                "blocks": F.substring(
                    "blocks",
                    block_starts[first_block] + 1,
                    block_starts[last_block + 1] - block_starts[first_block],
                ),
                "block_starts": F.slice(
                    block_starts, first_block + 1, last_block - first_block + 1
                ),
            }
        )
        decoded_df = sliced_df.mapInArrow(
            _decode_span_parts,
            "start bigint, length bigint, segment bigint, ids binary",
        )
        sorted_parts = F.sort_array(F.collect_list(F.struct("segment", "ids")))["ids"]
        concatenated_ids = F.aggregate(
            sorted_parts, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        return decoded_df.groupBy("start", "length").agg(concatenated_ids.alias("ids"))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def _explode_range_bins(df: DataFrame, start: Column, length: Column) -> DataFrame:
    bins = F.sequence(
        F.floor(start / _RANGE_BIN_SIZE),
        F.floor((start + length - 1) / _RANGE_BIN_SIZE),
    )
    return df.withColumn("stretch", F.explode(bins))


def _runs(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive runs of about ``target_size``, and return each run's half-open index range."""
    run_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise([*np.flatnonzero(np.diff(run_ids, prepend=-1)), len(sizes)])


def _get_encoder(vocabulary: Broadcast) -> ByteLevelEncoder:
    """Return the encoder cached on the broadcast value, so a worker reuses it and its word cache across tasks."""
    cache = vocabulary.value
    if "encoder" not in cache:
        cache["encoder"] = ByteLevelEncoder(cache["definition"])
    return cache["encoder"]


def _encode_segments(
    vocabulary: Broadcast,
    end_id: int,
    layout: TokenLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in _runs(
            pc.binary_length(batch["text"]).to_numpy(), _MAX_BATCH_BYTES
        ):
            text_ids, text_ends = _get_encoder(vocabulary).encode(
                batch["text"][begin:end]
            )
            ids = np.insert(text_ids, text_ends, end_id)
            lengths = np.diff(text_ends, prepend=0) + 1
            offsets = np.append(0, np.cumsum(lengths))
            for doc_begin, doc_end in _runs(lengths, layout.segment_tokens):
                blocks, block_starts = pack(
                    ids[offsets[doc_begin] : offsets[doc_end]], layout.percentile
                )
                segment = {
                    "n_tokens": [offsets[doc_end] - offsets[doc_begin]],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, doc_end - doc_begin],
                        batch["doc_id"][begin:end][doc_begin:doc_end],
                    ),
                    "lengths": [lengths[doc_begin:doc_end]],
                    "block_starts": [block_starts.astype(np.int32)],
                    "blocks": [blocks],
                }
                yield pa.record_batch(segment)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            ids = unpack(
                batch["blocks"][row].as_buffer(),
                batch["block_starts"][row].values.to_numpy()[:-1],
            )
            offsets = np.append(0, np.cumsum(batch["lengths"][row].values.to_numpy()))
            documents = {
                "doc_id": batch["doc_ids"][row].values,
                "segment": pa.repeat(batch["segment"][row], len(offsets) - 1),
                "offset": offsets[:-1],
                "ids": [ids[begin:end].tobytes() for begin, end in pairwise(offsets)],
            }
            yield pa.record_batch(documents)


def _decode_span_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def decode_part(part: dict) -> bytes:
        block_starts = np.array(part["block_starts"])
        offset = part["begin"] % BLOCK_SIZE
        return unpack(part["blocks"], block_starts - block_starts[0])[
            offset : offset + part["end"] - part["begin"]
        ].tobytes()

    for batch in batches:
        ids = pa.array(map(decode_part, batch.to_pylist()), pa.binary())
        yield batch.select(["start", "length", "segment"]).append_column("ids", ids)
