"""Tests that token files store the exact tokenizer output in the documented format."""

import random
import struct
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from stargauge.llm import byte_tokenizing
from stargauge.llm.byte_tokenizing import ByteLevelEncoder
from stargauge.llm.packing import resolve_tokenizer_path
from stargauge.llm.patched_blocks import pack, unpack
from stargauge.llm.token_files import TokenFiles, TokenLayout
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_document_rows,
    generate_text,
)

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = ByteLevelEncoder(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))

# Synthetic test data covering edge cases at word boundaries.
FRAGMENTS = [
    *"aZ \n\t\r'.@[`{7é×ßЖ٣ª\xa0\x85\x1c ́漢𝒳\0",
    " the",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def listed(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def decode_block(content: bytes, start: int) -> tuple[list[int], int, int]:
    """Decode one block bit by bit per the format spec, returning its values, bit width and end offset."""
    minimum, width, n_exceptions, high_bytes = struct.unpack_from(
        "<IBBB", content, start
    )
    planes = [
        int.from_bytes(content[start + 7 + 16 * bit :][:16], "little")
        for bit in range(width)
    ]
    deltas = [
        sum((plane >> index & 1) << bit for bit, plane in enumerate(planes))
        for index in range(128)
    ]
    offset = start + 7 + 16 * width + n_exceptions
    for index in content[offset - n_exceptions : offset]:
        deltas[index] += (
            int.from_bytes(content[offset : offset + high_bytes], "little") << width
        )
        offset += high_bytes
    return [minimum + delta for delta in deltas], width, offset


@settings(deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.integers(1, 700),
    st.integers(0, 32),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_pack_unpack_round_trip(rng, count, bits, percentile):
    values = [rng.getrandbits(rng.choice([bits] * 9 + [32])) for _ in range(count)]
    content, starts = pack(np.array(values, np.uint32), percentile)
    blocks = [decode_block(content, start) for start in starts[:-1]]
    assert [end for _, _, end in blocks] == starts[1:].tolist()
    assert [value for block, _, _ in blocks for value in block][:count] == values
    assert unpack(content, starts[:-1])[:count].tolist() == values
    assert unpack(content, starts[-2:-1]).tolist() == blocks[-1][0]


def test_outliers_do_not_increase_block_bit_width():
    values = np.array([1_000_000 + i % 8 for i in range(128)], np.uint32)
    values[[5, 77]] += 1 << 18
    content, _ = pack(values)
    assert decode_block(content, 0) == (values.tolist(), 3, 7 + 3 * 16 + 2 * (1 + 2))
    assert decode_block(pack(values, percentile=100)[0], 0) == (
        values.tolist(),
        19,
        7 + 19 * 16,
    )


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    ids, ends = ENCODER.encode(pa.array(["unused", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == list(
        map(ids_of, texts)
    )


def test_character_classes_match_tokenizer_for_low_code_points(monkeypatch):
    monkeypatch.setattr(byte_tokenizing, "_MAX_REMEMBERED_BYTES", 100)
    text = "".join(f" {char}, a{char}s {char}1" for char in map(chr, range(0x900)))
    assert ENCODER.works_by_word
    assert (
        ENCODER.encode(pa.array([text]))[0].tolist()
        == ENCODER.encode(pa.array([text]))[0].tolist()
        == ids_of(text)
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    other_tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    encoder = ByteLevelEncoder(other_tokenizer.to_str())
    assert not encoder.works_by_word
    assert (
        encoder.encode(pa.array(["A word"]))[0].tolist()
        == other_tokenizer.encode("A word", add_special_tokens=False).ids
    )


def test_token_stream_is_ordered_by_doc_id_and_supports_random_access(
    spark, scattered, tmp_path
):
    scattered()
    rng = random.Random(1)
    rows = make_document_rows(
        (generate_text(rng, rng.choice([0, 3, 40, 900])) for _ in range(300)),
        first_id=-20,
    )
    expected = [[*ids_of(text), 7] for _, text, *_ in rows]
    stream = [token_id for ids in expected for token_id in ids]
    shuffled_df = documents(spark, rng.sample(rows, len(rows)))
    TokenFiles.write(
        shuffled_df,
        str(tmp_path),
        TOKENIZER_PATH,
        end_id=7,
        layout=TokenLayout(segment_tokens=5000),
    )

    files = TokenFiles(spark, str(tmp_path))
    starts = accumulate(map(len, expected), initial=0)
    actual = [
        (row.doc_id, row.start, row.n_tokens, listed(row.ids))
        for row in sorted(files.documents().collect())
    ]
    assert actual == [
        (row[0], start, len(ids), ids)
        for row, ids, start in zip(rows, expected, starts, strict=False)
    ]

    stored_ids = []
    for segment in pq.read_table(tmp_path / "segments").sort_by("segment").to_pylist():
        blocks = [
            decode_block(segment["blocks"], start)[0]
            for start in segment["block_starts"][:-1]
        ]
        stored_ids += [token_id for block in blocks for token_id in block][
            : segment["n_tokens"]
        ]
    assert stored_ids == stream

    spans = [
        (rng.randrange(len(stream)), rng.choice([1, 128, 4096, 70_000]))
        for _ in range(40)
    ] + [(-3, 5)] * 2
    empty_spans = [(0, 0), (5, -1), (len(stream), 9), (None, 3), (3, None)]
    span_rows = files.spans(
        make_df(spark, "start bigint, length bigint", spans + empty_spans)
    ).collect()
    assert sorted((row.start, row.length, listed(row.ids)) for row in span_rows) == [
        (start, length, stream[max(start, 0) : start + length])
        for start, length in sorted(set(spans))
    ]


def test_edge_case_documents_round_trip(spark, tmp_path):
    docs_df = documents(
        spark, EDGE_CASE_DOCUMENTS, "ids", "start", "segment", "text_hash"
    )
    actual = sorted(
        TokenFiles.write(docs_df, str(tmp_path), TOKENIZER_PATH).documents().collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_DOCUMENTS if row[0]),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    expected = [
        (doc_id, [*ids_of(text), 0]) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(
        ((row.doc_id, listed(row.ids)) for row in actual), key=repr
    ) == sorted(expected, key=repr)


def test_empty_input_writes_empty_stream_and_rejects_overwrite(spark, tmp_path):
    files = TokenFiles.write(documents(spark, []), str(tmp_path), TOKENIZER_PATH)
    assert files.documents().isEmpty()
    assert files.spans(
        make_df(spark, "start bigint, length bigint", [(0, 5)])
    ).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        TokenFiles.write(documents(spark, []), str(tmp_path), TOKENIZER_PATH)
