"""Tests for token ids against the reference tokenizer, best-fit packing plans and sequence round trips."""

import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stargauge.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    place_pieces,
    plan_slots,
    resolve_tokenizer_path,
)
from stargauge.llm.tokenizing import Encoder
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    make_document_rows,
    generate_text,
)

FRAGMENTS = [
    "The",
    "ÉTÉ",
    "ß",
    "ÿ",
    "it's",
    "'",
    "...",
    "!?",
    "12",
    "<|endoftext|>",
    "J\u030c",
    "\u0301",
    "ΑΣ",
    "\xa0",
]


@cache
def encoders(name):
    definition = Path(resolve_tokenizer_path(name)).read_text()
    return Encoder(definition), Tokenizer.from_str(definition)


def reference_token_ids(text, name="word_bpe_49k.json"):
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


@pytest.mark.parametrize(
    ("name", "works_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, *"  \t\n\x0b\x1c"]) | st.text(max_size=3)
        ).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(name, works_by_word, texts):
    encoder, _ = encoders(name)
    assert encoder.works_by_word == works_by_word
    encoded = [
        ids
        for batch in encoder.encode(pa.array(texts, pa.string()))
        for ids in batch.to_pylist()
    ]
    assert encoded == [reference_token_ids(text, name) for text in texts]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_plan_matches_reference_best_fit(histogram):
    sequence_lengths = Counter()
    placed_counts = Counter()
    for run in plan_slots(histogram, capacity=30):
        assert run.first_rank == placed_counts[run.length]
        placed_counts[run.length] += run.n_pieces
        for sequence in range(
            run.first_sequence, run.first_sequence + run.n_pieces // run.per_sequence
        ):
            assert sequence_lengths[sequence] == run.first_offset
            sequence_lengths[sequence] += run.per_sequence * run.length
    assert placed_counts == histogram
    assert sorted(sequence_lengths.values()) == reference_best_fit(
        Counter(histogram).elements(), 30
    )


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    assert (
        len(
            plan_slots(
                {length: rng.randint(1, 10**12 // length) for length in range(1, 4097)}
            )
        )
        < 30_000
    )


def test_documents_round_trip_through_packed_sequences(spark, scattered):
    rng, capacity = random.Random(2), 512
    texts = [generate_text(rng, rng.randint(1, 400)) for _ in range(200)] + [
        "a copy"
    ] * 300
    rows = (
        make_document_rows([*texts, "a " * (capacity - 1), "a " * capacity])
        + EDGE_CASE_DOCUMENTS
    )
    expected = [
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for doc_id, ids in ((row[0], [*reference_token_ids(row[1]), 1]) for row in rows)
        for start in range(0, len(ids), capacity)
    ]
    scattered()
    pieces_df = tokenize_into_pieces(
        documents(spark, rows, "length", "ids"),
        resolve_tokenizer_path(),
        capacity=capacity,
    )
    placements = place_pieces(
        pieces_df.withColumns({"turn": F.lit("turn"), "Offset": F.lit("old")}), capacity
    )
    sequence_rows = assemble_sequences(placements).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert sorted(map(len, sequences.values())) == reference_best_fit(
        [len(row[-1]) for row in expected], capacity
    )

    placements = placements.collect()
    assert_same_rows(
        [
            (*row[:3], sequences[row.sequence_id][row.offset :][: row.length])
            for row in placements
        ],
        expected,
    )
    assert_extra_columns_preserved(placements, "turn")


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            place_pieces(
                tokenize_into_pieces(documents(spark, []), resolve_tokenizer_path())
            )
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 4097])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 4096"):
        place_pieces(
            make_df(spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)])
        )
