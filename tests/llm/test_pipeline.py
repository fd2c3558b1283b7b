"""Tests that each corpus pipeline stage correctly transforms the output of the previous stage."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stargauge.llm.packing import resolve_tokenizer_path
from stargauge.llm.tables import CORPUS_SCHEMAS
from stargauge.workspace import materialize
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
)

CONFLICTING_COLUMNS = ("kept", "n_lines", "domain", "row", "other_0")


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(1)
    bodies = [generate_text(rng, 120) for _ in range(150)]
    texts = [f"Home of the site\n{body}" for body in bodies] + [
        bodies[0],
        replace_random_words(rng, bodies[1], 1),
    ]
    rows = (
        make_document_rows([*texts, generate_text(rng, 120).upper()])
        + EDGE_CASE_DOCUMENTS
    )
    docs_df = documents(spark, rows, *CONFLICTING_COLUMNS)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, "unused"))
        results[name] = result_df.collect()
        if name != "packing":
            assert result_df.dtypes == docs_df.dtypes
            assert_extra_columns_preserved(results[name], *CONFLICTING_COLUMNS)
        docs_df = result_df

    def get_doc_ids(name):
        return sorted(row.doc_id for row in results[name] if row.doc_id is not None)

    assert (
        get_doc_ids("quality_rules")
        == get_doc_ids("line_dedup")
        == [-6, -6, -5, -5, -4, *range(152), 2**63 - 1]
    )
    assert {(body, len(body)) for body in bodies} < {
        (row.text, row.n_chars) for row in results["line_dedup"]
    }
    assert sorted(row.doc_id for row in results["near_dedup"]) == [
        -6,
        -6,
        -5,
        -4,
        *range(150),
        2**63 - 1,
    ]
    assert set(results["mixing"]) <= set(results["near_dedup"])
    # The only document without a language is underrepresented, so it is upsampled into all four epochs.
    assert sorted(row.epoch for row in results["packing"] if row.doc_id == -4) == [
        0,
        1,
        2,
        3,
    ]
    assert sorted(
        row.doc_id for row in results["packing"] if row.piece == 0
    ) == get_doc_ids("mixing")


def test_keeps_one_intact_copy_of_article_and_removes_ads_and_stubs(spark):
    rng = random.Random(3)
    article = "\n".join(generate_text(rng, 60) for _ in range(5))
    duplicate_text = generate_text(rng, 60)
    ads = [generate_text(rng, 8) for _ in range(20)]
    bodies = [generate_text(rng, 80) for _ in range(400)]
    bylined_articles = [f"By writer {number}\n{article}" for number in range(12)]
    texts_with_ads = [
        f"{text}\n{ads[i % 20]}"
        for i, text in enumerate([article, *bylined_articles, *bodies, "Nothing here"])
    ]
    docs_df = documents(
        spark, make_document_rows(texts_with_ads + [duplicate_text] * 30)
    )
    cleaned_df = materialize(
        corpus_pipeline.remove_boilerplate(spark, docs_df, "unused")
    )
    assert_same_rows(
        cleaned_df.select("text"),
        zip([article, *bylined_articles, *bodies] + [duplicate_text] * 30),
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, cleaned_df, "unused"
    )
    assert_same_rows(
        deduplicated_df.select("text"), zip([article, *bodies, duplicate_text])
    )


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "mixing", "packing"])
def test_downstream_stages_handle_null_and_blank_texts(spark, name):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, EDGE_CASE_DOCUMENTS[:4]), "unused"
    )
    assert sorted(row.doc_id for row in result_df.collect()) == (
        [-4] if name == "mixing" else [-4, -3, -2, -1]
    )


@pytest.mark.slow
def test_cli_writes_packed_sequences_of_cleaned_texts(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    bodies = [generate_text(rng, rng.randint(50, 300)) for _ in range(40)]
    rows = make_document_rows(f"Home of the site\n{body}" for body in bodies)
    pq.write_table(
        make_arrow_table(CORPUS_SCHEMAS["documents"], rows),
        tmp_path / "documents.parquet",
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "sequences")]
    )
    corpus_pipeline.main()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    written_doc_ids = []
    for sequence in pq.read_table(tmp_path / "sequences").to_pylist():
        ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(ids) <= 4096
        for doc_id, piece in zip(
            sequence["doc_ids"], np.split(ids, sequence["offsets"][1:]), strict=True
        ):
            assert piece.tolist() == [
                *tokenizer.encode(bodies[doc_id], add_special_tokens=False).ids,
                1,
            ]
            written_doc_ids.append(doc_id)
    assert sorted(written_doc_ids) == list(range(40))


@pytest.mark.slow
def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        make_arrow_table(CORPUS_SCHEMAS["documents"], []),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
