"""Tests for the built-in corpus queries on the sample tables, against reference SQL and held-out labels."""

import re
import struct
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from tokenizers import Tokenizer

from stargauge.llm import queries, queries_sql
from stargauge.llm.license_texts import iter_license_texts
from stargauge.llm.packing import resolve_tokenizer_path
from stargauge.llm.tables import CORPUS_SCHEMAS
from stargauge.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.test_vector_codes import reference_k_means

pytestmark = pytest.mark.slow

WORD_COUNT_SQL = r"sum(len(regexp_extract_all(text, '\S+')))"


@pytest.fixture
def sql(sample_dir):
    """Yield a function that runs DuckDB SQL on the sample tables and an optional ``result`` DataFrame."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(sample_dir, name)}'"
            )

        def run_sql(statement, result=None):
            if result is not None:
                connection.register("result", result.toArrow())
            return connection.execute(statement).fetchall()

        yield run_sql


def tokenize_documents(sql, tokenizer_name, eos_token_id):
    """Return ``(doc_id, token_ids)`` for each document, ordered by ``doc_id``."""
    encode = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name)).encode
    texts = sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id")
    return [
        (doc_id, [*encode(text, add_special_tokens=False).ids, eos_token_id])
        for doc_id, text in texts
    ]


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_url_verdicts(spark, sample_dir, sql):
    listed_verdicts_sql = "SELECT page_id, host, path, rule, CASE WHEN rule IS NOT NULL THEN verdict END FROM result"
    assert_same_rows(
        sql(listed_verdicts_sql, queries.url_verdicts(spark, sample_dir)),
        sql(queries_sql.LISTED_URL_VERDICTS),
    )


def test_near_duplicate_groups(spark, sample_dir, sql):
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        sql(queries_sql.NEAR_DUPLICATE_GROUPS),
    )


def test_pages_without_boilerplate(spark, sample_dir, sql):
    assert_same_rows(
        queries.pages_without_boilerplate(spark, sample_dir),
        sql(queries_sql.PAGES_WITHOUT_BOILERPLATE),
    )


def test_quality_verdicts(spark, sample_dir, sql):
    counts = sql(
        "SELECT * EXCLUDE (kept, distance) FROM result",
        queries.quality_verdicts(spark, sample_dir),
    )
    assert_same_rows(counts, sql(queries_sql.BASE_QUALITY_STATISTICS))
    accuracy_sql = "SELECT avg((kept = (quality = 1))::INT) FROM result JOIN labels USING (doc_id) WHERE NOT base_failed"
    assert sql(accuracy_sql)[0][0] > 0.98


def test_quality_grades_on_held_out_labels(spark, sql, tmp_path):
    for name, source_sql in {
        "documents": "documents",
        "labels": "labels WHERE doc_id % 3 > 0",
    }.items():
        sql(f"COPY (FROM {source_sql}) TO '{table_path(str(tmp_path), name)}'")
    accuracy_sql = """
        SELECT avg((kept = (quality = 1 AND toxic = 0))::INT) FROM result JOIN labels USING (doc_id)
        WHERE doc_id % 3 = 0"""
    assert sql(accuracy_sql, queries.quality_grades(spark, str(tmp_path)))[0][0] > 0.9


def test_shuffled_shards(spark, sample_dir, sql):
    texts = sql("SELECT doc_id, encode(coalesce(text, '')) FROM documents")
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(
        queries.shuffled_shards(spark, sample_dir).drop("shard", "slot"), expected
    )


def test_weighted_mixture(spark, sample_dir, sql):
    shares_sql = f"SELECT domain, 100 * {WORD_COUNT_SQL} / (SELECT {WORD_COUNT_SQL} FROM documents) FROM result GROUP BY domain"
    actual_shares = dict(sql(shares_sql, queries.weighted_mixture(spark, sample_dir)))
    assert actual_shares == pytest.approx(queries.MIXTURE.weights["domain"], rel=0.15)


def test_document_licenses(spark, sample_dir, sql):
    actual = sql(
        "SELECT doc_id, len(licenses) > 0 FROM result",
        queries.document_licenses(spark, sample_dir),
    )
    assert_same_rows(
        actual,
        sql(
            "SELECT doc_id, regexp_matches(text, '(?i)license|rights reserved') FROM documents"
        ),
    )

    def normalize_text(text):
        without_copyright = re.sub(r"(?im)^copyright (\(c\) )?\d{4} [^.]*\.?", "", text)
        return "".join(filter(str.isalnum, without_copyright.lower()))

    license_by_text = {
        normalize_text(text): name for name, _, text in iter_license_texts()
    }
    expected = [
        (
            doc_id,
            sorted(
                {
                    license_by_text.get(normalize_text(part))
                    for part in [text, *text.split("\n\n"), *text.split("\n")]
                }
                - {None}
            ),
        )
        for doc_id, text in sql("SELECT doc_id, coalesce(text, '') FROM documents")
    ]
    assert_same_rows(sql("SELECT doc_id, licenses FROM result"), expected)


def test_packed_pieces(spark, sample_dir, sql):
    totals_sql = "SELECT count(DISTINCT doc_id), sum(length) / (4096 * count(DISTINCT sequence_id)) FROM result"
    [(n_docs, fill_ratio)] = sql(totals_sql, queries.packed_pieces(spark, sample_dir))
    assert [(n_docs,)] == sql("SELECT count(*) FROM documents")
    assert 0.99 < fill_ratio <= 1
    pieces = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            checksum(ids[start : start + 4096]),
        )
        for doc_id, ids in tokenize_documents(sql, "word_bpe_49k.json", 1)
        for start in range(0, len(ids), 4096)
    ]
    assert_same_rows(
        sql("SELECT doc_id, piece, start, length, ids_crc32 FROM result"), pieces
    )


def test_stored_token_ids(spark, sample_dir, sql):
    expected, start = [], 0
    for doc_id, ids in tokenize_documents(sql, "byte_bpe_50k.json", 0):
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), expected)


def test_compressed_vectors(spark, sample_dir, sql):
    rows, codebooks = reference_k_means(
        sql("SELECT vec_id, embedding, label FROM embeddings")
    )
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    error_by_label = sum(
        (Counter({label: error}) for _, label, _, error in rows), Counter()
    )
    expected = [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for vec_id, label, code, error in rows
    ]
    assert_same_rows(queries.compressed_vectors(spark, sample_dir), expected)
