"""Test that license detection ignores formatting but rejects changed wording. All copyright holders are fictional."""

import textwrap
from importlib.resources import files

import pyarrow.parquet as pq
import pytest

from stargauge.llm.license_texts import FULL_TEXTS, iter_license_texts
from stargauge.llm.licenses import (
    canonicalize_lines,
    default_catalogue,
    find_licenses,
    read_catalogue,
    scan_licenses,
)
from stargauge.llm.queries import document_licenses
from stargauge.llm.tables import CORPUS_SCHEMAS
from tests.building import make_arrow_table, make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_document_rows,
)


def canonicalize(text):
    return b"".join(canonicalize_lines(text.encode()))


@pytest.mark.parametrize("text", FULL_TEXTS.values(), ids=FULL_TEXTS)
def test_canonicalization_ignores_formatting_copyright_lines_and_spelling_variants(
    text,
):
    respelled = (
        text.lower()
        .replace("license", "licence")
        .replace(" and ", " & ")
        .replace('"', "“")
    )
    for width in range(40, 100):
        wrapped = "\n\n".join(
            textwrap.fill(paragraph, width, break_long_words=False)
            for paragraph in respelled.split("\n\n")
        )
        notice = f"Copyright (C) 1999 Nobody Inc.\n© Somebody\nAll Rights Reserved.\n\n{wrapped.upper()}"
        assert canonicalize(
            textwrap.indent(notice, " * ").replace("\n", "\r\n")
        ) == canonicalize(text), width


def test_no_two_licenses_share_a_canonical_text():
    entries = {(canonicalize(text), name) for name, _, text in iter_license_texts()}
    assert len(dict(entries)) == len(entries)


def test_matches_full_texts_paragraphs_and_lines(spark):
    texts = [
        f"The MIT License (MIT)\n\nCopyright (c) 2020 Nobody\n{FULL_TEXTS['MIT']}",
        FULL_TEXTS["MIT"].replace("free of charge", "for a fee"),
        f"Some prose.\n{FULL_TEXTS['MPL-2.0']}\nMore prose.\nlicenced under CC-BY-NC 4.0",
        "Nothing here is released under the MIT License.",
        f"{LONG_TEXT}\nAll rights reserved.",
    ]
    docs_df = documents(spark, make_document_rows(texts), "license", "digest")
    catalogue_df = default_catalogue(spark)
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert_same_rows(
        find_licenses(docs_df, catalogue_df),
        [
            (0, "text", 1, texts[0].count("\n") + 1, "MIT", "permissive"),
            (2, "paragraph", 3, 4, "MPL-2.0", "copyleft"),
            (2, "line", 7, 7, "CC-BY-NC-4.0", "restricted"),
            (4, "line", 2, 2, all_rights_reserved, "restricted"),
        ],
    )
    scanned_rows = sorted(scan_licenses(docs_df, catalogue_df).collect())
    assert [row.text_license for row in scanned_rows] == ["MIT", None, None, None, None]
    assert [row.licenses for row in scanned_rows] == [
        ["MIT"],
        [],
        ["CC-BY-NC-4.0", "MPL-2.0"],
        [],
        [all_rights_reserved],
    ]


def test_ignores_only_the_copyright_statement_within_a_line(spark):
    mit_text = FULL_TEXTS["MIT"]
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    mit_single_line = " ".join(mit_text.split())
    expected = {
        f"Copyright (c) 2020 Nobody. {mit_single_line}": ["MIT"],
        f"MIT License Copyright (c) 2020 Nobody {mit_single_line}": ["MIT"],
        f"Copyright 2020. Dr. J. Doe <j@doe.is>, Acme Co. Ltd. and others. All rights reserved.\n{mit_text}": [
            "MIT"
        ],
        f"Copyright 2020 Nobody. Commercial use is forbidden.\n{mit_text}": [],
        f"Copyright 2020 Nobody, not for resale\n{mit_text}": [],
        "Copyright 2020 Nobody. Licensed under CC-BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Copyright 2020 Nobody\nAll rights reserved.": [all_rights_reserved],
        "Some prose.\n© Nobody. All rights reserved.\nMore prose.": [
            all_rights_reserved
        ],
        "Copyright 2020 Nobody": [],
    }
    docs_df = documents(spark, make_document_rows(expected))
    catalogue_df = default_catalogue(spark)
    assert_same_rows(
        scan_licenses(docs_df, catalogue_df).select("doc_id", "licenses"),
        enumerate(expected.values()),
    )
    expected_matches = [
        (doc_id, name)
        for doc_id, names in enumerate(expected.values())
        for name in names
    ]
    assert_same_rows(
        find_licenses(docs_df, catalogue_df).select("doc_id", "license"),
        expected_matches,
    )


def test_document_licenses_detects_full_text_of_long_licenses(spark, tmp_path):
    expected = {}
    for name in ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"]:
        full_text = (
            files("stargauge.llm") / "license_files" / f"{name}.txt"
        ).read_text(encoding="utf-8")
        variants = [
            full_text,
            textwrap.indent(full_text.upper(), "# "),
            full_text.partition("END OF TERMS AND CONDITIONS")[0],
        ]
        # The appended clause is fictional.
        expected |= dict.fromkeys(variants, name) | {
            f"{full_text}\nBut not on Sundays.": None
        }
    pq.write_table(
        make_arrow_table(CORPUS_SCHEMAS["documents"], make_document_rows(expected)),
        tmp_path / "documents.parquet",
    )
    scanned_df = document_licenses(spark, str(tmp_path))
    assert_same_rows(
        scanned_df.select("doc_id", "text_license"), enumerate(expected.values())
    )


def test_license_directory_extends_catalogue(spark, tmp_path):
    # Both licenses are fictional.
    long_license = "\n\n".join(textwrap.wrap(LONG_TEXT[:30_000], 500))
    (tmp_path / "Long-2.0+.txt").write_text(long_license, encoding="utf-8")
    (tmp_path / "Short 1.0").write_text("Do as you like.")
    catalogue_df = default_catalogue(spark).union(
        read_catalogue(spark, str(tmp_path), {"Long-2.0+": "copyleft"})
    )
    texts = [
        f"© Nobody\n{textwrap.fill(long_license)}",
        f"{long_license} But not on Sundays.",
        "DO AS YOU LIKE",
    ]
    scanned_df = scan_licenses(
        documents(spark, make_document_rows([*texts, FULL_TEXTS["MIT"]])), catalogue_df
    )
    assert_same_rows(
        scanned_df.select("doc_id", "text_license", "terms"),
        [
            (0, "Long-2.0+", ["copyleft"]),
            (1, None, []),
            (2, "Short 1.0", ["unknown"]),
            (3, "MIT", ["permissive"]),
        ],
    )


def test_handles_edge_case_documents_and_catalogue_entries(spark):
    entries = [
        ("blank", "none", None),
        ("one", "free", "Do as you like"),
        ("other", "free", "DO AS YOU LIKE!"),
    ] * 2
    catalogue_df = make_df(spark, "license string, terms string, text string", entries)
    scanned_df = scan_licenses(
        documents(spark, EDGE_CASE_DOCUMENTS + make_document_rows(["do as\nyou like"])),
        catalogue_df,
    )
    expected = [(row[0], []) for row in set(EDGE_CASE_DOCUMENTS)] + [
        (0, ["one", "other"])
    ]
    assert_same_rows(scanned_df.select("doc_id", "licenses"), expected)
    assert scan_licenses(documents(spark, []), catalogue_df).collect() == []
