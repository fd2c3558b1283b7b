"""Test boilerplate removal based on per-site line frequency."""

import random
from collections import Counter

from pyspark.sql import functions as F

from stargauge.llm.line_dedup import BoilerplateSettings, strip_boilerplate
from stargauge.llm.web import extract_visible_text
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    make_document_rows,
)


def brute_force_line_dedup(rows, max_page_ratio):
    distinct_pages = {(row[3], row[1] or "") for row in rows}
    pages_per_site = Counter(site for site, _ in distinct_pages)
    line_counts = Counter(
        (site, line)
        for site, text in distinct_pages
        for line in set(map(str.strip, text.split("\n")))
    )
    boilerplate = {
        key
        for key, n in line_counts.items()
        if all(key) and n >= 3 and n / pages_per_site[key[0]] > max_page_ratio
    }
    for doc_id, text, _, site, _ in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line for line in lines if (site, line.strip()) not in boilerplate
        ]
        yield doc_id, None if text is None else "\n".join(content_lines), len(
            lines
        ), len(lines) - len(content_lines)


def test_removes_only_lines_above_per_site_threshold(spark):
    pages = [("small", "menu\n\nnews"), ("small", "\nnews\nmenu"), ("small", " menu\r")]
    pages += [("small", None), (None, "menu")]
    pages += [
        ("large", f"{prefix} {i}")
        for prefix in ("menu\nmenu\nnote", "story")
        for i in range(3)
    ]
    stripped_df = strip_boilerplate(
        make_df(spark, "host string, text string", pages),
        settings=BoilerplateSettings(0.5),
    )
    assert_same_rows(
        stripped_df.select("host", "text"),
        [*[("small", "\nnews")] * 2, ("small", ""), *pages[3:]],
    )


def test_removes_rotating_ads_from_large_site(spark):
    pages = [("large", f"ad {i % 60}\nstory {i}") for i in range(300)]
    stripped_df = strip_boilerplate(make_df(spark, "host string, text string", pages))
    assert_same_rows(stripped_df.select("text"), [(f"story {i}",) for i in range(300)])


def test_duplicate_pages_keep_content_and_do_not_mask_boilerplate(spark):
    pages = [("site", "menu\nmuch copied")] * 500 + [
        ("site", f"menu\nad\nstory {i}") for i in range(3)
    ]
    stripped_df = strip_boilerplate(make_df(spark, "host string, text string", pages))
    assert_same_rows(
        stripped_df.select("text"),
        [("much copied",)] * 500 + [(f"story {i}",) for i in range(3)],
    )


def test_matches_brute_force_on_random_and_edge_case_pages(spark, scattered):
    rng, rows = random.Random(1), []
    for site, n_pages in {"site": 400, "other": 30, "tiny": 2, None: 20}.items():
        lines = [
            [f"line {int(rng.paretovariate(0.4))}", " "][rng.random() < 0.1]
            for _ in range(8 * n_pages)
        ]
        rows += make_document_rows(
            ("\n".join(lines[i::n_pages]) for i in range(n_pages)),
            source=site,
            first_id=len(rows),
        )
    rows += (
        make_document_rows(
            ["\n".join(map(str, range(100_000)))] * 3, source="long", first_id=len(rows)
        )
        + EDGE_CASE_DOCUMENTS
    )
    rows += make_document_rows(
        ("\n".join(map(str, range(i, 100_000))) for i in range(3)),
        source="alike",
        first_id=len(rows),
    )

    scattered()
    stripped_rows = strip_boilerplate(
        documents(spark, rows, "site", "lines", "N_lines"), "source"
    ).collect()
    actual = [
        (row.doc_id, row.text, row.n_lines, row.n_dropped_lines)
        for row in stripped_rows
    ]
    assert_same_rows(actual, brute_force_line_dedup(rows, 0.01))
    assert_extra_columns_preserved(stripped_rows, "site", "lines")


def test_empty_input_returns_no_rows(spark):
    assert strip_boilerplate(documents(spark, []), "source").collect() == []


def test_extract_visible_text_emits_one_line_per_block(spark):
    # Synthetic, deliberately malformed HTML.
    expected = {
        '<title>t</title><script>x="</p>"</SCRIPT><p>a <b>b</b><br/>c<!-- <p>d --></p>': "a b\nc",
        "<li>1 < 2 &amp;lt; &copy;<li><a href=x>e</a><style>open": "1 < 2 &lt; ©\ne",
        "<" * 200_000: "<" * 200_000,
        "": "",
        None: None,
    }
    pages_df = make_df(spark, "html string", zip(expected))
    assert_same_rows(
        pages_df.withColumn("text", extract_visible_text(F.col("html"))),
        expected.items(),
    )
