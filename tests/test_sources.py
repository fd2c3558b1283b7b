"""Tests for reading raw input files and writing prediction files."""

import json
import math
import threading
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stargauge.files import Location
from stargauge.sources.layouts import BUSINESSES_JSON, PAIRS_CSV, RATINGS_CSV
from stargauge.sources.lines import UnfinishedOutputError, read_lines
from stargauge.sources.predictions import read_predictions, write_predictions
from stargauge.sources.store import Table
from tests.awkward import EDGE_CASE_IDS
from tests.building import SimulatedCrash, make_df, collect_in_line_order
from tests.comparing import assert_same_rows

PREDICTIONS_SCHEMA = (
    "line_no bigint, user_id string, business_id string, prediction double"
)


def parsed(spark, layout, lines):
    return layout.parse(make_df(spark, "line_no bigint, line string", enumerate(lines)))


def read_output_lines(output_dir):
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text().split("\n")[:-1]
    ]


def test_csv_lines_are_classified_by_first_failed_check(spark):
    # Synthetic lines, each with its expected verdict when parsed as a rating and as a pair to score.
    cases = {
        "u,b,4": ("accepted", "accepted"),
        ",, +4.e0 ,extra": ("accepted", "accepted"),
        "user_id9,b,3": ("header", "header"),
        "USER_ID,BUSINESS_ID,STARS": ("bad_number", "accepted"),
        '"u","b","4"': ("bad_number", "accepted"),
        "u,b,4.0f": ("bad_number", "accepted"),
        "u,b,1e999": ("bad_number", "accepted"),
        "u,b": ("malformed", "accepted"),
        "u;b;4": ("malformed", "malformed"),
        "  ": ("blank", "blank"),
    }
    verdicts = [
        collect_in_line_order(parsed(spark, layout, cases), "verdict")
        for layout in (RATINGS_CSV, PAIRS_CSV)
    ]
    assert list(zip(*verdicts, strict=True)) == list(cases.values())


def reference_parse_line(line):
    def parse_number(value):
        is_decimal_text = isinstance(value, str) and set(value) <= set(
            "0123456789+-.eE "
        )
        try:
            return (
                float(value)
                if is_decimal_text or type(value) in (int, float)
                else math.nan
            )
        except ValueError:
            return math.nan

    def reject_constant(token):
        raise ValueError(f"{token} is not JSON.")

    if not line.strip(" "):
        return "blank"
    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(record, dict):
        return "malformed"
    if not isinstance(record.get("business_id"), str):
        return "bad_id"
    numbers = [parse_number(record.get(name)) for name in ("stars", "review_count")]
    return (
        (record["business_id"], *numbers)
        if all(map(math.isfinite, numbers))
        else "bad_number"
    )


@st.composite
def json_lines(draw):
    """Generate synthetic business profile JSON lines, some of them deliberately corrupted."""
    numbers = st.floats() | st.integers(-(10**30), 10**30)
    field_values = numbers | numbers.map(str) | st.text("01.e+ -", max_size=4)
    keys = st.sampled_from(["stars", "Stars", "business_id", "other"])
    json_values = st.recursive(
        st.none() | st.booleans() | field_values,
        lambda inner: st.lists(inner) | st.dictionaries(keys, inner),
        max_leaves=3,
    )
    record = {
        "business_id": draw(st.text()),
        "stars": draw(field_values),
        "review_count": draw(field_values),
    }
    line = json.dumps(
        record | draw(st.dictionaries(keys, json_values, max_size=1)),
        ensure_ascii=draw(st.booleans()),
    )
    offset = draw(st.integers(0, len(line)))
    return draw(
        st.sampled_from(
            [line] * 5
            + [
                line[:offset],
                line[offset:],
                line + line[offset:],
                f"{line}]",
                f"[{line}]",
            ]
        )
    )


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(json_lines(), min_size=30, max_size=30))
def test_json_parsing_matches_python_reference(spark, lines):
    for row in parsed(spark, BUSINESSES_JSON, lines).collect():
        actual = (
            (row.business_id, row.stars, row.review_count)
            if row.verdict == "accepted"
            else row.verdict
        )
        assert actual == reference_parse_line(row.line), row.line


def test_json_line_with_unquoted_infinity_or_nan_is_malformed(spark):
    # Valid synthetic profiles with one extra key, whose value is deliberately invalid JSON in all but the last.
    tokens = ["+INF", "-INF", "Infinity", "-Infinity", "NaN", '"NaN"']
    lines = [
        f'{{"business_id":"b","stars":4,"review_count":1,"x":{token}}}'
        for token in tokens
    ]
    assert collect_in_line_order(parsed(spark, BUSINESSES_JSON, lines), "verdict") == [
        "malformed"
    ] * 5 + ["accepted"]


def test_lines_are_numbered_in_order_across_splits_and_files(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 901)
    ]
    for name, file_lines, newline in [
        ("a", lines[:5], "\n"),
        ("b", lines[5:870], "\r\n"),
        ("c", lines[870:], "\n"),
    ]:
        (tmp_path / name).write_bytes(
            "".join(line + newline for line in file_lines).encode()
        )
    assert_same_rows(read_lines(spark, str(tmp_path)), enumerate(lines, start=1))


def test_predictions_are_written_verbatim_and_in_line_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = [*EDGE_CASE_IDS, '"quoted"', "tab\tbed", "nul\0", "'"]
    rows = [
        (i, user, business, i / 4)
        for i, (user, business) in enumerate(zip(ids, reversed(ids), strict=True))
    ]
    path = str(tmp_path / "out")
    header = "user_id,business_id,prediction"

    write_predictions(make_df(spark, PREDICTIONS_SCHEMA, reversed(rows)), path)
    assert read_output_lines(path)[0] == header
    assert [line for line in read_output_lines(path) if line != header] == [
        f"{u},{b},{p}" for _, u, b, p in rows
    ]
    assert_same_rows(read_predictions(spark, path), [row[1:] for row in rows])

    write_predictions(make_df(spark, PREDICTIONS_SCHEMA, []), path)
    assert read_output_lines(path) == [header]
    assert read_predictions(spark, path).isEmpty()

    write_predictions(make_df(spark, PREDICTIONS_SCHEMA, rows[:5]), path)
    assert_same_rows(read_predictions(spark, path), [row[1:] for row in rows[:5]])


def test_failed_write_preserves_existing_predictions(spark, tmp_path):
    existing = make_df(spark, PREDICTIONS_SCHEMA, [(1, "u", "b", 4.0)])
    write_predictions(existing, str(tmp_path))
    files = set(tmp_path.iterdir())
    with pytest.raises(PySparkException, match="the disk is full"):
        failing = existing.withColumn(
            "prediction", F.raise_error("the disk is full").cast("double")
        )
        write_predictions(failing, str(tmp_path))
    assert set(tmp_path.iterdir()) == files
    assert_same_rows(read_predictions(spark, str(tmp_path)), [("u", "b", 4.0)])


def test_all_readers_reject_partially_published_output(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    old, new = (
        make_df(spark, PREDICTIONS_SCHEMA, [(i, f"u{i}", "b", stars) for i in range(9)])
        for stars in (1.0, 5.0)
    )
    write_predictions(old, str(tmp_path))
    original_publish = Location.publish_as

    def publish_first_only(part, path):
        if not path.endswith("0.csv"):
            raise SimulatedCrash(path)
        original_publish(part, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "publish_as", publish_first_only)
        write_predictions(new, str(tmp_path))
    for reader in (read_predictions, read_lines):
        with pytest.raises(UnfinishedOutputError):
            reader(spark, str(tmp_path))

    write_predictions(new, str(tmp_path))
    assert_same_rows(read_predictions(spark, str(tmp_path)), new.drop("line_no"))


def test_part_files_are_published_concurrently(spark, tmp_path, monkeypatch, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    original_publish = Location.publish_as
    barrier = threading.Barrier(8, timeout=30)

    def publish_after_barrier(part, path):
        barrier.wait()
        original_publish(part, path)

    monkeypatch.setattr(Location, "publish_as", publish_after_barrier)
    write_predictions(
        make_df(spark, PREDICTIONS_SCHEMA, [(i, f"u{i}", "b", 1.0) for i in range(80)]),
        str(tmp_path),
    )
    assert [line for line in read_output_lines(tmp_path) if "user_id" not in line] == [
        f"u{i},b,1.0" for i in range(80)
    ]


@pytest.mark.parametrize(
    ("name", "target"),
    [
        ("train.csv", "."),
        ("train.csv", "train.csv"),
        ("part-0.csv", "."),
        ("part-0000000.csv", "."),
    ],
)
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, name, target):
    (tmp_path / name).write_text("u,b,4")
    with pytest.raises(FileExistsError):
        write_predictions(
            make_df(spark, PREDICTIONS_SCHEMA, []), str(tmp_path / target)
        )
    assert (tmp_path / name).read_text() == "u,b,4"
