"""Small edge-case tables with as many invalid values, duplicates, ties and hot keys as the input contract allows.

All data is synthetic, including the deliberately malformed lines.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from stargauge.sources.tables import SCHEMAS, table_path
from tests.building import make_arrow_table

# The last two IDs sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
EDGE_CASE_IDS = [
    "",
    " ",
    "u1 ",
    "U1",
    "1:u1",
    'say "hi"',
    "back\\slash",
    "#1",
    "é",
    "x" * 300,
    "Ａ",
    "\U0001f600",
]
USERS = [f"u{i}" for i in range(45)] + EDGE_CASE_IDS
BUSINESSES = [f"b{i}" for i in range(28)] + EDGE_CASE_IDS
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
CITIES = ["Ümeå", "üMEÅ", " Ümeå ", "Umea", "Oslo", "oslo", "", "  ", None]

EDGE_CASE_CSV_LINES = [
    "user_id,business_id,stars",
    "user_id9,b1,3",
    "USER_ID,BUSINESS_ID,STARS",
    "",
    "   ",
    "\t",
    "u1",
    "u1,b1",
    "u1;b1;3",
    ",,",
    ",,3",
    '"u1","b1","3"',
    "u2, b1, 3",
    "u1,b1,4,more,fields",
    *(
        f"u3,b2,{text}"
        for text in [
            "",
            "five",
            "nan",
            "inf",
            "4.0f",
            "4d",
            "0x4",
            "1e999",
            "1_0",
            "٣",
            ".",
            "4\t",
        ]
    ),
    *(
        f"u4,b{i},{text}"
        for i, text in enumerate(
            ["+4.0", "4e0", " 4 ", "4.", ".5", "-1", "10", "40E-1", "03"]
        )
    ),
]
EDGE_CASE_JSON_LINES = [
    "",
    "  ",
    "[]",
    "null",
    "4",
    "{}",
    '[{"KEY": "listed", "FIRST": 4, "review_count": 1, "fans": 1}]',
    '{"KEY": "cut", "FIRST": 4, "review_count": 1, "fans": 1',
    '{"KEY": "trailing", "FIRST": 4, "review_count": 1, "fans": 1} and more',
    '{"KEY": "closed twice", "FIRST": 4, "review_count": 1, "fans": 1}]',
    '{"KEY": "two", "FIRST": 4, "review_count": 1, "fans": 1}, {}',
    "{'KEY': 'single quotes', 'FIRST': 4, 'review_count': 1, 'fans': 1}",
    '{"KEY": 7, "FIRST": 4, "review_count": 1, "fans": 1}',
    '{"KEY": null, "FIRST": "x", "review_count": 1, "fans": 1}',
    '{"inner": {"KEY": "nested"}, "FIRST": 4, "review_count": 1, "fans": 1}',
    '{"KEY": "nested", "inner": {"FIRST": 4}, "review_count": 1, "fans": 1}',
    '{"KEY": "case", "FIRST": 4, "Review_Count": 1, "fans": 1}',
    ' {"fans": "2", "review_count": " 1e1 ", "FIRST": 45e-1, "KEY": "\\u00e9", "inner": {"a": 1, "a": 2}} ',
    *(
        f'{{"KEY": "", "FIRST": {text}, "review_count": 1, "fans": 1}}'
        for text in [
            "3",
            "null",
            "true",
            "[4]",
            '"NaN"',
            "NaN",
            "1e999",
            '"4.0f"',
            '""',
        ]
    ),
]


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every table as Parquet, leaving unspecified tables empty, and return the directory path."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, in random order."""
    rng = random.Random(seed)

    def maybe_replace(value, replacements, probability=0.04):
        return rng.choice(replacements) if rng.random() < probability else value

    def sample_skewed_id(ids):
        return ids[int(len(ids) * rng.random() ** 2)]

    def sample_pair():
        hot_pair = rng.choice(
            [
                ("u0", sample_skewed_id(BUSINESSES)),
                (sample_skewed_id(USERS), "b0"),
                ("u1", "b1"),
            ]
        )
        return (
            hot_pair
            if rng.random() < 0.3
            else (sample_skewed_id(USERS), sample_skewed_id(BUSINESSES))
        )

    def sample_dirty_pair(unknown_ids=()):
        return tuple(
            maybe_replace(entity_id, [None, *unknown_ids], 0.08)
            for entity_id in sample_pair()
        )

    def sample_rating():
        return maybe_replace(
            float(rng.randint(1, 5)),
            [0.0, -2.0, 2.5, 3.5, 3.7, 10.0, *INVALID_NUMBERS],
            0.15,
        )

    def sample_timestamp(start_date, n_days):
        base_timestamp = datetime.fromisoformat(start_date) + timedelta(
            hours=12 * rng.randrange(2 * n_days)
        )
        return maybe_replace(
            base_timestamp + timedelta(microseconds=rng.choice([-1, 0, 0, 1])), [None]
        )

    def number_and_shuffle(rows):
        numbered_rows = [
            (3 * i - 40 + rng.randrange(3), *row) for i, row in enumerate(rows)
        ]
        return rng.sample(numbered_rows, len(numbered_rows))

    def sample_number(*valid_values):
        return maybe_replace(float(rng.choice(valid_values)), INVALID_NUMBERS)

    def generate_csv_lines(n_lines, value_fn):
        lines = [
            ",".join([*sample_pair(), str(value_fn())]) for _ in range(n_lines)
        ] + 2 * EDGE_CASE_CSV_LINES
        return number_and_shuffle((line,) for line in rng.sample(lines, len(lines)))

    def generate_json_lines(id_field, ids, rating_field):
        def make_profile(entity_id):
            return {
                id_field: entity_id,
                rating_field: rng.choice([3, 4.5]),
                "review_count": rng.choice([1, 40]),
                "fans": 1,
            }

        valid_lines = [
            json.dumps(make_profile(entity_id))
            for entity_id in rng.choices([*ids, "fresh"], k=len(ids))
        ]
        edge_case_lines = [
            line.replace("KEY", id_field).replace("FIRST", rating_field)
            for line in EDGE_CASE_JSON_LINES
        ]
        return number_and_shuffle((line,) for line in valid_lines + edge_case_lines)

    # A chain of perfectly correlated businesses, one negatively correlated with them, and one with zero variance.
    correlated_ratings = [
        (f"u{5 * link + offset}", business_id, rating, None)
        for link in range(4)
        for offset in range(5)
        for business_id, rating in [
            (f"chain{link}", offset + 1.0),
            (f"chain{link + 1}", offset + 1.0),
            ("opposite", 5.0 - offset),
            ("flat", 3.7),
        ]
    ] + [("contrarian", "opposite", 10.0, None), ("generous", "chain0", 10.0, None)]
    fixed_requests = [
        ("contrarian", "chain1", 4.0, None),
        ("generous", "chain1", 4.0, None),
        ("u2", "flat", 3.0, None),
    ]
    fixed_requests += [
        ("u1", "b1", 2.0, datetime(*ymd))
        for ymd in [(1, 1, 9), (1582, 10, 10), (9999, 12, 30)]
    ]

    new_ratings = number_and_shuffle(
        (
            *sample_dirty_pair(["newcomer"]),
            sample_rating(),
            sample_timestamp("2025-01-01", 3),
        )
        for _ in range(60)
    )
    return {
        "ratings": number_and_shuffle(
            [
                (
                    *sample_dirty_pair(),
                    sample_rating(),
                    sample_timestamp("2022-12-01", 500),
                )
                for _ in range(900)
            ]
            + correlated_ratings
        ),
        "new_ratings": new_ratings + rng.choices(new_ratings, k=25),
        "requests": number_and_shuffle(
            [
                (
                    *sample_dirty_pair(["newcomer", "stranger"]),
                    sample_rating(),
                    sample_timestamp("2025-03-08", 3),
                )
                for _ in range(300)
            ]
            + fixed_requests
        ),
        "user_profiles": number_and_shuffle(
            (
                maybe_replace(user_id, [None]),
                sample_number(0, 3, 3.25, 4.5),
                sample_number(1, 2, 9, 40),
                sample_number(1),
            )
            for user_id in rng.choices([*USERS, "idle"], k=90)
        ),
        "business_profiles": number_and_shuffle(
            (
                maybe_replace(business_id, [None]),
                sample_number(2, 3, 4.5),
                sample_number(1, 7, 40),
                rng.choice(CITIES),
            )
            for business_id in rng.choices([*BUSINESSES, "idle"], k=90)
        ),
        "outside_scores": number_and_shuffle(
            [
                (
                    scorer,
                    *sample_dirty_pair(),
                    maybe_replace(score_fn(), [2.675, 2.125, 7.0, *INVALID_NUMBERS]),
                    sample_timestamp("2025-03-08", 4),
                )
                for scorer, score_fn in [
                    ("knn", sample_rating),
                    ("KNN", sample_rating),
                    ("trees", lambda: rng.uniform(0, 6)),
                ]
                for _ in range(200)
            ]
            + [
                ("", "nobody", "nowhere", 3.0, None),
                ("once", "generous", "chain1", 4.0, None),
            ]
        ),
        "train_lines": generate_csv_lines(500, lambda: rng.randint(1, 5)),
        "test_lines": generate_csv_lines(120, lambda: rng.randint(1, 5)),
        "score_lines": generate_csv_lines(120, lambda: rng.uniform(0, 6)),
        "user_lines": generate_json_lines("user_id", USERS, "average_stars"),
        "business_lines": generate_json_lines("business_id", BUSINESSES, "stars"),
    }
