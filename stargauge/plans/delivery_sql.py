"""DuckDB reference queries for the file ingestion, scoring and export jobs."""

from stargauge.plans.common_sql import item_cf_sql, latest_per_key_sql, valid_rows_sql

# DuckDB's parser accepts unquoted NaN and Infinity, although they are not valid JSON.
_HAS_BARE_NAN_OR_INFINITY = r"""regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf')"""


def _parse_number_sql(expr: str) -> str:
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{number_pattern}') AND isfinite({value}), {value}, NULL)"


def _parse_csv_sql(table: str, min_fields: int) -> str:
    return f"""(
        SELECT *, fields[1] AS user_id, fields[2] AS business_id, {_parse_number_sql("fields[3]")} AS rating,
               CASE WHEN starts_with(line, 'user_id') THEN 'header'
                    WHEN trim(line, ' ') = '' THEN 'blank'
                    WHEN len(fields) < {min_fields} THEN 'malformed'
                    WHEN {min_fields} = 3 AND rating IS NULL THEN 'bad_number'
                    ELSE 'accepted' END AS verdict
        FROM (SELECT *, string_split(line, ',') AS fields FROM {table}))"""


def _parse_json_sql(table: str, key: str, *numeric_fields: str) -> str:
    numeric_exprs = ", ".join(
        _parse_number_sql(f"(doc ->> '{name}')") + f" AS {name}"
        for name in numeric_fields
    )
    return f"""(
        SELECT *, if(json_type(doc, '{key}') = 'VARCHAR', doc ->> '{key}', NULL) AS {key}, {numeric_exprs},
               CASE WHEN trim(line, ' ') = '' THEN 'blank'
                    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR {_HAS_BARE_NAN_OR_INFINITY} THEN 'malformed'
                    WHEN {key} IS NULL THEN 'bad_id'
                    WHEN {" OR ".join(f"{name} IS NULL" for name in numeric_fields)} THEN 'bad_number'
                    ELSE 'accepted' END AS verdict
        FROM (SELECT *, try_cast(line AS JSON) AS doc FROM {table}))"""


_PARSED_FILES = {
    "train": _parse_csv_sql("train_lines", 3),
    "test": _parse_csv_sql("test_lines", 2),
    "score": _parse_csv_sql("score_lines", 3),
    "user": _parse_json_sql(
        "user_lines", "user_id", "average_stars", "review_count", "fans"
    ),
    "business": _parse_json_sql(
        "business_lines", "business_id", "stars", "review_count"
    ),
}
_LINE_STATUSES = " UNION ALL ".join(
    f"SELECT '{dataset}' AS file_name, line_no, verdict, line FROM {query}"
    for dataset, query in _PARSED_FILES.items()
)


def _accepted_rows_sql(dataset: str, columns: str) -> str:
    return (
        f"(SELECT {columns} FROM {_PARSED_FILES[dataset]} WHERE verdict = 'accepted')"
    )


TRAINING_RATINGS = _accepted_rows_sql("train", "line_no, user_id, business_id, rating")
TEST_PAIRS = _accepted_rows_sql("test", "line_no, user_id, business_id, rating")
DELIVERED_PREDICTIONS = _accepted_rows_sql(
    "score", "line_no, user_id, business_id, rating AS prediction"
)
DELIVERED_USERS = latest_per_key_sql(
    "user_id",
    _accepted_rows_sql("user", "user_id, line_no, average_stars, review_count, fans"),
)
DELIVERED_BUSINESSES = latest_per_key_sql(
    "business_id",
    _accepted_rows_sql("business", "business_id, line_no, stars, review_count"),
)

REJECTED_LINES = f"""
    SELECT file_name, line_no, verdict AS reason, line FROM ({_LINE_STATUSES})
    WHERE verdict NOT IN ('accepted', 'header')"""

LOAD_COUNTS = f"""
    WITH stored(file_name, n_stored) AS (
        SELECT 'train', count(*) FROM {TRAINING_RATINGS}
        UNION ALL SELECT 'test', count(*) FROM {TEST_PAIRS}
        UNION ALL SELECT 'user', count(*) FROM {DELIVERED_USERS}
        UNION ALL SELECT 'business', count(*) FROM {DELIVERED_BUSINESSES})
    SELECT file_name, count(verdict) AS n_lines,
           count(*) FILTER (verdict = 'header') AS n_headers,
           count(*) FILTER (verdict = 'accepted') AS n_accepted,
           count(*) FILTER (verdict NOT IN ('accepted', 'header')) AS n_rejected, n_stored
    FROM stored LEFT JOIN ({_LINE_STATUSES}) USING (file_name) GROUP BY ALL"""

CF_PREDICTIONS = item_cf_sql(
    TRAINING_RATINGS,
    TEST_PAIRS,
    "SELECT line_no, user_id, business_id, prediction FROM scores",
)

PREDICTION_ERROR = f"""
    SELECT count(*) AS n, coalesce(sqrt(avg((prediction - rating) ** 2)), 0) AS rmse
    FROM {DELIVERED_PREDICTIONS} JOIN {TEST_PAIRS} USING (user_id, business_id) WHERE rating IS NOT NULL"""

EXPORTED_ROWS = f"""
    WITH marked AS (
        SELECT *, regexp_matches(user_id || business_id, '[,\\r\\n]') OR starts_with(user_id, 'user_id') AS rejected
        FROM {latest_per_key_sql("user_id, business_id", valid_rows_sql("ratings"))}),
    users AS (
        FROM user_profiles
        WHERE user_id IS NOT NULL AND isfinite(average_stars) AND isfinite(review_count) AND isfinite(fans)),
    businesses AS (FROM business_profiles WHERE business_id IS NOT NULL AND isfinite(stars) AND isfinite(review_count))
    SELECT CASE WHEN rejected THEN 'rejected'
                WHEN row_number() OVER latest_first = 1 AND lead(line_no) OVER latest_first IS NOT NULL THEN 'test'
                ELSE 'train' END AS file_name,
           line_no, user_id, business_id, rating AS stars, NULL::DOUBLE AS review_count, NULL::DOUBLE AS fans
    FROM marked WINDOW latest_first AS (PARTITION BY user_id, rejected ORDER BY rated_at DESC NULLS LAST, line_no DESC)
    UNION ALL SELECT 'user', line_no, user_id, NULL, average_stars, review_count, fans
        FROM {latest_per_key_sql("user_id", "users")}
    UNION ALL SELECT 'business', line_no, NULL, business_id, stars, review_count, NULL
        FROM {latest_per_key_sql("business_id", "businesses")}"""
