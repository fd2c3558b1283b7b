"""DuckDB reference queries for the feature tables, feature reports and blended scores."""

from stargauge.plans.common_sql import (
    BUSINESS_PROFILES,
    VALID_RATINGS,
    USER_PROFILES,
    clamp_sql,
    latest_per_key_sql,
    valid_rows_sql,
)

_FEATURES = {
    "user_avg_stars": "u.average_stars",
    "user_review_count": "u.review_count",
    "user_fans": "u.fans",
    "business_stars": "b.stars",
    "business_review_count": "b.review_count",
}


def _join_features_sql(table: str, *label_cols: str) -> str:
    feature_exprs = [
        f"coalesce({source_col}, 0) AS {name}" for name, source_col in _FEATURES.items()
    ]
    return f"""
        SELECT r.line_no, user_id, business_id, {", ".join([*feature_exprs, *label_cols])}
        FROM {table} r
        LEFT JOIN {USER_PROFILES} u USING (user_id) LEFT JOIN {BUSINESS_PROFILES} b USING (business_id)"""


TRAINING_FEATURES = _join_features_sql(VALID_RATINGS, "rating")
SCORING_FEATURES = _join_features_sql("requests")

FEATURE_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS n, count(*) FILTER ({name} = 0) AS n_zero, min({name}) AS min_value,
           max({name}) AS max_value, avg({name}) AS mean_value, stddev_pop({name}) AS stddev_value,
           if(min_value = max_value OR min(rating) = max(rating), 0, corr({name}, rating)) AS label_corr
    FROM ({TRAINING_FEATURES})""" for name in _FEATURES)

FEATURE_DRIFT = " UNION ALL ".join(f"""(
    WITH trained AS (SELECT {name} AS v FROM ({TRAINING_FEATURES})),
    scored AS (SELECT {name} AS v FROM ({SCORING_FEATURES})),
    cuts AS (
        SELECT DISTINCT v AS cut
        FROM (SELECT v, row_number() OVER (ORDER BY v) AS place, count(*) OVER () AS n FROM trained)
        JOIN range(1, 10) deciles(k) ON place = ceil(k * n / 10)),
    binned AS (
        SELECT (SELECT count(*) FROM cuts WHERE cut < v) AS bin, 1 AS trains, 0 AS scores FROM trained
        UNION ALL SELECT (SELECT count(*) FROM cuts WHERE cut < v), 0, 1 FROM scored
        UNION ALL SELECT unnest(range(count(*) + 1)), 1, 1 FROM cuts),
    shares AS (
        SELECT sum(trains) / sum(sum(trains)) OVER () AS p, sum(scores) / sum(sum(scores)) OVER () AS q
        FROM binned GROUP BY bin)
    SELECT '{name}' AS feature, count(*)::INT AS n_bins, sum((q - p) * ln(q / p)) AS psi
    FROM shares HAVING EXISTS (FROM trained))""" for name in _FEATURES)

BLENDED_SCORES = f"""
    WITH sent AS {valid_rows_sql("outside_scores", "score")}
    SELECT m.line_no, user_id, business_id, coalesce(c.score, 3) AS cf_score, m.score AS model_score,
           printf('%.2f', {clamp_sql("0.01e0 * cf_score + 0.99e0 * model_score")})::DOUBLE AS prediction
    FROM sent m
    LEFT JOIN {latest_per_key_sql("user_id, business_id", "(FROM sent WHERE scorer = 'knn')")} c USING (user_id, business_id)
    WHERE m.scorer = 'trees'"""

POINT_IN_TIME_FEATURES = f"""
    WITH timed AS (FROM {VALID_RATINGS} WHERE rated_at IS NOT NULL),
    of_business AS (
        SELECT r.line_no, count(*) AS n, avg(p.rating) AS mean
        FROM timed r JOIN timed p ON p.business_id = r.business_id AND p.rated_at < r.rated_at GROUP BY ALL),
    of_user AS (
        SELECT line_no, count(*) AS n, avg(stars) AS mean FROM (
            SELECT r.line_no, p.business_id, arg_max(p.rating, p.line_no) AS stars
            FROM timed r JOIN timed p ON p.user_id = r.user_id AND p.rated_at < r.rated_at GROUP BY ALL)
        GROUP BY ALL)
    SELECT line_no, user_id, business_id, coalesce(u.n, 0) AS user_n, coalesce(u.mean, 0) AS user_mean,
           coalesce(b.n, 0) AS business_n, coalesce(b.mean, 0) AS business_mean, rating
    FROM timed LEFT JOIN of_user u USING (line_no) LEFT JOIN of_business b USING (line_no)"""
