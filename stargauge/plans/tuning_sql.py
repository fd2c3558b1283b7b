"""DuckDB reference queries for model evaluation and hyperparameter tuning."""

from stargauge.plans.common_sql import (
    BUSINESS_PROFILES,
    CURRENT_RATINGS,
    LABELLED_REQUESTS,
    MATCHES,
    VALID_RATINGS,
    USER_PROFILES,
    clamp_sql,
    item_cf_sql,
    round_to_stars_sql,
)
from stargauge.plans.models_sql import BLENDED_SCORES
from stargauge.plans.ratings_sql import BUSINESS_MEANS, USER_MEANS

_RMSE = "coalesce(sqrt(avg((prediction - rating) ** 2)), 0) AS rmse"
_HELD_OUT_ERROR = (
    f"count(rating) AS n, count(*) FILTER (branch = 'cold') AS n_cold, {_RMSE}"
)
_SCORED = item_cf_sql(VALID_RATINGS, LABELLED_REQUESTS)
_MEAN_JOINS = f"LEFT JOIN ({USER_MEANS}) u USING (user_id) LEFT JOIN ({BUSINESS_MEANS}) b USING (business_id)"

_BASELINES = {
    "constant": "3",
    "global_mean": f"(SELECT avg(rating) FROM {VALID_RATINGS})",
    "user_mean": "u.mean_rating",
    "business_mean": "b.mean_rating",
    "profile_mean": "list_avg([average_stars, stars])",
}

BASELINE_ERRORS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS baseline, count(*) AS n, {_RMSE}, coalesce(avg(abs(prediction - rating)), 0) AS mae
    FROM (SELECT rating, coalesce({prediction_expr}, 3) AS prediction
          FROM {LABELLED_REQUESTS} {_MEAN_JOINS}
          LEFT JOIN {USER_PROFILES} USING (user_id) LEFT JOIN {BUSINESS_PROFILES} USING (business_id))"""
    for name, prediction_expr in _BASELINES.items()
)

CF_CONFUSION = f"""
    SELECT branch, prediction, rating, count(*) AS n, n / sum(n) OVER (PARTITION BY branch) AS share
    FROM {_SCORED} GROUP BY branch, prediction, rating"""

_RATINGS_WITH_FOLD = f"(SELECT *, (line_no % 5 + 5) % 5 AS fold FROM {CURRENT_RATINGS})"

CF_CROSS_VALIDATION = " UNION ALL ".join(
    item_cf_sql(
        f"(FROM {_RATINGS_WITH_FOLD} WHERE fold <> {fold})",
        f"(FROM {_RATINGS_WITH_FOLD} WHERE fold = {fold})",
        f"SELECT {fold} AS fold, {_HELD_OUT_ERROR} FROM scores",
    )
    for fold in range(5)
)

# Test years are not known in advance, so IDs are prefixed with the test year and all splits are scored in one query.
_RATINGS_WITH_YEAR = f"(SELECT *, year(rated_at)::INT AS rated_in FROM {VALID_RATINGS} WHERE rated_at IS NOT NULL)"
_PER_TEST_YEAR = f"""(
    SELECT line_no, test_year || ' ' || user_id AS user_id, test_year || ' ' || business_id AS business_id,
           rating, rated_in, test_year
    FROM {_RATINGS_WITH_YEAR} JOIN (SELECT DISTINCT rated_in AS test_year FROM {_RATINGS_WITH_YEAR}) ON rated_in <= test_year)"""

CF_BACKTEST = item_cf_sql(
    f"(FROM {_PER_TEST_YEAR} WHERE rated_in < test_year)",
    f"(FROM {_PER_TEST_YEAR} WHERE rated_in = test_year)",
    f"""SELECT test_year, (SELECT count(*) FROM {_RATINGS_WITH_YEAR} d WHERE d.rated_in < test_year) AS n_train,
               {_HELD_OUT_ERROR}
        FROM scores GROUP BY test_year""",
)

_CF_GRID = " UNION ALL ".join(
    item_cf_sql(
        VALID_RATINGS,
        LABELLED_REQUESTS,
        f"SELECT {k} AS k, {min_overlap} AS min_overlap, count(*) AS n, {_RMSE} FROM scores",
        k,
        min_overlap,
    )
    for k in (5, 10, 18, 30, 50)
    for min_overlap in (2, 3, 5, 10)
)

CF_SETTING_ERRORS = f"""
    SELECT *, row_number() OVER (ORDER BY round(rmse, 9), k, min_overlap) = 1 AS is_best FROM ({_CF_GRID})"""

FALLBACK_ERRORS = f"""
    WITH settings AS (
        FROM (VALUES ('flat'), ('tiered')) p(policy), (VALUES (3e0), (3.5e0), (4e0)) d(default_rating),
             (VALUES (0.6e0), (0.8e0), (1e0)) w(user_weight)),
    unanswered AS (
        SELECT branch, rating, u.mean_rating AS user_mean, b.mean_rating AS business_mean
        FROM {_SCORED} {_MEAN_JOINS} WHERE branch <> 'neighbors'),
    tried AS (
        SELECT *, user_weight * user_mean + (1 - user_weight) * default_rating AS fallback,
               CASE WHEN branch = 'no_neighbor' THEN fallback WHEN policy = 'flat' THEN default_rating
                    ELSE coalesce(business_mean, fallback, default_rating) END AS score,
               {round_to_stars_sql("score")} AS prediction
        FROM settings LEFT JOIN unanswered ON true)
    SELECT policy, default_rating, user_weight, count(rating) AS n, {_RMSE} FROM tried GROUP BY ALL"""

BLEND_WEIGHT_ERRORS = f"""
    WITH matched AS (FROM ({BLENDED_SCORES}) JOIN {LABELLED_REQUESTS} USING (user_id, business_id)),
    tried AS (
        SELECT step::INT AS alpha_percent, step / 100 AS alpha, rating,
               {clamp_sql("alpha * cf_score + (1 - alpha) * model_score")} AS prediction
        FROM range(101) steps(step) LEFT JOIN matched ON true)
    SELECT *, row_number() OVER (ORDER BY round(rmse, 9), alpha_percent) = 1 AS is_best
    FROM (SELECT alpha_percent, count(rating) AS n, {_RMSE} FROM tried GROUP BY ALL)"""

FITTED_BLEND_WEIGHTS = f"""
    WITH matched AS (
        SELECT scorer, CASE n_neighbors WHEN 0 THEN 'none' WHEN 18 THEN 'full' ELSE 'some' END AS evidence,
               x.score AS m, x.rating AS y, prediction AS c
        FROM {MATCHES} x JOIN {_SCORED} ON line_no = request_line_no),
    slopes AS (
        SELECT *, sum((c - m) * (y - m)) OVER alike / nullif(sum((c - m) ** 2) OVER alike, 0) AS slope
        FROM matched WINDOW alike AS (PARTITION BY scorer, evidence))
    SELECT scorer, evidence, count(*) AS n, any_value(fitted) AS alpha,
           sqrt(avg((fitted * c + (1 - fitted) * m - y) ** 2)) AS rmse_fitted,
           sqrt(avg((0.01e0 * c + 0.99e0 * m - y) ** 2)) AS rmse_default
    FROM (SELECT *, least(1, greatest(0, coalesce(slope, 0))) AS fitted FROM slopes) GROUP BY ALL"""
