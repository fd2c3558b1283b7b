"""DuckDB reference SQL for the similarity tables and collaborative filtering predictors."""

from stargauge.plans.common_sql import (
    CURRENT_RATINGS,
    REQUESTED_PAIRS,
    VALID_RATINGS,
    clamp_sql,
    coratings_sql,
    item_cf_sql,
    pearson_pairs_sql,
    round_to_stars_sql,
)
from stargauge.plans.ratings_sql import BUSINESS_MEANS, USER_MEANS

CORATING_SUMS = f"""
    SELECT x.business_id AS business_a, y.business_id AS business_b, count(*) AS n_common,
           sum(x.rating) AS sum_x, sum(y.rating) AS sum_y, sum(x.rating * x.rating) AS sum_xx,
           sum(y.rating * y.rating) AS sum_yy, sum(x.rating * y.rating) AS sum_xy
    FROM {CURRENT_RATINGS} x JOIN {CURRENT_RATINGS} y ON x.user_id = y.user_id AND x.business_id < y.business_id
    GROUP BY ALL"""

PEARSON_SIMILARITIES = pearson_pairs_sql(CURRENT_RATINGS)

SHARED_AUDIENCES = f"""
    WITH audiences AS (SELECT business_id, count(*) AS n FROM {CURRENT_RATINGS} GROUP BY ALL)
    SELECT business_a, business_b, n_common, n_common / (a.n + b.n - n_common) AS jaccard
    FROM {PEARSON_SIMILARITIES}
    JOIN audiences a ON a.business_id = business_a JOIN audiences b ON b.business_id = business_b
    WHERE jaccard >= 0.5"""

SIMILARITY_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (FROM {coratings_sql(CURRENT_RATINGS)} WHERE n_common >= 5 AND pearson >= 0.9e0),
    reached AS (
        SELECT business_id, business_id AS other FROM {CURRENT_RATINGS}
        UNION SELECT business_id, business_b FROM reached JOIN links ON business_a = other)
    SELECT business_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL"""

REQUESTED_SIMILARITIES = item_cf_sql(
    VALID_RATINGS,
    REQUESTED_PAIRS,
    """SELECT least(business_id, neighbor_id) AS business_a, greatest(business_id, neighbor_id) AS business_b,
              n_common, if(n_common >= 3, 'pearson', 'gap') AS method, min(similarity) AS similarity
       FROM candidates GROUP BY ALL""",
)

REQUEST_NEIGHBORS = item_cf_sql(
    VALID_RATINGS,
    REQUESTED_PAIRS,
    "SELECT user_id, business_id, neighbor_rank, neighbor_id, similarity, rating FROM neighbors",
)

ITEM_CF_SCORES = item_cf_sql(VALID_RATINGS, REQUESTED_PAIRS)

FLAGGED_CF_PREDICTIONS = f"""
    SELECT line_no, user_id, business_id, branch = 'cold' AS is_cold, prediction FROM {ITEM_CF_SCORES}"""

TIERED_COLD_START = f"""
    SELECT line_no, user_id, business_id,
           CASE WHEN b.mean_rating IS NOT NULL THEN 'new_user'
                WHEN u.mean_rating IS NOT NULL THEN 'new_business' ELSE 'both_new' END AS tier,
           coalesce({round_to_stars_sql("b.mean_rating")}, fallback_stars, 3) AS prediction
    FROM requests LEFT JOIN ({USER_MEANS}) u USING (user_id) LEFT JOIN ({BUSINESS_MEANS}) b USING (business_id)
    WHERE u.mean_rating IS NULL OR b.mean_rating IS NULL"""

_ITERATION_CTES = ",".join(
    f"""
    businesses_{iteration} AS MATERIALIZED (
        SELECT business_id, sum(rating - mu - shift) / (count(*) + 5) AS shift
        FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY ALL),
    users_{iteration} AS MATERIALIZED (
        SELECT user_id, sum(rating - mu - shift) / (count(*) + 5) AS shift
        FROM centred JOIN businesses_{iteration} USING (business_id) GROUP BY ALL)"""
    for iteration in range(1, 11)
)
_BASELINE_EXPR = "(SELECT coalesce(any_value(mu), 3) FROM centred) + coalesce(u.shift, 0) + coalesce(b.shift, 0)"

BIAS_BASELINE_PREDICTIONS = f"""
    WITH centred AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mu FROM {CURRENT_RATINGS}),
    users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM centred), {_ITERATION_CTES}
    SELECT line_no, user_id, business_id, {clamp_sql(_BASELINE_EXPR)} AS prediction
    FROM requests LEFT JOIN users_10 u USING (user_id) LEFT JOIN businesses_10 b USING (business_id)"""
