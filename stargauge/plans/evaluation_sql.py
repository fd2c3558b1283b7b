"""DuckDB reference queries for the evaluation reports on external scores."""

from stargauge.plans.common_sql import (
    CURRENT_RATINGS,
    MATCHES,
    clamp_sql,
    latest_per_key_sql,
    valid_rows_sql,
)

_LATEST_SCORES = f"""(
    SELECT scorer, user_id, business_id, score, rating
    FROM {latest_per_key_sql("scorer, user_id, business_id", valid_rows_sql("outside_scores", "score"))}
    JOIN {latest_per_key_sql("user_id, business_id", valid_rows_sql("requests"))} USING (user_id, business_id))"""

LEADERBOARD = f"""
    WITH errors AS (
        SELECT scorer, n_scores, count(miss) AS n, coalesce(sqrt(avg(miss * miss)), 0) AS rmse,
               coalesce(avg(abs(miss)), 0) AS mae, coalesce(avg(miss), 0) AS bias
        FROM (SELECT scorer, count(*) AS n_scores FROM outside_scores GROUP BY ALL)
        LEFT JOIN {MATCHES} USING (scorer) GROUP BY ALL)
    SELECT *, if(n > 0, row_number() OVER (ORDER BY n = 0, round(rmse, 9), scorer), NULL)::INT AS place
    FROM errors"""

WORST_PREDICTIONS = f"""
    SELECT scorer,
           row_number() OVER (
               PARTITION BY scorer ORDER BY miss * miss DESC, score_line_no, request_line_no)::INT AS miss_rank,
           score_line_no, request_line_no, user_id, business_id, score, rating, miss * miss AS squared_error
    FROM {MATCHES} QUALIFY miss_rank <= 100"""

ERROR_BANDS = f"""
    SELECT scorer, band::INT AS band, count(*) FILTER (least(floor(abs(miss)), 4) = band) AS n,
           n / count(*) AS share
    FROM (SELECT *, unnest(range(5)) AS band FROM {MATCHES}) GROUP BY scorer, band"""

ERROR_BY_SEGMENT = f"""
    WITH segmented AS (
        SELECT scorer, miss,
               CASE WHEN u.n >= 18 THEN 'heavy' WHEN u.n >= 1 THEN 'light' ELSE 'cold' END AS of_user,
               CASE WHEN b.n >= 3 THEN 'established' WHEN b.n >= 1 THEN 'thin' ELSE 'cold' END AS of_business
        FROM {MATCHES}
        LEFT JOIN (SELECT user_id, count(*) AS n FROM {CURRENT_RATINGS} GROUP BY ALL) u USING (user_id)
        LEFT JOIN (SELECT business_id, count(*) AS n FROM {CURRENT_RATINGS} GROUP BY ALL) b USING (business_id))
    SELECT scorer, coalesce(of_user, 'all') AS user_segment, coalesce(of_business, 'all') AS business_segment,
           count(*) AS n, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
    FROM segmented GROUP BY scorer, CUBE (of_user, of_business)"""

CALIBRATION = f"""
    SELECT scorer, floor(2 * {clamp_sql("score")}) / 2 AS bin_low, count(*) AS n, avg(score) AS mean_score,
           avg(rating) AS mean_rating
    FROM {MATCHES} GROUP BY ALL"""

ERROR_QUANTILES = f"""
    SELECT scorer, percentile, n, abs_error
    FROM (SELECT scorer, abs(miss) AS abs_error, count(*) OVER (PARTITION BY scorer) AS n,
                 row_number() OVER (PARTITION BY scorer ORDER BY abs(miss)) AS place
          FROM {MATCHES})
    JOIN (VALUES (50), (90), (99)) wanted(percentile) ON place = ceil(percentile * n / 100)"""

RANKING_QUALITY = f"""
    WITH placed AS (
        SELECT scorer, user_id, {clamp_sql("rating")} AS gain,
               row_number() OVER (PARTITION BY scorer, user_id ORDER BY score DESC, business_id) AS place,
               row_number() OVER (PARTITION BY scorer, user_id ORDER BY rating DESC) AS ideal_place
        FROM {_LATEST_SCORES}),
    users AS (
        SELECT scorer, arg_min(gain, place) = max(gain) AS top_hit,
               sum(gain / log2(place + 1)) FILTER (place <= 10)
               / sum(gain / log2(ideal_place + 1)) FILTER (ideal_place <= 10) AS ndcg
        FROM placed GROUP BY scorer, user_id HAVING count(*) >= 2)
    SELECT scorer, count(*) AS n_users, avg(ndcg) AS ndcg, avg(top_hit::INT) AS top_hit_rate
    FROM users GROUP BY ALL"""

HEAD_TO_HEAD = f"""
    WITH errors AS (SELECT *, (score - rating) * (score - rating) AS squared FROM {_LATEST_SCORES}),
    duels AS (
        SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, a.squared AS of_a, b.squared AS of_b, of_a - of_b AS d
        FROM errors a JOIN errors b USING (user_id, business_id) WHERE a.scorer < b.scorer)
    SELECT scorer_a, scorer_b, count(*) AS n, sqrt(avg(of_a)) AS rmse_a, sqrt(avg(of_b)) AS rmse_b,
           count(*) FILTER (d < -1e-9) AS wins_a, count(*) FILTER (d > 1e-9) AS wins_b,
           if(stddev_samp(d) >= 1e-9, avg(d) / (stddev_samp(d) / sqrt(count(*))), NULL) AS t_stat
    FROM duels GROUP BY scorer_a, scorer_b"""
