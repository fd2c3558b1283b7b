"""DuckDB reference queries for the streaming jobs' final output, computed in one batch over the full input."""

from stargauge.plans.collaborative_sql import ITEM_CF_SCORES
from stargauge.plans.common_sql import (
    MATCHES,
    MERGED_RATINGS,
    VALID_FEED,
    VALID_RATINGS,
    latest_per_key_sql,
    pearson_pairs_sql,
)
from stargauge.plans.delivery_sql import TRAINING_RATINGS
from stargauge.plans.ratings_sql import COLD_START_FLAGS, LATEST_RATINGS

INGESTED_RATINGS = f"""
    SELECT user_id, business_id, rating, line_no FROM {latest_per_key_sql("user_id, business_id", TRAINING_RATINGS)}"""

BUSINESS_MEANS_WITH_FEED = f"""
    SELECT business_id, count(*) AS n_ratings, count(seq_no) AS n_new, avg(rating) AS mean_rating
    FROM ({VALID_RATINGS} UNION ALL BY NAME {VALID_FEED}) GROUP BY ALL"""

CURRENT_USER_MEANS = f"""
    SELECT user_id, count(*) AS n_businesses, avg(rating) AS mean_rating,
           sum(n_versions - 1)::BIGINT AS n_superseded
    FROM ({LATEST_RATINGS}) GROUP BY ALL"""

SIMILARITIES_WITH_FEED = pearson_pairs_sql(MERGED_RATINGS)

CF_ANSWERS = f"SELECT line_no, user_id, business_id, prediction FROM {ITEM_CF_SCORES}"

DAILY_ERRORS = f"""
    SELECT scorer, requested_at::DATE AS request_day, count(*) AS n, sqrt(avg(miss * miss)) AS rmse
    FROM {MATCHES} WHERE scored_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS GROUP BY ALL"""

WEEKLY_COLD_START_RATES = f"""
    SELECT window_start, count(*) AS n_requests, count(*) FILTER (NOT user_known) AS n_new_user,
           count(*) FILTER (NOT business_known) AS n_new_business,
           avg((NOT (user_known AND business_known))::INT) AS cold_share
    FROM (SELECT line_no, requested_at::DATE - unnest(range(7))::INT AS window_start
          FROM requests WHERE requested_at IS NOT NULL)
    JOIN ({COLD_START_FLAGS}) USING (line_no) GROUP BY ALL"""
