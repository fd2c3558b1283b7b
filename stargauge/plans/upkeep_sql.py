"""DuckDB reference queries for the upsert and incremental refresh jobs, using full recomputation."""

from stargauge.plans.collaborative_sql import ITEM_CF_SCORES, PEARSON_SIMILARITIES
from stargauge.plans.common_sql import (
    BUSINESS_PROFILES,
    CURRENT_RATINGS,
    MERGED_RATINGS,
    RATINGS_WITH_FEED,
    REQUESTED_PAIRS,
    VALID_RATINGS,
    USER_PROFILES,
    coratings_sql,
    item_cf_sql,
    latest_per_key_sql,
    pearson_pairs_sql,
)
from stargauge.plans.delivery_sql import DELIVERED_BUSINESSES, DELIVERED_USERS


def _union_profiles_sql(users_table: str, businesses_table: str) -> str:
    return f"""(
        SELECT 'user' AS kind, user_id AS entity_id, [average_stars, review_count, fans] AS figures FROM {users_table}
        UNION ALL SELECT 'business', business_id, [stars, review_count] FROM {businesses_table})"""


UPSERTED_RATINGS = f"""
    SELECT user_id, business_id, merged.rating, stored.rating AS old_rating,
           CASE WHEN old_rating IS NULL THEN 'inserted'
                WHEN old_rating <> merged.rating THEN 'updated' ELSE 'kept' END AS action
    FROM {MERGED_RATINGS} merged LEFT JOIN {CURRENT_RATINGS} stored USING (user_id, business_id)"""

UPSERTED_PROFILES = f"""
    SELECT kind, entity_id, figures[1] AS stars, figures[2] AS review_count, figures[3] AS fans,
           CASE WHEN old_figures IS NULL THEN 'inserted'
                WHEN old_figures <> figures THEN 'updated' ELSE 'kept' END AS action
    FROM (SELECT kind, entity_id, coalesce(sent.figures, stored.figures) AS figures, stored.figures AS old_figures
          FROM {_union_profiles_sql(USER_PROFILES, BUSINESS_PROFILES)} stored
          FULL JOIN {_union_profiles_sql(DELIVERED_USERS, DELIVERED_BUSINESSES)} sent USING (kind, entity_id))"""

CHANGED_SIMILARITIES = f"""
    SELECT business_a, business_b, was.n_common AS old_n_common, was.similarity AS old_similarity,
           fresh.n_common, fresh.similarity
    FROM {pearson_pairs_sql(MERGED_RATINGS)} fresh LEFT JOIN {PEARSON_SIMILARITIES} was USING (business_a, business_b)
    WHERE was.n_common IS DISTINCT FROM fresh.n_common OR abs(was.similarity - fresh.similarity) > 1e-9"""

CHANGED_PREDICTIONS = f"""
    SELECT line_no, was.user_id, was.business_id, was.prediction AS old_prediction, fresh.prediction
    FROM {ITEM_CF_SCORES} was JOIN {item_cf_sql(RATINGS_WITH_FEED, REQUESTED_PAIRS)} fresh USING (line_no)
    WHERE was.prediction <> fresh.prediction"""

BACKLOG_PREDICTIONS = f"""
    WITH batched AS (
        SELECT line_no, r.user_id, r.business_id, requested_at::DATE AS request_day, prediction,
               dense_rank() OVER (ORDER BY requested_at::DATE NULLS LAST) AS batch
        FROM requests r JOIN {ITEM_CF_SCORES} USING (line_no))
    SELECT * EXCLUDE (batch), if(batch <= max(batch) OVER () // 2, 1, 2) AS run_no FROM batched"""

_OPEN_ACCOUNT_RATINGS = (
    f"(FROM {VALID_RATINGS} SEMI JOIN user_profiles USING (user_id))"
)

STATS_AFFECTED_BY_ERASURE = f"""
    SELECT 'mean' AS kind, business_id AS business_a, business_id AS business_b,
           count(*) AS old_n, avg(was.rating) AS old_value, count(kept.rating) AS n, avg(kept.rating) AS value
    FROM {VALID_RATINGS} was LEFT JOIN {_OPEN_ACCOUNT_RATINGS} kept USING (line_no, business_id)
    GROUP BY business_id HAVING n < old_n
    UNION ALL
    SELECT 'similarity', business_a, business_b, was.n_common, was.similarity,
           coalesce(kept.n_common, 0), if(kept.n_common >= 3, kept.pearson, NULL)
    FROM {PEARSON_SIMILARITIES} was
    LEFT JOIN {coratings_sql(latest_per_key_sql("user_id, business_id", _OPEN_ACCOUNT_RATINGS))} kept USING (business_a, business_b)
    WHERE coalesce(kept.n_common, 0) < was.n_common"""
