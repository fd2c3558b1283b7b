"""DuckDB reference queries for the rating views and data quality reports."""

from stargauge.plans.common_sql import (
    BUSINESS_PROFILES,
    CURRENT_RATINGS,
    VALID_RATINGS,
    USER_PROFILES,
    round_to_stars_sql,
)


def _paginate_sql(group_col: str, item_col: str, page_size: int) -> str:
    return f"""
        SELECT {group_col}, page_no, list({item_col} ORDER BY {item_col}) AS {item_col}s,
               list(rating ORDER BY {item_col}) AS stars
        FROM (SELECT *, ceil(row_number() OVER (PARTITION BY {group_col} ORDER BY {item_col}) / {page_size})::INT AS page_no
              FROM {CURRENT_RATINGS})
        GROUP BY ALL"""


_ENTITIES = f"""(
    SELECT 'user' AS kind, user_id AS entity_id, count(*) AS degree, avg(rating) AS mean_rating
    FROM {CURRENT_RATINGS} GROUP BY ALL
    UNION ALL SELECT 'business', business_id, count(*), avg(rating) FROM {CURRENT_RATINGS} GROUP BY ALL)"""

LATEST_RATINGS = f"""
    SELECT user_id, business_id, arg_max(rating, line_no) AS rating, max(line_no) AS line_no,
           count(*) AS n_versions
    FROM {VALID_RATINGS} GROUP BY ALL"""

BUSINESS_RATER_PAGES = _paginate_sql("business_id", "user_id", 1000)
USER_HISTORY_PAGES = _paginate_sql("user_id", "business_id", 100)

USER_HISTORIES = f"""
    SELECT user_id, count(*) AS n_businesses, list(business_id ORDER BY business_id) AS business_ids,
           list(rating ORDER BY business_id) AS stars
    FROM {CURRENT_RATINGS} GROUP BY ALL"""

BUSINESS_MEANS = f"""
    SELECT business_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM {VALID_RATINGS} GROUP BY ALL"""

USER_MEANS = f"""
    SELECT user_id, count(*) AS n_businesses, avg(rating) AS mean_rating,
           {round_to_stars_sql("0.8e0 * avg(rating) + 0.6e0")} AS fallback_stars
    FROM {CURRENT_RATINGS} GROUP BY user_id"""

BUSINESS_MEAN_HISTORY = f"""
    SELECT business_id, date_trunc('month', rated_at)::DATE AS month_start,
           count(*) AS n_ratings, avg(rating) AS month_mean,
           (sum(count(*)) OVER to_date)::BIGINT AS n_to_date,
           sum(sum(rating)) OVER to_date / sum(count(*)) OVER to_date AS mean_to_date
    FROM {VALID_RATINGS} WHERE rated_at IS NOT NULL GROUP BY business_id, month_start
    WINDOW to_date AS (PARTITION BY business_id ORDER BY month_start)"""

COLD_START_FLAGS = f"""
    WITH known AS {VALID_RATINGS}
    SELECT line_no, user_id, business_id,
           EXISTS (FROM known k WHERE k.user_id = r.user_id) AS user_known,
           EXISTS (FROM known k WHERE k.business_id = r.business_id) AS business_known,
           EXISTS (FROM known k WHERE k.user_id = r.user_id AND k.business_id = r.business_id) AS pair_known
    FROM requests r"""

MATRIX_SUMMARY = f"""
    WITH sizes AS (
        SELECT (SELECT count(*) FROM ratings) AS n_rows, (SELECT count(*) FROM {VALID_RATINGS}) AS n_usable,
               (SELECT max(degree) FROM {_ENTITIES} WHERE kind = 'business') AS top_degree,
               count(*) AS n_current, count(DISTINCT user_id) AS n_users,
               count(DISTINCT business_id) AS n_businesses,
               count(*) FILTER (rating < 1 OR rating > 5) AS n_out_of_range, avg(rating) AS mean_rating
        FROM {CURRENT_RATINGS})
    SELECT n_rows, n_rows - n_usable AS n_unusable, n_usable - n_current AS n_superseded, n_current, n_users,
           n_businesses, n_out_of_range, mean_rating, n_current / nullif(n_users * n_businesses, 0) AS density,
           top_degree / n_current AS top_business_share
    FROM sizes"""

ACTIVITY_HISTOGRAM = f"""
    SELECT kind, (2 ** floor(log2(degree)))::BIGINT AS bucket_low, count(*) AS n_ids,
           sum(degree)::BIGINT AS n_ratings, sum(degree * (degree - 1) // 2)::BIGINT AS n_pairs
    FROM {_ENTITIES} GROUP BY ALL"""

PROFILE_AUDIT = f"""
    WITH profiles AS (
        SELECT 'user' AS kind, user_id AS entity_id, average_stars AS stars, review_count FROM {USER_PROFILES}
        UNION ALL SELECT 'business', business_id, stars, review_count FROM {BUSINESS_PROFILES}),
    compared AS (FROM profiles FULL JOIN {_ENTITIES} USING (kind, entity_id))
    SELECT kind, count(stars + degree) AS n_both,
           count(degree) FILTER (stars IS NULL) AS n_no_profile,
           count(stars) FILTER (degree IS NULL) AS n_no_ratings,
           count(*) FILTER (review_count < degree) AS n_undercounted,
           avg(abs(stars - mean_rating)) AS mean_abs_gap
    FROM (VALUES ('user'), ('business')) kinds(kind) LEFT JOIN compared USING (kind) GROUP BY ALL"""

# Each iteration keeps the edges whose endpoints both have degree >= 5, and recursion stops once no edge is pruned.
K_CORE = f"""
    WITH RECURSIVE steps AS (
        SELECT user_id, business_id, false AS settled FROM {CURRENT_RATINGS}
        UNION ALL
        SELECT user_id, business_id, bool_and(strong) OVER ()
        FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id),
                              count(*) OVER (PARTITION BY business_id)) >= 5 AS strong
              FROM steps WHERE NOT settled)
        QUALIFY strong),
    core AS (
        SELECT 'user' AS kind, user_id AS entity_id, count(*) AS core_degree FROM steps WHERE settled GROUP BY ALL
        UNION ALL SELECT 'business', business_id, count(*) FROM steps WHERE settled GROUP BY ALL)
    SELECT core.*, degree AS full_degree FROM core JOIN {_ENTITIES} USING (kind, entity_id)"""
