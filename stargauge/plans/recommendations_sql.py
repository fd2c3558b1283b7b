"""DuckDB reference queries for the top-N recommendation lists and their hit rates."""

from stargauge.plans.common_sql import (
    BUSINESS_PROFILES,
    CURRENT_RATINGS,
    coratings_sql,
    latest_per_key_sql,
    valid_rows_sql,
)

SIMILAR_BUSINESSES = f"""
    SELECT business_a AS business_id,
           row_number() OVER (
               PARTITION BY business_a ORDER BY pearson DESC, n_common DESC, business_b)::INT AS neighbor_rank,
           business_b AS neighbor_id, pearson AS similarity, n_common
    FROM {coratings_sql(CURRENT_RATINGS)} WHERE business_a <> business_b AND n_common >= 3 AND pearson > 0
    QUALIFY neighbor_rank <= 18"""


def _top_n_lists_sql(group_col: str, item_col: str, top_n: int) -> str:
    return f"""
        WITH linked AS (
            SELECT user_id, neighbor_id AS business_id, round(sum(similarity), 12) AS support,
                   round(sum(similarity * rating) / sum(similarity), 9) AS score
            FROM {CURRENT_RATINGS} JOIN ({SIMILAR_BUSINESSES}) USING (business_id) GROUP BY user_id, neighbor_id)
        SELECT {group_col},
               row_number() OVER (
                   PARTITION BY {group_col} ORDER BY score DESC, support DESC, {item_col})::INT AS list_rank,
               {item_col}, score, support
        FROM linked ANTI JOIN {CURRENT_RATINGS} USING (user_id, business_id) QUALIFY list_rank <= {top_n}"""


RECOMMENDATIONS = _top_n_lists_sql("user_id", "business_id", 10)
AUDIENCES = _top_n_lists_sql("business_id", "user_id", 20)

CITY_TOP_LISTS = f"""
    WITH scored AS (
        SELECT lower(trim(p.city, ' ')) AS city, business_id, count(*) AS n_ratings,
               round((sum(rating) + 15) / (count(*) + 5), 9) AS score
        FROM {CURRENT_RATINGS} JOIN {BUSINESS_PROFILES} p USING (business_id) GROUP BY ALL)
    SELECT city,
           row_number() OVER (PARTITION BY city ORDER BY score DESC, n_ratings DESC, business_id)::INT AS list_rank,
           business_id, n_ratings, score
    FROM scored WHERE city <> '' QUALIFY list_rank <= 10"""

HIT_RATES = f"""
    WITH lists AS MATERIALIZED ({RECOMMENDATIONS}),
    liked AS MATERIALIZED (
        SELECT user_id, list_rank
        FROM (FROM {latest_per_key_sql("user_id, business_id", valid_rows_sql("requests"))} WHERE rating >= 4)
        ANTI JOIN {CURRENT_RATINGS} USING (user_id, business_id) LEFT JOIN lists USING (user_id, business_id))
    """ + " UNION ALL ".join(
    f"""
    SELECT {cutoff} AS cutoff, count(*) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
           coalesce(avg((hits > 0)::INT), 0) AS hit_rate, coalesce(avg(hits / n_liked), 0) AS mean_recall,
           coalesce((SELECT count(DISTINCT business_id) FROM lists WHERE list_rank <= {cutoff})
                    / (SELECT nullif(count(DISTINCT business_id), 0) FROM {CURRENT_RATINGS}), 0) AS coverage
    FROM (SELECT count(*) AS n_liked, count(*) FILTER (list_rank <= {cutoff}) AS hits
          FROM liked GROUP BY user_id)""" for cutoff in (1, 5, 10)
)
