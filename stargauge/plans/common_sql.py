"""DuckDB SQL fragments shared by the reference queries."""


def valid_rows_sql(table: str, value_column: str = "rating") -> str:
    """Build a subquery for the rows with non-null ids and a finite value."""
    return f"(FROM {table} WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite({value_column}))"


def latest_per_key_sql(keys: str, table: str, order_by: str = "line_no") -> str:
    """Build a subquery that deduplicates by ``keys``, keeping the row with the highest ``order_by``."""
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by} DESC) = 1)"


def round_to_stars_sql(score: str) -> str:
    """Build an expression that rounds a score to nine decimals, then half-to-even to a whole number."""
    return f"round_even(round({score}, 9), 0)"


def clamp_sql(score: str) -> str:
    """Build an expression that clamps a score to the star scale."""
    return f"least(5e0, greatest(1e0, {score}))"


def coratings_sql(current_ratings: str) -> str:
    """Build a subquery for ``n_common`` and ``pearson`` of all co-rated pairs, including both orders and self-pairs."""
    return f"""(
        SELECT x.business_id AS business_a, y.business_id AS business_b, count(*) AS n_common,
               CASE WHEN min(x.rating) = max(x.rating) OR min(y.rating) = max(y.rating) THEN 0
                    ELSE round(corr(x.rating, y.rating), 12) END AS pearson
        FROM {current_ratings} x JOIN {current_ratings} y USING (user_id)
        GROUP BY ALL)"""


def pearson_pairs_sql(current_ratings: str) -> str:
    """Build a subquery for the Pearson correlation of every business pair with three or more common raters."""
    return f"""(
        SELECT business_a, business_b, n_common, pearson AS similarity
        FROM {coratings_sql(current_ratings)} WHERE business_a < business_b AND n_common >= 3)"""


def item_cf_sql(
    rating_log: str,
    requests: str,
    final_query: str = "FROM scores",
    k: int = 18,
    min_overlap: int = 3,
) -> str:
    """Wrap ``final_query`` with the collaborative filtering CTEs ``candidates``, ``neighbors`` and ``scores``."""
    return f"""(
        WITH rating_log AS {rating_log},
        history AS {latest_per_key_sql("user_id, business_id", "rating_log")},
        business_means AS (SELECT business_id, avg(rating) AS business_mean FROM rating_log GROUP BY ALL),
        user_means AS (SELECT user_id, avg(rating) AS user_mean FROM history GROUP BY ALL),
        candidates AS (
            SELECT q.user_id, q.business_id, h.business_id AS neighbor_id, h.rating,
                   coalesce(o.n_common, 0) AS n_common,
                   CASE WHEN o.n_common >= {min_overlap} THEN o.pearson
                        ELSE round((5 - abs(t.business_mean - n.business_mean)) / 5, 12) END AS similarity
            FROM (SELECT DISTINCT user_id, business_id FROM {requests}) q
            JOIN history h ON h.user_id = q.user_id
            JOIN business_means t ON t.business_id = q.business_id
            JOIN business_means n ON n.business_id = h.business_id
            LEFT JOIN {coratings_sql("history")} o ON o.business_a = q.business_id AND o.business_b = h.business_id),
        neighbors AS (
            SELECT *, row_number() OVER (
                PARTITION BY user_id, business_id ORDER BY similarity DESC, rating DESC, neighbor_id
            )::INT AS neighbor_rank
            FROM candidates WHERE similarity > 0 QUALIFY neighbor_rank <= {k}),
        votes AS (
            SELECT user_id, business_id, count(*) AS n_votes, sum(similarity * rating) / sum(similarity) AS vote
            FROM neighbors GROUP BY ALL),
        scores AS (
            SELECT q.*,
                   CASE WHEN user_mean IS NULL OR business_mean IS NULL THEN 'cold'
                        WHEN vote IS NULL THEN 'no_neighbor' ELSE 'neighbors' END AS branch,
                   coalesce(n_votes, 0)::INT AS n_neighbors,
                   round(if(branch = 'cold', 3e0, coalesce(vote, 0.8e0 * user_mean + 0.6e0)), 9) AS score,
                   round_even(if(branch = 'neighbors', {clamp_sql("score")}, score), 0) AS prediction
            FROM {requests} q
            LEFT JOIN user_means u ON u.user_id = q.user_id
            LEFT JOIN business_means b ON b.business_id = q.business_id
            LEFT JOIN votes v ON v.user_id = q.user_id AND v.business_id = q.business_id)
        {final_query})"""


VALID_RATINGS = valid_rows_sql("ratings")
CURRENT_RATINGS = latest_per_key_sql("user_id, business_id", VALID_RATINGS)
VALID_FEED = f"(SELECT DISTINCT * FROM {valid_rows_sql('new_ratings')})"
RATINGS_WITH_FEED = f"""(
    SELECT user_id, business_id, rating, row_number() OVER (ORDER BY seq_no NULLS FIRST, line_no) AS line_no
    FROM ({VALID_RATINGS} UNION ALL BY NAME {VALID_FEED}))"""
MERGED_RATINGS = latest_per_key_sql("user_id, business_id", RATINGS_WITH_FEED)

REQUESTED_PAIRS = "(SELECT line_no, user_id, business_id FROM requests)"
LABELLED_REQUESTS = "(FROM requests WHERE isfinite(rating))"

USER_PROFILES = latest_per_key_sql(
    "user_id",
    """(FROM user_profiles
        WHERE user_id IS NOT NULL AND isfinite(average_stars) AND isfinite(review_count) AND isfinite(fans))""",
)
BUSINESS_PROFILES = latest_per_key_sql(
    "business_id",
    "(FROM business_profiles WHERE business_id IS NOT NULL AND isfinite(stars) AND isfinite(review_count))",
)

MATCHES = f"""(
    SELECT scorer, s.line_no AS score_line_no, r.line_no AS request_line_no, user_id, business_id,
           score, rating, score - rating AS miss, scored_at, requested_at
    FROM {valid_rows_sql("outside_scores", "score")} s JOIN {valid_rows_sql("requests")} r USING (user_id, business_id))"""
