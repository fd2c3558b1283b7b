"""Validation, deduplication and aggregation of the rating log.

A rating log has ``user_id``, ``business_id``, ``rating`` and ``line_no``, where a higher ``line_no`` is
later. Ids are compared exactly. A user may rate a business many times; the latest valid rating is current.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numbers import is_finite
from stargauge.operators.grouping import get_latest_records, add_running_totals

PAIR_KEYS = ("user_id", "business_id")

# Wide enough to order every 64-bit feed sequence number after every 64-bit line number.
_ARRIVAL_ORDER_TYPE = "decimal(20, 0)"


def is_valid_row(value_column: str = "rating") -> Column:
    """Check that both ids are non-null and the value is finite. Values outside the star scale are valid."""
    return (
        F.col("user_id").isNotNull()
        & F.col("business_id").isNotNull()
        & is_finite(F.col(value_column))
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid rows of a rating log without deduplicating them."""
    return ratings.filter(is_valid_row())


def filter_labelled_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that have a finite ground-truth rating. Ids are not validated."""
    return requests.filter(is_finite(F.col("rating")))


def deduplicate_ratings(
    ratings: DataFrame, *pair_columns: str, **extra_aggs: Column
) -> DataFrame:
    """Return the latest valid ``rating`` per user and business, with ``line_no``, ``n_versions`` and ``extra_aggs``.

    The ``pair_columns`` are passed through and must be constant within each pair.
    """
    return (
        filter_valid_ratings(ratings)
        .groupBy(*PAIR_KEYS, *pair_columns)
        .agg(
            F.max_by("rating", "line_no").alias("rating"),
            F.max("line_no").alias("line_no"),
            F.count("*").alias("n_versions"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
    )


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-business pairs that have a valid rating."""
    return filter_valid_ratings(ratings).select(*PAIR_KEYS).distinct()


def business_means(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per business over all valid rows, including superseded ones."""
    return (
        filter_valid_ratings(ratings)
        .groupBy("business_id")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )


def compute_user_means(ratings: DataFrame) -> DataFrame:
    """Compute ``n_businesses`` and ``mean_rating`` per user over current ratings only."""
    return (
        deduplicate_ratings(ratings)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_businesses"), F.avg("rating").alias("mean_rating"))
    )


def explode_by_entity(pairs: DataFrame) -> DataFrame:
    """Explode each row into a user row and a business row, identified by ``kind`` and ``entity_id``."""
    entities = [
        F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("entity_id"))
        for kind in ("user", "business")
    ]
    return pairs.select("*", F.inline(F.array(*entities)))


def build_stored_log(ratings: DataFrame) -> DataFrame:
    """Return the valid stored ratings, with ``line_no`` widened so that ``build_feed_log`` rows can be appended."""
    return filter_valid_ratings(ratings).select(
        *PAIR_KEYS, "rating", F.col("line_no").cast(_ARRIVAL_ORDER_TYPE)
    )


def build_feed_log(feed: DataFrame) -> DataFrame:
    """Return a feed's valid ratings without redeliveries, offsetting ``seq_no`` to sort after every stored rating."""
    arrival_order = (
        F.col("seq_no") + F.lit(str(2**64)).cast(_ARRIVAL_ORDER_TYPE)
    ).cast(_ARRIVAL_ORDER_TYPE)
    return (
        filter_valid_ratings(feed)
        .select(*PAIR_KEYS, "rating", arrival_order.alias("line_no"))
        .distinct()
    )


def union_with_feed(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Append an at-least-once feed to the stored ratings to form a single rating log."""
    return build_stored_log(ratings).unionByName(build_feed_log(feed))


def get_latest_per_pair(
    df: DataFrame, value_column: str, *extra_keys: str
) -> DataFrame:
    """Return the latest valid ``value_column`` for each combination of user, business and ``extra_keys``."""
    keys = [*extra_keys, *PAIR_KEYS]
    return get_latest_records(
        df.filter(is_valid_row(value_column)).select(*keys, value_column, "line_no"),
        keys,
    ).drop("line_no")


def paginate_ratings(
    ratings: DataFrame, group_column: str, page_size: int = 1000
) -> DataFrame:
    """Split the current ratings of each ``user_id`` or ``business_id`` into pages numbered from 1.

    A page holds an ascending array of ids from the other key column and a parallel ``stars`` array.
    """
    (id_column,) = set(PAIR_KEYS) - {group_column}
    current_ratings = deduplicate_ratings(ratings).select(*PAIR_KEYS, "rating")
    numbered = add_running_totals(
        current_ratings, [group_column], [id_column], {"position": F.lit(1)}
    )
    paged = numbered.withColumn(
        "page_no", F.ceil(F.col("position") / page_size).cast("int")
    )
    return _collect_rating_arrays(paged, [group_column, "page_no"], id_column)


def collect_user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's full history into one row: ``business_ids`` in ascending order and their ``stars``.

    Row size grows with the history, up to the size of the catalogue. Nothing else in the library depends on
    this format; use ``paginate_ratings`` where a history may be too long for one row.
    """
    histories = _collect_rating_arrays(
        deduplicate_ratings(ratings), ["user_id"], "business_id"
    )
    n_businesses = F.size("stars").cast("long").alias("n_businesses")
    return histories.select("user_id", n_businesses, "business_ids", "stars")


def _collect_rating_arrays(
    current_ratings: DataFrame, keys: list[str], id_column: str
) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct(id_column, "rating"))).alias(
        "entries"
    )
    return (
        current_ratings.groupBy(*keys)
        .agg(entries)
        .select(
            *keys,
            F.col(f"entries.{id_column}").alias(f"{id_column}s"),
            F.col("entries.rating").alias("stars"),
        )
    )
