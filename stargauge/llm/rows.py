"""Helpers for passing input columns through an operator without column name collisions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.workspace import materialize

# Broadcast up to this many row keys (16 bytes each) to avoid shuffling the text.
MAX_BROADCAST_KEYS = 1_000_000


def nest_columns(
    df: DataFrame, without: Sequence[str] = (), **working_cols: Column
) -> DataFrame:
    """Nest the input columns in a ``row`` struct, so they cannot collide with the working columns added beside it."""
    input_cols = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name not in without
    ]
    return df.select(
        F.struct(*input_cols).alias("row"),
        *[column.alias(name) for name, column in working_cols.items()],
    )


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten ``row`` and add the result columns, replacing input columns of the same name (case-insensitive)."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {name.lower(): F.col(name) for name in result_cols}
    return df.select(*columns.values())


def apply_preserving_columns(
    df: DataFrame, input_cols: Sequence[str], operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to ``input_cols``. Columns it adds are dropped and cannot overwrite the other columns."""
    passthrough_cols = [name for name in df.columns if name not in input_cols]
    aliases = [
        f"other_{passthrough_cols.index(name)}" if name in passthrough_cols else name
        for name in df.columns
    ]
    return operator(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def digest(value: Column) -> Column:
    """Return the first 128 bits of a string's SHA-256, enough to avoid collisions in any corpus."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key(*values: Column) -> Column:
    """Hash several short values into a non-null composite key."""
    return digest(
        F.to_json(F.struct(*[value.alias(str(i)) for i, value in enumerate(values)]))
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Materialize and count a narrow table for a join. Broadcast it if it is small; otherwise both sides shuffle."""
    keys_df = materialize(keys_df)
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def filter_by_key(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep the rows whose ``key`` is (``left_semi``) or is not (``left_anti``) in the single-column ``keys_df``."""
    return unnest_columns(
        nest_columns(df, key=key).join(
            broadcast_if_small(keys_df.toDF("key")), "key", how
        )
    )


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def search_step(count: Column, power: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), power)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    highest_power = F.log2(F.array_size(sorted_array) + 1).cast("int")
    return F.aggregate(
        F.sequence(highest_power, F.lit(0), F.lit(-1)), F.lit(0), search_step
    )
