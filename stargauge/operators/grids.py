"""Small parameter grids, for reports that must include every combination even if it has no matching rows."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.metrics import root_mean_squared


def explode_param_grid(**params: Sequence) -> Column:
    """Explode each row into one row per combination of parameter values, with one column per parameter."""
    combinations = [
        F.struct(
            *[
                F.lit(value).alias(name)
                for name, value in zip(params, values, strict=True)
            ]
        )
        for values in product(*params.values())
    ]
    return F.inline(F.array(*combinations))


def build_param_grid(spark: SparkSession, **params: Sequence) -> DataFrame:
    """Return a DataFrame with one row per combination of parameter values."""
    return spark.range(1, numPartitions=1).select(explode_param_grid(**params))


def compute_rmse_by_params(
    df: DataFrame,
    param_grid: DataFrame,
    squared_error: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Compute ``n`` and ``rmse`` of ``df`` grouped by the grid's columns; combinations with no rows get zeros."""
    n = F.count("*") if weight is None else F.sum(weight)
    metrics = df.groupBy(param_grid.columns).agg(
        n.alias("n"), root_mean_squared(squared_error, weight).alias("rmse")
    )
    return param_grid.join(metrics, param_grid.columns, "left").fillna(
        0, subset=["n", "rmse"]
    )


def flag_best_result(results: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add ``is_best`` to grid search results, true for the first row by ``order_by``, which must have no ties."""
    aggregated = results.agg(
        F.collect_list(F.struct(*results.columns)).alias("results"),
        F.min_by(F.struct(*results.columns), F.struct(*order_by)).alias("best"),
    )
    exploded = aggregated.select("best", F.explode("results").alias("result"))
    return exploded.select(
        "result.*", (F.col("result") == F.col("best")).alias("is_best")
    )
