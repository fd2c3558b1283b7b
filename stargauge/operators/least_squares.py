"""Per-key ridge regression for a large number of small problems."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def solve_ridge_by_key(
    df: DataFrame,
    key: str,
    features_col: str,
    target_col: str,
    n_features: int,
    reg_param: float,
    *extra_dfs: DataFrame,
) -> DataFrame:
    """Fit a ridge regression for each key and return its coefficient vector as ``solution``.

    The L2 penalty is ``reg_param`` times the key's row count. Each task partially aggregates the normal equations,
    so a skewed key is distributed like any other, and its solution does not depend on the partitioning.
    All inputs, including ``extra_dfs``, must have disjoint keys. Each is aggregated separately, without a shuffle
    if it is already partitioned by the key.
    """
    terms = [*(f"{features_col}[{dim}]" for dim in range(n_features)), target_col]
    upper_triangle = [
        (i, j) for i in range(n_features) for j in range(i, n_features + 1)
    ]
    sum_exprs = [
        f"sum({terms[i]} * {terms[j]} + {float(reg_param) * (i == j)}D) as a{i}_{j}"
        for i, j in upper_triangle
    ]
    equations_df = reduce(
        DataFrame.union,
        [
            input_df.groupBy(key).agg(*map(F.expr, sum_exprs))
            for input_df in (df, *extra_dfs)
        ],
    )

    # The system is symmetric positive definite, so Gaussian elimination needs no pivoting.
    for k in range(n_features - 1):
        elimination_exprs = [
            (
                f"a{i}_{j} - a{k}_{i} * a{k}_{j} / a{k}_{k} as a{i}_{j}"
                if i > k
                else f"a{i}_{j}"
            )
            for i, j in upper_triangle
        ]
        equations_df = equations_df.selectExpr(key, *elimination_exprs)
    for i in reversed(range(n_features)):
        solved_terms = "".join(f" - a{i}_{j} * x{j}" for j in range(i + 1, n_features))
        equations_df = equations_df.withColumn(
            f"x{i}", F.expr(f"(a{i}_{n_features}{solved_terms}) / a{i}_{i}")
        )
    return equations_df.select(
        key, F.array(*[f"x{i}" for i in range(n_features)]).alias("solution")
    )
