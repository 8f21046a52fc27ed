"""Ridge regression on two crossed factors, with the coefficients stored in DataFrames.

Spark ML holds a model's coefficients in one process. With a coefficient per person and per team,
that vector grows with the data, so the normal equations are solved with joins instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pitwall.operators.joins import join_groups, union_by_name
from pitwall.session import materialize, materialize_with


def fit_two_way_effects(
    df: DataFrame,
    factor_a: str,
    factor_b: str,
    value_col: str,
    penalty: float,
    tolerance: float = 0.005,
    max_iterations: int = 1000,
) -> DataFrame:
    """Fit ``value = mean + effect(factor_a) + effect(factor_b)`` with an L2 penalty on the effects.

    Returns one row per level: ``factor`` (the column name), ``level``, ``observations`` and
    ``adjusted`` (the mean plus the level's effect). Each effect is within ``tolerance`` of the
    exact solution: the equations are diagonally dominant by ``penalty``, so the maximum residual
    divided by ``penalty`` bounds the maximum error.

    ``factor_a``, ideally the factor with higher cardinality, is eliminated from the equations. The
    reduced system is solved by conjugate gradients on one row per observed pair of levels.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive for the solution to be unique")
    cells, totals = materialize_with(
        df.groupBy(col(factor_a).alias("a"), col(factor_b).alias("b")).agg(
            count("*").alias("n"), F.sum(col(value_col).cast("double")).alias("total")
        ),
        n=F.sum("n"),
        total=F.sum("total"),
    )
    mean = totals["total"] / totals["n"] if totals["n"] else 0.0
    cells = cells.withColumn("excess", col("total") - col("n") * mean)
    a_stats = cells.groupBy("a").agg(
        (F.sum("n") + penalty).alias("a_diagonal"), F.sum("excess").alias("a_excess")
    )
    cells = materialize(join_groups(cells, a_stats, ["a"]))

    b_effects = _solve_conjugate_gradient(cells, penalty, tolerance, max_iterations)
    residual_sum = F.sum(col("excess") - col("n") * col("effect"))
    a_effects = (
        cells.join(b_effects.select("b", "effect"), "b")
        .groupBy("a")
        .agg(
            F.sum("n").alias("n"),
            (residual_sum / (F.sum("n") + penalty)).alias("effect"),
        )
    )
    return union_by_name(
        effects.select(
            lit(factor).alias("factor"),
            col(level_col).alias("level"),
            col("n").alias("observations"),
            (col("effect") + mean).alias("adjusted"),
        )
        for factor, level_col, effects in (
            (factor_a, "a", a_effects),
            (factor_b, "b", b_effects),
        )
    )


def _solve_conjugate_gradient(
    cells: DataFrame, penalty: float, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve for the effects of factor ``b`` using preconditioned conjugate gradients.

    The Chronopoulos and Gear (1989) variant computes both inner products in the same pass, so each
    iteration is a single Spark action.
    """
    n, residual = col("n"), col("residual")
    preconditioned = residual / col("diagonal")
    matvec = (n + penalty) * preconditioned - col("coupling")
    state = cells.groupBy("b").agg(
        F.sum(n).alias("n"),
        (F.sum(n * (1 - n / col("a_diagonal"))) + penalty).alias("diagonal"),
        F.sum(col("excess") - n * col("a_excess") / col("a_diagonal")).alias(
            "residual"
        ),
        *(
            lit(0.0).alias(name)
            for name in ("effect", "direction", "direction_product")
        ),
    )
    norm = step_size = None
    for _ in range(max_iterations):
        coupling = _apply_coupling_matrix(
            cells, state.select("b", preconditioned.alias("x"))
        )
        state, metrics = materialize_with(
            state.join(coupling, "b"),
            worst=F.max(F.abs(residual)),
            norm=F.sum(residual * preconditioned),
            curvature=F.sum(matvec * preconditioned),
        )
        if (metrics["worst"] or 0.0) <= tolerance * penalty:
            return state.select("b", "n", "effect")
        beta = metrics["norm"] / norm if norm else 0.0
        norm = metrics["norm"]
        step_size = norm / (
            metrics["curvature"] - (beta * norm / step_size if step_size else 0.0)
        )
        direction = preconditioned + beta * col("direction")
        direction_product = matvec + beta * col("direction_product")
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * direction_product,
                "direction": direction,
                "direction_product": direction_product,
            }
        ).drop("coupling")
    raise RuntimeError(f"The effects did not converge in {max_iterations} iterations")


def _apply_coupling_matrix(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply ``x`` by the matrix that couples the levels of ``b`` after eliminating ``a``."""
    a_projection = (
        cells.join(vector, "b")
        .groupBy("a")
        .agg(F.sum(col("n") * col("x") / col("a_diagonal")).alias("y"))
    )
    coupling = F.sum(col("n") * col("y"))
    return (
        join_groups(cells, a_projection, ["a"])
        .groupBy("b")
        .agg(coupling.alias("coupling"))
    )
