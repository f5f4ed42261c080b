"""Per-group linear trends and forecasts from aggregate moments.

A least-squares line needs only a handful of sums per group (count, means,
co-moments), so fitting is one aggregation with partial combining, and a
forecast is a projection of each fitted line; no group's points ever need
to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_lines(df: DataFrame, groups: list[str], x: str, y: str, min_points: int = 2) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x per group.

    Output: groups, ``points``, ``slope``, ``intercept``, ``r2`` (NULL when
    all y are equal), ``x_last`` and ``y_mean``. Groups with fewer than
    ``min_points`` points, or with a single distinct x, are left out.
    """
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = pts.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("points"), F.avg(x).alias("_mx"), F.avg(y).alias("y_mean"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"), F.covar_pop(x, y).alias("_cxy"),
        F.max(x).alias("x_last"))
    g = g.where((F.col("points") >= min_points) & (F.col("_vx") > 0))
    slope = F.col("_cxy") / F.col("_vx")
    r2 = F.when(F.col("_vy") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return g.select(*groups, "points", slope.alias("slope"),
                    (F.col("y_mean") - slope * F.col("_mx")).alias("intercept"), r2.alias("r2"),
                    "x_last", "y_mean")


def fit_recent(df: DataFrame, groups: list[str], x: str, y: str, half_life: float) -> DataFrame:
    """Least squares per group in which a point weighs half as much as one ``half_life`` later.

    Output: groups, ``points``, ``slope``, ``intercept`` and ``x_last``. A
    group with a single distinct x gets its mean and slope 0.
    """
    last = df.groupBy(*groups).agg(F.max(x).alias("x_last"), F.count(F.lit(1)).alias("points")).alias("last")
    pts = df.alias("pts").join(last, [F.col(f"pts.{g}").eqNullSafe(F.col(f"last.{g}")) for g in groups])
    ago = F.col(x) - F.col("x_last")
    weighed = pts.select(*[f"pts.{g}" for g in groups], "x_last", "points", ago.cast("double").alias("_x"),
                         F.col(y).cast("double").alias("_y"), F.pow(F.lit(2.0), ago / F.lit(half_life)).alias("_w"))

    def mean(value: Column) -> Column:
        return F.sum(F.col("_w") * value) / F.sum("_w")

    g = weighed.groupBy(*groups, "x_last", "points").agg(
        F.min("_x").alias("_first"), mean(F.col("_x")).alias("_mx"), mean(F.col("_y")).alias("_my"),
        mean(F.col("_x") * F.col("_x")).alias("_mxx"), mean(F.col("_x") * F.col("_y")).alias("_mxy"))
    slope = F.when(F.col("_first") < 0, (F.col("_mxy") - F.col("_mx") * F.col("_my"))
                   / F.nullif(F.col("_mxx") - F.col("_mx") * F.col("_mx"), F.lit(0.0)))
    fitted = g.withColumn("slope", F.coalesce(slope, F.lit(0.0)))
    at_last = F.col("_my") - F.col("slope") * F.col("_mx")
    return fitted.select(*groups, "points", "slope", (at_last - F.col("slope") * F.col("x_last")).alias("intercept"), "x_last")


def project(fits: DataFrame, steps: int, floor: float | None = 0.0) -> DataFrame:
    """``steps`` future points per fitted group: x_last + 1 .. x_last + steps."""
    ahead = fits.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    value = F.col("intercept") + F.col("slope") * (F.col("x_last") + F.col("horizon"))
    if floor is not None:
        value = F.greatest(value, F.lit(floor))
    return ahead.withColumn("x", F.col("x_last") + F.col("horizon")).withColumn("forecast", value)
