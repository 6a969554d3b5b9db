"""Column profiles and price distributions.

Profiles are single wide aggregations (one pass, partial aggregates per task,
one small final merge) turned into one row per column with ``inline``; nothing
is collected.  Distribution jobs collect only a one-row summary (count, min,
max, standard deviation) to set bin edges and bandwidth.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from sheenlab.operators.cleaning import all_missing, missing, row_digest

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def _present_value(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into null."""
    c = F.col(f"`{name}`").cast("double")
    return F.when(~F.isnan(c), c)


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark SQL type name and present (non-null, non-NaN) values."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(~missing(df, f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").cast("bigint").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows whose value is null (or NaN in floating-point columns)."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(missing(df, f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("n_missing"))
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def describe_numeric(df: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact linear-interpolated quartiles and max of every numeric column.

    The columns are unpivoted to (column, value), and the quartiles come from
    :func:`sheenlab.operators.quantiles.exact_quantiles`, so no column's values
    gather in one task.
    """
    from sheenlab.operators.quantiles import exact_quantiles

    names = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    long = df.select(*[_present_value(df, n).alias(n) for n in names]).unpivot(
        ids=[], values=names, variableColumnName="column_name", valueColumnName="x"
    )
    x = F.col("x")
    basics = [
        F.count(x).cast("bigint").alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ]
    stats = long.groupBy("column_name").agg(*basics)
    q = exact_quantiles(long, "column_name", "x", [0.25, 0.5, 0.75])
    quartiles = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == p, F.col("quantile"))).alias(f"p{int(p * 100)}") for p in (0.25, 0.5, 0.75)]
    )
    return stats.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def describe_categorical(df: DataFrame) -> DataFrame:
    """Per string column: present values, distinct values, most frequent value (ties: smallest) and its count.

    The value counts are one shuffle keyed by (column, value) with map-side
    combining; the per-column summary then reads those counts.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    long = df.select(*[F.col(f"`{n}`") for n in names]).unpivot(
        ids=[], values=names, variableColumnName="column_name", valueColumnName="value"
    )
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    return counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("bigint").alias("count"),
        F.count_if(present).cast("bigint").alias("unique"),
        F.min_by(F.when(present, F.col("value")), F.when(present, F.struct(-F.col("n"), F.col("value")))).alias("top"),
        F.max(F.when(present, F.col("n"))).cast("bigint").alias("freq"),
    )


def present_values(df: DataFrame, column: str) -> DataFrame:
    """One column ``x``: the column's values that are neither null nor NaN, as double."""
    v = _present_value(df, column)
    return df.select(v.alias("x")).where(F.col("x").isNotNull())


def value_summary(values: DataFrame) -> dict:
    """One-row summary of ``x``: n, lo, hi, s (sample std); the only thing brought to the driver."""
    row = values.agg(
        F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.stddev_samp("x").alias("s")
    ).first()
    return row.asDict()


def equal_width_histogram(values: DataFrame, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the last bin is closed; empty bins kept.

    A constant column uses [v - 0.5, v + 0.5].  Bin numbers are corrected for
    floating-point rounding so every value lands in the bin whose edges hold it.
    """
    spark = values.sparkSession
    s = value_summary(values)
    n, lo, hi = s["n"], s["lo"], s["hi"]
    if not n:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    x = F.col("x")
    i0 = F.least(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
    i1 = F.when(x < F.lit(lo) + i0 * F.lit(w), i0 - 1).otherwise(i0)
    i2 = F.when((i1 < bins - 1) & (x >= F.lit(lo) + (i1 + 1) * F.lit(w)), i1 + 1).otherwise(i1)
    counts = values.select(i2.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return (
        edges.join(counts, "bin", "left")
        .select(
            b,
            (F.lit(lo) + b * F.lit(w)).alias("lo"),
            F.when(b == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (b + 1) * F.lit(w)).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def _grid_density(weighted: DataFrame, lo: float, hi: float, n: int, h: float, points: int, bins: int) -> DataFrame:
    """Gaussian KDE on ``points`` grid points from weighted support values (``x``, ``w``).

    Each support value contributes to every grid point; the per-task partial
    sums leave at most ``points`` rows per task before the shuffle.
    """
    step = (hi - lo) / (points - 1)
    norm = n * h * math.sqrt(2 * math.pi)
    j = F.col("j")
    gx = F.lit(lo) + j * F.lit(step)
    contrib = F.col("w") * F.exp(-F.pow((gx - F.col("x")) / F.lit(h), 2) / 2)
    sums = (
        weighted.select("x", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
        .groupBy("j")
        .agg(F.sum(contrib).alias("s"))
    )
    density = F.col("s") / F.lit(norm)
    width = (hi - lo) / bins
    return sums.select(
        j.cast("int").alias("j"),
        (F.lit(lo) + j * F.lit(step)).alias("x"),
        density.alias("density"),
        (density * F.lit(n * width)).alias("scaled"),
    )


def _bandwidth(s: dict) -> float | None:
    n, sd = s["n"], s["s"]
    if not n or n < 2 or not sd:
        return None
    return sd * n ** (-0.2)


def kernel_density(values: DataFrame, points: int = 200, bins: int = 30) -> DataFrame:
    """Exact Gaussian KDE (Scott's bandwidth ``s * n^(-1/5)``) at ``points`` points from min to max.

    Equal values are counted once with their multiplicity, so the work is
    distinct values times grid points.  ``scaled`` overlays a ``bins``-bin histogram.
    """
    spark = values.sparkSession
    s = value_summary(values)
    h = _bandwidth(s)
    if h is None:
        return spark.createDataFrame([], "j int, x double, density double, scaled double")
    weighted = values.groupBy("x").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return _grid_density(weighted, s["lo"], s["hi"], s["n"], h, points, bins)


def binned_kernel_density(values: DataFrame, points: int = 200, bins: int = 30, max_error: float = 0.01) -> DataFrame:
    """Gaussian KDE from linearly binned values, so cost is bounded by the bin count, not distinct values.

    Each value splits its weight between the two nearest nodes of a fine grid of
    spacing ``d``.  Linear binning errs by at most ``d^2 * phi(0) / (8 h^3)`` per
    point, and the largest density is at least ``1 / (range + 6h)``, so
    ``d = sqrt(max_error * 8 h^3 / (phi(0) * (range + 6h)))`` keeps the error
    under ``max_error`` of the peak (halved again for safety).
    """
    spark = values.sparkSession
    s = value_summary(values)
    h = _bandwidth(s)
    if h is None:
        return spark.createDataFrame([], "j int, x double, density double, scaled double")
    lo, hi = s["lo"], s["hi"]
    span = hi - lo
    phi0 = 1 / math.sqrt(2 * math.pi)
    d = 0.5 * math.sqrt(max_error * 8 * h**3 / (phi0 * (span + 6 * h)))
    nodes = max(1, math.ceil(span / d))  # only nodes near a value cost anything
    d = span / nodes if span > 0 else 1.0
    t = (F.col("x") - F.lit(lo)) / F.lit(d)
    k = F.least(F.floor(t), F.lit(nodes - 1)).cast("long")
    frac = t - k
    split = values.select(
        F.explode(F.array(F.struct(k.alias("k"), (1 - frac).alias("w")), F.struct((k + 1).alias("k"), frac.alias("w")))).alias(
            "p"
        )
    ).select("p.*")
    weighted = split.groupBy("k").agg(F.sum("w").alias("w")).select(
        (F.lit(lo) + F.col("k") * F.lit(d)).alias("x"), "w"
    )
    return _grid_density(weighted, lo, hi, s["n"], h, points, bins)


def approx_quantiles(values: DataFrame, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row: n and approximate quantiles (Greenwald-Khanna sketches; rank error about 1/accuracy)."""
    q = F.percentile_approx("x", probabilities, accuracy)
    return values.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", *[F.col("q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(probabilities)]
    )


def row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, all rows, distinct rows (nulls and NaNs equal) and all-missing rows.

    Rows are grouped by a digest of their content, so long texts don't travel;
    repeated rows collapse in each task.
    """
    rows = df.select(row_digest(df).alias("digest"), all_missing(df).alias("empty"))
    groups = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("k"), F.max("empty").alias("empty"))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("empty"), F.col("k")).otherwise(0)), F.lit(0)).cast("bigint").alias("n_all_missing"),
    )
