"""Landing-to-trusted cleaning: drop all-missing rows, drop exact repeats, lower-case text.

The order matters and is kept on purpose: repeats are removed before the text
is lower-cased, so rows that differ only in letter case both survive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def all_missing(df: DataFrame) -> Column:
    """True for rows whose every column is missing."""
    return reduce(lambda a, b: a & b, [missing(df, n) for n in df.columns])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is null or NaN; '' and blanks are present values."""
    return df.dropna(how="all")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in every column (null equals null, NaN equals NaN).

    Planned as a hash aggregate on all columns with a map-side partial step, so
    a row repeated millions of times collapses before the shuffle.
    """
    return df.dropDuplicates()


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's full content, equal exactly when the rows are equal (nulls equal, NaNs equal).

    It stands for the row where long texts should not travel.  Negative zero is folded
    into zero and timestamps keep microseconds, matching Spark's own equality.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        parts.append(c.alias(f.name))
    text = F.to_json(
        F.struct(*parts),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"},
    )
    return F.sha2(text, 256)


def lowercase_column(df: DataFrame, column: str = "review_text") -> DataFrame:
    """Lower-case one text column if the table has it; everything else is unchanged."""
    if column not in df.columns:
        return df
    return df.withColumn(column, F.lower(F.col(column)))


def clean_table(df: DataFrame, text_column: str = "review_text") -> DataFrame:
    """The trusted form of a landed table: drop all-missing rows, drop repeats, lower-case text."""
    return df.transform(drop_empty_rows).transform(dedup_rows).transform(lowercase_column, text_column)
