"""Set most rows that cannot match aside before a join, so that they are not shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The table of marks has at most 2**24 bits in 2**18 rows, whatever is marked in it.
BITS = 24


def _place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << BITS))


def marked(df: DataFrame, column: str, ids: DataFrame, name: str) -> DataFrame:
    """``df`` with a column ``name`` that is false where ``column`` is surely not found in ``ids``.

    Each id marks one bit of a table of fixed size, which is broadcast.  The more ids,
    the more rows are true by chance, and a join must still decide there.
    """
    place = _place(column)
    marks = (
        ids.select(place.alias("_place"))
        .groupBy(F.shiftright("_place", 6).alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(_place & 63))")).alias("_marks"))
    )
    placed = df.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6)).join(F.broadcast(marks), "_word", "left")
    return placed.select(*df.columns, F.expr("coalesce(shiftrightunsigned(_marks, int(_place & 63)) & 1, 0) = 1").alias(name))


def sifted(df: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows that may have a ``column`` found in ``ids``, and rows that surely do not."""
    found = marked(df, column, ids, "_marked")
    return found.where("_marked").select(*df.columns), found.where("not _marked").select(*df.columns)
