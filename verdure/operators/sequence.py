"""Numbering rows within groups without sending a whole group to one task.

A window sorts each of its groups inside one task, so a group that holds a third
of the table would be one huge task. The functions here cut every group into
pieces, compute within the pieces, and add what the group's earlier pieces
contribute: one row per piece. A row's piece is a function of the row's own
values, so every branch of the plan agrees on it, and a repeated task does too.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pieces that unordered groups are cut into.
SLOT_PIECES = 4096


def _join_pieces(rows: DataFrame, per_piece: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the values (columns other than ``keys``) of each row's piece; NULL keys match each other."""
    values = [c for c in per_piece.columns if c not in keys]
    other = per_piece.select(*values, *[F.col(k).alias(f"_of_{i}") for i, k in enumerate(keys)])
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(other[f"_of_{i}"]) for i, k in enumerate(keys)])
    return rows.join(other, same, "left").drop(*[f"_of_{i}" for i in range(len(keys))])


def number_within_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str, piece: Column
) -> DataFrame:
    """Add ``name`` = 1, 2, 3... within each group in ``order`` (ties are numbered in any order).

    ``piece`` must never fall as ``order`` rises within a group: for rows in
    time order, the hour will do. One piece of one group is sorted in one task.
    """
    keys = [*group, "_piece"]
    cut = df.withColumn("_piece", piece)
    local = cut.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    before = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(*keys, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = _join_pieces(local, offsets, keys)
    return numbered.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop("_piece", "_local", "_offset")


def slots_within_groups(df: DataFrame, group: Sequence[str], key: str, name: str) -> DataFrame:
    """Add ``name`` = 0, 1, 2... (long) within each group, in no particular order of ``key``."""
    piece = F.pmod(F.xxhash64(key), F.lit(SLOT_PIECES))
    return number_within_groups(df, group, [key], name, piece).withColumn(name, F.col(name).cast("long") - 1)


def rank_descending(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name`` = 1 + the number of rows with a strictly greater ``value`` (NULLs rank last).

    Rows are first reduced to a histogram (one row per distinct value). Its
    pieces hold values within half a percent of each other, so there are at
    most some ten thousand, whatever the number of rows.
    """
    hist = df.groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    number = F.col("_v").cast("double")
    hist = hist.withColumn("_piece", F.signum(number) * F.floor(200 * F.log1p(F.abs(number))))
    before = Window.partitionBy("_piece").orderBy(F.col("_v").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    local = hist.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    totals = hist.groupBy("_piece").agg(F.sum("_n").alias("_total"))
    earlier = Window.orderBy(F.col("_piece").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_piece", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    ranks = _join_pieces(local, offsets, ["_piece"]).select(
        "_v", (F.col("_before") + F.col("_offset") + 1).cast("int").alias(name)
    )
    return df.join(ranks, df[value].eqNullSafe(ranks["_v"])).drop("_v")


def _added(a: Column, b: Column) -> Column:
    return F.when(a.isNotNull() | b.isNotNull(), F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


_RUNNING = {"max": (F.max, F.greatest), "min": (F.min, F.least), "sum": (F.sum, _added)}


def running_values(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, tuple[str, str]],
    piece: Column,
    following: bool = False,
) -> DataFrame:
    """Add running values over the rows of the same group strictly before (or, with
    ``following``, strictly after) each row in ``order``.

    ``values`` gives each new column's function (``'max'``, ``'min'`` or ``'sum'``) and the column it runs over.
    The same result as windows with a ``rowsBetween`` frame. NULL values are
    ignored; a row with no such neighbours gets NULL. Rows that tie in ``order`` may see
    each other's values, and ``piece`` must never fall as it rises.
    """
    keys = [*group, "_piece"]

    def frame(window):
        return window.rowsBetween(1, Window.unboundedFollowing) if following else window.rowsBetween(Window.unboundedPreceding, -1)

    cut = df.withColumn("_piece", piece)
    inside, between = (frame(Window.partitionBy(*k).orderBy(*o)) for k, o in ((keys, order), (group, ["_piece"])))
    local = cut.withColumns({f"_in_{name}": _RUNNING[fn][0](column).over(inside) for name, (fn, column) in values.items()})
    pieces = cut.groupBy(*keys).agg(*[_RUNNING[fn][0](column).alias(f"_all_{name}") for name, (fn, column) in values.items()])
    offsets = pieces.select(*keys, *[_RUNNING[fn][0](f"_all_{name}").over(between).alias(f"_off_{name}") for name, (fn, _) in values.items()])
    joined = _join_pieces(local, offsets, keys)
    totals = {name: _RUNNING[fn][1](F.col(f"_in_{name}"), F.col(f"_off_{name}")) for name, (fn, _) in values.items()}
    return joined.withColumns(totals).drop("_piece", *[f"_{kind}_{name}" for name in values for kind in ("in", "off")])


def running_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    fn: str,
    name: str,
    piece: Column,
    following: bool = False,
) -> DataFrame:
    """:func:`running_values` for one column."""
    return running_values(df, group, order, {name: (fn, value)}, piece, following)
