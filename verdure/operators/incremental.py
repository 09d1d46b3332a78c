"""Incremental loading: rows past a high-water mark, merged by key or appended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.functions import utc_wall_clock
from verdure.sources.store import require_same_columns


def high_water_mark(target: DataFrame, col: str) -> Column:
    """The target's greatest ``col`` as a scalar subquery (NULL for an empty target)."""
    return target.agg(F.max(col)).scalar()


def after_mark(source: DataFrame, source_col: str, mark: Column | None) -> DataFrame:
    """Rows strictly newer than ``mark``, compared as UTC wall-clock times.

    ``source_col`` is a zoned load time; the mark is a UTC wall-clock time, so
    both sides are on one clock. No mark (no target, or an empty one) means
    every row is new; a row exactly at the mark is not.
    """
    if mark is None:
        return source
    return source.where(mark.isNull() | (utc_wall_clock(source_col) > mark))


def rows_after_watermark(source: DataFrame, target: DataFrame | None, source_col: str, target_col: str) -> DataFrame:
    """Rows of ``source`` loaded after the latest ``target_col`` of ``target``."""
    return after_mark(source, source_col, None if target is None else high_water_mark(target, target_col))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key appears in ``batch`` and add the rest.

    Fails before anything is written if the batch's columns differ from the
    target's. The keys that both have are found first, from the keys alone: mostly they are
    few, so that the target's rows need no shuffle.
    """
    require_same_columns(target, batch)
    keys = list(keys)
    replaced = batch.select(*keys).join(target.select(*keys), keys, "left_semi").distinct()
    kept = target.join(replaced, keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch)


def replace_groups(target: DataFrame, fresh: DataFrame, touched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the target rows of touched keys and add their freshly computed rows.

    A touched key whose recomputation yields nothing disappears, as it would in
    a full rebuild.
    """
    require_same_columns(target, fresh)
    keys = list(keys)
    kept = target.join(touched.select(*keys).distinct(), keys, "left_anti").select(*target.columns)
    return kept.unionByName(fresh.select(*target.columns))


def new_rows(current: DataFrame, loaded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key the ``loaded`` copy lacks (row order never matters)."""
    keys = list(keys)
    return current.join(loaded.select(*keys).distinct(), keys, "left_anti")


def drop_empty_rows(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Drop rows that are entirely NULL, then rows with a NULL id."""
    return df.na.drop(how="all").na.drop(how="any", subset=list(id_cols))


def table_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Whole-row difference keeping multiplicity: each row of ``left`` appears
    max(0, count in left - count in right) times. NULL equals NULL; row order is irrelevant."""
    return left.exceptAll(right.select(*left.columns))
