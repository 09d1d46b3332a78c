"""Stored tables that are replaced by switching to a new version.

Parquet cannot be overwritten while it is being read, and a failed overwrite
would lose the table. A :class:`VersionedTable` therefore writes each new state
to a folder of its own, and only then records it as version ``n`` in a small
commit log (``<root>/_commits``), itself a Parquet table appended to by Spark.
Readers take the highest committed version, so a stop part-way through a write
leaves the previous version current and a rerun simply writes version ``n``.

A table with keys is split into parts by a hash of them, or by a column's values. A version that changes
some rows writes their parts only; the log says in which folder each part lies.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Parts of a table with keys. Choose so many that one is written in a few tasks.
PARTS = 16
PART = "stored_part"
HASH = "murmur3"
#: Hashed ids are half of most tables; this codec halves them, faster ones can't.
COMPRESSION = "zstd"
LOG = (
    "version int, folder string, committed_at timestamp_ntz, mark timestamp_ntz, "
    "schema string, n_parts int, parts map<string, string>, sources map<string, int>, hashed_by string"
)


def exists(spark: SparkSession, location: str) -> bool:
    """Whether a Parquet table exists at ``location``."""
    try:
        spark.read.parquet(location)
        return True
    except AnalysisException:
        return False


class ConcurrentCommit(RuntimeError):
    """Another process committed a version that this one's rows were not built from."""


class SchemaMismatch(ValueError):
    """A batch's columns differ from its target's."""


def require_same_columns(target: DataFrame, batch: DataFrame) -> None:
    """Fail before any write if the two tables' columns (names and types) differ."""
    t = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    b = [(f.name, f.dataType.simpleString()) for f in batch.schema.fields]
    if t != b:
        raise SchemaMismatch(f"batch columns {b} differ from target columns {t}")


@dataclass(frozen=True)
class State:
    """One row of a table's commit log. ``parts`` names the folder of each part with rows, if the table is split."""

    version: int | None = None
    folder: str | None = None
    mark: dt.datetime | None = None
    schema: str | None = None
    n_parts: int | None = None
    parts: Mapping[str, str] | None = None
    sources: Mapping[str, int] = field(default_factory=dict)
    hashed_by: str | None = None  # None: xxhash64


class VersionedTable:
    """A table at ``root`` whose states are immutable, numbered versions.

    With ``keys``, it is split into ``parts`` (kept from the first version on), with ``split_by`` into one part for
    each value of that column, and :meth:`update` rewrites only some of them.

    Rows of a part are brought together before they are written, so that it has few files. That shuffles all rows once more. With
    ``gather=False`` every task writes the parts it has rows of: for large tables whose rows come out of a shuffle by the keys.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str] = (), parts: int = PARTS, split_by: str | None = None, gather: bool = True
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys, self.n_parts, self.split_by, self.gather = list(keys), parts, split_by, gather
        # the last committed row of the log as this process knows it; the log
        # is read once, then before each commit
        self._state: State | None = None

    def _load_state(self) -> State:
        if self._state is None:
            self._state = self._read_log()
        return self._state

    def _read_log(self, version: int | None = None) -> State:
        if not exists(self.spark, self._log):
            return State()
        log = self.spark.read.schema(LOG).parquet(self._log)
        if version is not None:
            log = log.where(F.col("version") == version)
        row = log.orderBy(F.desc("version")).drop("committed_at").first()
        return State() if row is None else State(**{**row.asDict(), "sources": row["sources"] or {}})

    def refresh(self) -> None:
        """Forget the cached state (another process may have committed)."""
        self._state = None

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def version(self) -> int | None:
        """The current committed version, or None for a table never written."""
        return self._load_state().version

    def current(self) -> DataFrame | None:
        """The current state, or None."""
        return self._rows(self._load_state())

    def at(self, version: int | None) -> DataFrame | None:
        """The table as it was at ``version``, or None."""
        return None if version is None else self._rows(self._read_log(version))

    def _rows(self, state: State, parts: Iterable[str] | None = None) -> DataFrame | None:
        if state.folder is None:
            return None
        reader = self.spark.read if state.schema is None else self.spark.read.schema(StructType.fromJson(json.loads(state.schema)))
        if state.parts is None:
            return reader.parquet(f"{self.root}/{state.folder}")
        chosen = state.parts if parts is None else [p for p in parts if p in state.parts]
        paths = [f"{self.root}/{state.parts[p]}/{PART}={p}" for p in chosen]
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], StructType.fromJson(json.loads(state.schema)))

    def mark(self) -> dt.datetime | None:
        """The load mark recorded with the current version (how far its inputs were read)."""
        return self._load_state().mark

    def sources(self) -> Mapping[str, int]:
        """The versions of other tables that the current version was made from, as recorded with it."""
        return self._load_state().sources

    def parts(self) -> Mapping[str, str] | None:
        """The folder of each part with rows, or None for a table that is not split."""
        return self._load_state().parts

    def _part(self) -> Column:
        if self.split_by:
            return F.col(self.split_by).cast("string")
        # shuffles deal rows by the same hash, so a task after one has rows of few parts
        hashed = F.hash(*self.keys) if self._hashed_by() else F.xxhash64(*self.keys)
        return F.pmod(hashed, F.lit(self._load_state().n_parts or self.n_parts)).cast("string")

    def _hashed_by(self) -> str | None:
        """The hash that a stored table was split by stays; new tables take Spark's own."""
        state = self._load_state()
        return HASH if state.version is None else state.hashed_by

    def commit(self, df: DataFrame, mark: dt.datetime | None = None, sources: Mapping[str, int] | None = None) -> DataFrame:
        """Write ``df`` as the whole next version, record it (with an optional load mark), return the stored rows.

        Every write has a folder of its own, so it can't touch another version's
        files. If another process has committed since this table was read,
        ``df`` may lack its rows: that raises :class:`ConcurrentCommit`.
        """
        self._write(df, {} if self.keys or self.split_by else None, mark, sources)
        return self.current()

    def update(
        self,
        touched: DataFrame,
        make: Callable[[DataFrame], DataFrame],
        mark: dt.datetime | None = None,
        sources: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """:meth:`rewrite`, and return the stored rows."""
        self.rewrite(touched, make, mark, sources)
        return self.current()

    def rewrite(
        self,
        touched: DataFrame,
        make: Callable[[DataFrame], DataFrame],
        mark: dt.datetime | None = None,
        sources: Mapping[str, int] | None = None,
    ) -> None:
        """Write a version in which only rows with the keys (or the value to split by) in ``touched`` differ.

        ``make`` gets the stored rows of all parts that hold such rows (a table that is not split
        is one part) and returns what these parts hold from now on. Nothing touched, no new version.
        """
        state = self._load_state()
        if state.parts is None:
            if not touched.isEmpty():
                self._write(make(self.current()), None, mark, sources)
            return
        # a row per part at most
        chosen = [r["part"] for r in touched.select(self._part().alias("part")).distinct().collect()]
        if chosen:
            kept = {part: folder for part, folder in state.parts.items() if part not in chosen}
            self._write(make(self._rows(state, chosen)), kept, mark, sources)

    def _write(self, df: DataFrame, parts: Mapping[str, str] | None, mark: dt.datetime | None, sources: Mapping[str, int] | None) -> None:
        v = (self.version() or 0) + 1
        folder = f"v={v:06d}-{uuid.uuid4().hex[:8]}"
        if parts is None:
            df.write.option("compression", COMPRESSION).parquet(f"{self.root}/{folder}")
        else:
            split = df.withColumn(PART, self._part())
            if self.gather:  # rows of a part meet in few tasks, more of them for a large part
                split = split.hint("rebalance", F.col(PART))
            split.write.option("compression", COMPRESSION).partitionBy(PART).parquet(f"{self.root}/{folder}")
            files = self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}").inputFiles()
            parts = dict(parts) | {found[1]: folder for f in files if (found := re.search(rf"/{PART}=([^/]+)/", f))}
        if (now := self._read_log().version or 0) >= v:
            raise ConcurrentCommit(f"{self.root} is at version {now}; version {v} was built from an earlier one")
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        n_parts = self._load_state().n_parts or self.n_parts
        state = State(v, folder, mark, df.schema.json(), n_parts, parts, dict(sources or {}), self._hashed_by())
        row = (v, folder, stamp, mark, state.schema, n_parts, parts, state.sources, state.hashed_by)
        self.spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(self._log)
        self._state = state
