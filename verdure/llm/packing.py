"""Packing documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import frugal, slices, stored
from verdure.llm.pieces import KNOWN_PIECES, text_encoder

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
    known_pieces: int = KNOWN_PIECES,
) -> DataFrame:
    """Each document's tokens, with ``end_id`` after them, as pieces of at most ``capacity``.

    Only a longer document is cut, into full pieces; its first piece takes the
    rest. A null text counts as empty: one piece with the end token alone.
    Each task remembers the ids of about ``known_pieces`` words; fewer need less memory and more time.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer_path, known_pieces), np.array([end_id], np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = encode(part.column("text"))
                rows = []
                for k, doc_id in enumerate(part.column("id").to_pylist()):
                    own = np.concatenate([ids[bounds[k] : bounds[k + 1]], end])
                    at = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    rows += [(doc_id, i, a, b - a, zlib.crc32(own[a:b])) for i, (a, b) in enumerate(zip(at, at[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )
        encode.forget()  # Spark keeps the worker, and deals later tasks to all that it has

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(frugal(cut), PIECE)


def lower_bound(counts: np.ndarray) -> int:
    """Fewest bins that items can need; ``counts[n]`` items have length n, and the
    last index is the capacity.

    For each t up to half the capacity, this dual feasible function keeps
    the bound valid: items longer than capacity - t count as whole bins, those
    shorter than t count nothing, others their length. The best t gives the bound.
    """
    capacity = len(counts) - 1
    mass = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    items = np.concatenate([[0], np.cumsum(counts)])
    t = np.arange(capacity // 2 + 1)
    large = items[-1] - items[capacity - t + 1]
    total = large * capacity + mass[capacity - t + 1] - mass[t]
    return int(-(-total.max() // capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each item, longest first into the fullest bin with room; the number of bins."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    some, n = 0, 0  # bit f of some is set if a bin has f free
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = some >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = free[room].pop()
            if not free[room]:
                some ^= 1 << room
        else:
            room, bin_, n = capacity, n, n + 1
        bins[i], offsets[i] = bin_, capacity - room
        if left := room - length:
            free[left].append(bin_)
            some |= 1 << left
    return bins, offsets, n


def pack(pieces: DataFrame, capacity: int, group_size: int = 250_000, rounds: int = 5) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Partitions of about ``group_size`` pieces are packed by best-fit decreasing.
    A lower bound from dual feasible functions then certifies the number of
    bins. While there is a gap, the partitions' bins that are not full are
    exchanged: whole bins of different partitions meet, their pieces are packed
    anew, and the new packing stays where it needs fewer bins. Every piece is
    packed, full bins never move again, and each exchange handles fewer pieces.
    No pieces give an empty result.
    """
    own = pieces.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)

    def repack(round_: int):
        def run(held: pa.Table) -> pa.Table:
            lengths = held.column("length").to_numpy().astype(np.int64)
            bins, offsets, n = best_fit_decreasing(lengths, capacity)
            ids = (round_ << 56) + (held.column("_group")[0].as_py() << 32) + bins
            if round_ and n >= len(np.unique(old := held.column("sequence_id").to_numpy())):
                ids, offsets = old, held.column("offset").to_numpy()
            _, which = np.unique(ids, return_inverse=True)
            left = capacity - np.bincount(which, lengths).astype(np.int64)[which]
            packed = held.select(own)
            for name, values in (("sequence_id", ids), ("offset", offsets), ("_free", left)):
                packed = packed.append_column(name, pa.array(values, pa.int64()))
            return packed

        return run

    pool = pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    key, before, done = F.xxhash64(*own), None, []
    for round_ in range(rounds):
        counts = np.zeros(capacity + 1, np.int64)
        for length, n in pool.groupBy("length").count().collect():  # a row per length
            counts[length] = n
        groups = max(1, -(-int(counts.sum()) // group_size))
        dealt = pool.withColumn("_group", F.pmod(key, F.lit(groups)))
        packed = stored(
            dealt.groupBy("_group").applyInArrow(repack(round_), f"{fields}, sequence_id long, offset long, _free long"), "packing"
        )
        bins = packed.select("sequence_id").distinct().count()
        if bins in (lower_bound(counts), before) or round_ == rounds - 1:
            done.append(packed)
            break
        done.append(packed.where("_free = 0"))
        pool = packed.where("_free > 0").drop("_free")
        before = pool.select("sequence_id").distinct().count()
        key = F.xxhash64("sequence_id", F.lit(round_))  # a bin's pieces stay together
    return reduce(DataFrame.unionByName, done).select(*own, "sequence_id", "offset")
