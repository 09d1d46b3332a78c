"""Documents whose sets of word shingles are similar, joined by parity sketches.

A sketch has a row of 64-bit cells. Every shingle belongs to one cell and is
XORed into it, so two sketches differ in at most as many cells as the sets
have shingles that only one of them holds. Similar sets differ in few; so
many of their cells are equal, and a join on some cells of each sketch finds
every similar pair. Each set is joined on its rarest cells, so that a passage
many documents share brings together only those that hold little else.
Candidates are verified on the sets themselves.

Groups of similar documents are never expanded into all pairs. Sets that
share a cell are first compared with one of them. Only between groups that
are still apart are others compared, by short bit sketches, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import frugal, shuffles_removed, slices, stored, text_bytes
from verdure.llm.components import connected_components
from verdure.llm.words import mix, shingle_sets, sort_runs
from verdure.session import new_run_folder

PER_CELL = 1.5  #: most shingles a cell gets on average
LEAST_CELLS = 64  #: of a sketch, so that small sets fill enough of them
COUNTER_BITS = 20  #: cells are counted in 2 to the power of this many counters
COUNTER_PARTS = 64  #: the counters are added up in so many parts
BLOCK = 20_000  #: members of a cell that are compared at once
MARKS = 1 << 26  #: bits of the bitmap that marks documents, 8 MB
SKETCH_BITS = 4  #: least bits of a sketch per shingle; with many, hardly any two shingles meet in one


class ParitySketches:
    """Sketches for sets with an intersection of at least ``similarity`` times their union."""

    def __init__(self, similarity: float):
        self.similarity = similarity

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Most shingles in only one of two similar sets of sizes a and b."""
        return np.floor((a + b) * ((1 - self.similarity) / (1 + self.similarity)) + 1e-9).astype(np.int64)

    def cells(self, shingles: np.ndarray, sizes: np.ndarray, rarity: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Join keys, the set of each key, and per set the number of keys it shares with every similar set.

        Sizes are banded by powers of four, and a band's sketches have equal
        length; a set that can be similar to larger ones in the next band is
        sketched for both. Of a sketch's filled cells, taken from the rarest by
        ``rarity`` (see ``cell_rarity``), those are kept that similar sets must
        share; without ``rarity``, all. The order depends on nothing but the cell, so that
        the first cells of similar sets overlap. A set with too few filled cells
        also gets a key common to all such sets of its band.
        """
        n = len(sizes)
        band = np.floor(np.log2(np.maximum(sizes, 1)) / 2 + 1e-9).astype(np.int64)
        reach = np.floor(np.log2(np.maximum(sizes / self.similarity, 1)) / 2 + 1e-9).astype(np.int64)
        apart = self.apart(sizes, sizes / self.similarity)
        spare = 1 + (sizes * self.similarity).astype(np.int64) // 32
        least = 1 + (sizes * self.similarity**2).astype(np.int64) // 32  # what the smallest similar set can spare
        need = np.full(n, np.iinfo(np.int64).max)
        out_keys, out_sets = [], []
        owner = np.repeat(np.arange(n), sizes)
        for level, some in ((band, apart > 0), (reach, (apart > 0) & (reach > band))):
            use = some[owner]
            hashes, of = shingles[use], owner[use]
            if not len(hashes):
                continue
            length = np.maximum(np.ceil(4.0 ** (level + 1) / PER_CELL), LEAST_CELLS).astype(np.uint64)
            # hashes are sorted within a set, so the cells taken from their high bits are too
            cell = ((hashes >> np.uint64(32)) * length[of]) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]) | (of[1:] != of[:-1])))
            value, cell, of = np.bitwise_xor.reduceat(mix(hashes), first), cell[first], of[first]
            filled = value != 0
            key = mix(value[filled] ^ mix(cell[filled] * np.uint64(64) + level[of[filled]].astype(np.uint64)))
            of = of[filled]
            count = np.bincount(of, minlength=n)
            if rarity is not None:
                key = (rarity[_counter(key)].astype(np.uint64) << np.uint64(56)) | (key >> np.uint64(8))
                sort_runs(key, count)
                rank = np.arange(len(of)) - (np.cumsum(count) - count)[of]
                keep = rank < (apart + spare)[of]
                key, of = key[keep], of[keep]
            out_keys.append(key)
            out_sets.append(of)
            sparse = np.flatnonzero(some & (count <= apart))
            out_keys.append(mix(level[sparse].astype(np.uint64) + np.uint64(1 << 40)))
            out_sets.append(sparse)
            need = np.where(some, np.minimum(need, np.clip(count - apart, 1, least)), need)
        empty = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        return np.concatenate(out_keys or empty[0]), np.concatenate(out_sets or empty[1]), need


def _counter(key: np.ndarray) -> np.ndarray:
    return (key >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def cell_rarity(counts: DataFrame) -> np.ndarray:
    """How common the cells of each counter are, from 0 to 255 on a logarithmic scale.

    ``counts`` has parts of the counters from many tasks: ``part`` and ``counts``. The result
    has a byte per counter, however large the corpus.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, some in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(some, np.uint32).astype(np.int64)
        levels = [np.minimum(4 * np.log2(1 + n), 255).astype(np.uint8).tobytes() for n in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    rarity = np.zeros((COUNTER_PARTS, (1 << COUNTER_BITS) // COUNTER_PARTS), np.uint8)
    for part, levels in counts.repartition("part").mapInArrow(add, "part int, levels binary").collect():
        rarity[part] = np.frombuffer(levels, np.uint8)
    return rarity.ravel()


def bit_sketch(shingles: np.ndarray) -> bytes:
    """A bit for each shingle, XORed into ``SKETCH_BITS`` to twice as many times their number."""
    size = max(64, SKETCH_BITS << int(len(shingles) - 1).bit_length())
    odd = np.bincount((mix(shingles) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """A sketch (rows of 64-bit words) shortened to ``words``, which is the sketch of that length."""
    while sketch.shape[-1] > words:
        half = sketch.shape[-1] // 2
        sketch = sketch[..., :half] ^ sketch[..., half:]
    return sketch


def _signature(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set; sets with the same digest count as equal."""
    sums = np.zeros(len(sizes), np.uint64)
    some = sizes > 0
    if some.any():
        with np.errstate(over="ignore"):
            sums[some] = np.add.reduceat(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), (np.cumsum(sizes) - sizes)[some])
    return mix(sums ^ sizes.astype(np.uint64)).view(np.int64)


def _fresh(ids: np.ndarray, state: dict) -> np.ndarray:
    """Which sets the task meets for the first time, as long as it can remember them."""
    seen = state.setdefault("seen", set())
    if len(seen) > 1 << 20:
        seen.clear()
    return np.array([not (i in seen or seen.add(i)) for i in ids.tolist()], bool)


def _map_sets(docs: DataFrame, width: int, make, schema: str, extra: tuple[str, ...] = (), finish=None) -> DataFrame:
    """Apply ``make(shingles, sizes, batch, state)`` to the shingle sets of ``text``, and ``finish(state)`` to a task's state."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict = {}
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, sizes = shingle_sets(*text_bytes(part.column("text")), width)
                columns = make(shingles, sizes, part, state)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
        if finish and state:
            columns = finish(state)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.select("text", *extra).mapInArrow(frugal(run), schema)


def similar_documents(docs: DataFrame, similarity: float = 0.75, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Documents are linked if their sets of distinct ``width``-word shingles (A-Z
    in lower case; with fewer words, the whole sequence) have an intersection of
    at least ``similarity`` times the union. Null, empty and blank texts have no shingles and
    no links. Repeated rows are linked like copies. A row without an id is reported, and its group named by the others' ids.
    """
    sketches = ParitySketches(similarity)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))

    fields = {"doc_id": pa.int64(), "text_hash": pa.int64(), "n_shingles": pa.int64(), "need": pa.int64(), "set_id": pa.int64(), "part": pa.int32(), "counts": pa.binary()}

    def rows(n: int, **columns) -> dict:
        return {name: columns[name] if name in columns else pa.nulls(n, kind) for name, kind in fields.items()}

    def describe(shingles, sizes, part, state):
        ids = _signature(shingles, sizes)
        found, of, need = sketches.cells(shingles, sizes)
        counts = np.bincount(_counter(found[_fresh(ids, state)[of]]), minlength=1 << COUNTER_BITS)
        state["counts"] = state.get("counts", 0) + counts
        return rows(
            len(sizes), doc_id=part.column("doc_id"), text_hash=part.column("text_hash"), n_shingles=pa.array(sizes), need=pa.array(need),
            set_id=pa.array(ids),
        )

    def count(state):
        parts = np.minimum(state["counts"], 2**32 - 1).astype(np.uint32).reshape(COUNTER_PARTS, -1)
        return rows(COUNTER_PARTS, part=pa.array(np.arange(COUNTER_PARTS, dtype=np.int32)), counts=pa.array([p.tobytes() for p in parts], pa.binary()))

    schema = "doc_id long, text_hash long, n_shingles long, need long, set_id long, part int, counts binary"
    described = stored(_map_sets(docs, width, describe, schema, ("doc_id", "text_hash"), count), "shingle-sets")
    rarity = cell_rarity(described.where("part is not null").select("part", "counts"))
    described = described.where("part is null").drop("part", "counts")

    def keys(shingles, sizes, part, state):
        ids = _signature(shingles, sizes)
        found, of, _ = sketches.cells(shingles, sizes, rarity)
        keep = _fresh(ids, state)[of]
        return {"key": pa.array(found[keep].view(np.int64)), "set_id": pa.array(ids[of[keep]])}

    sets = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("text_hash", "doc_id")).alias("text"), F.first("n_shingles").alias("size"), F.first("need").alias("need")
    )
    cells = _map_sets(docs, width, keys, "key long, set_id long").repartition("key").sortWithinPartitions("key", "set_id")
    shared = stored(cells.mapInArrow(_shared_cells, "key long, set_id long"), "shared-cells")

    # a set that shares fewer cells than any similar pair must has no links
    likely = shared.groupBy("set_id").agg(F.count(F.lit(1)).alias("cells")).join(sets, "set_id").where("cells >= need").drop("cells", "need")
    likely = stored(likely.select("set_id", "size", "text.*"), "similar-sets")
    shared = _telling_cells(shared, likely)

    def members(shingles, sizes, part, state):
        whole = np.split(shingles, np.cumsum(sizes)[:-1])
        return {
            "set_id": pa.array(_signature(shingles, sizes)), "size": pa.array(sizes),
            "bits": pa.array([bit_sketch(s) for s in whole], pa.binary()), "shingles": pa.array([s.tobytes() for s in whole], pa.binary()),
        }

    # one document's text stands for all with the same set
    found = _map_sets(_marked(docs, likely), width, members, "set_id long, size long, bits binary, shingles binary")
    described_sets = _by_set(found)
    contents, brief = described_sets.select("set_id", "shingles"), described_sets.select("set_id", "size", "bits")

    near = F.least("size", "other_size") >= similarity * F.greatest("size", "other_size") - 1e-6
    hubs = brief.toDF("hub", "other_size", "other_bits")
    spokes = shared.where("set_id <> hub").select("set_id", "hub").distinct().join(brief, "set_id").join(hubs, "hub").where(near)
    spokes = spokes.mapInArrow(_possible(sketches), "a long, b long")
    links = _verified(spokes, contents, similarity)
    groups = connected_components(links)

    # Sets that share a cell but are in different groups yet: each is first
    # compared with the one that looks nearest, which joins most groups; then all others are.
    for nearest in (True, False):
        pairs = _open_pairs(shared, brief, groups, sketches, nearest)
        links = links.unionByName(_verified(pairs.select("a", "b").distinct(), contents, similarity))
        groups = connected_components(links)
        shared = shared.join(pairs.select("key").distinct(), "key", "left_semi")  # other cells have no possible link

    group = F.coalesce("component", "set_id").alias("component")
    groups = groups.withColumnRenamed("id", "set_id")
    of_doc = described.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").select("doc_id", "n_shingles", group)
    names = of_doc.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = of_doc.join(names, "component", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "n_shingles", own.alias("component_id"))


def _marked(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents that are in ``chosen``, by ``text_hash`` and ``doc_id``, and few others.

    The chosen ones are marked in a bitmap of ``MARKS`` bits, which every task gets, so that no text is moved to find them.
    """
    mark = F.pmod(F.xxhash64("text_hash", "doc_id"), F.lit(MARKS)) + 1  # bitmaps count from 1
    place = F.bitmap_bit_position("mark").cast("int")
    bitmaps = chosen.select(mark.alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(F.bitmap_construct_agg(place.cast("long")).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    rows = docs.withColumn("mark", mark).withColumn("bucket", F.bitmap_bucket_number("mark"))
    return rows.join(F.broadcast(bitmaps), "bucket").where(F.getbit(byte, place % 8) == 1).select(docs.columns)


def _by_set(found: DataFrame) -> DataFrame:
    """The sets' contents, each set once, stored in buckets by ``set_id``: the joins that follow then move the pairs, not the sets."""
    spark = found.sparkSession
    buckets, location = int(spark.conf.get("spark.sql.shuffle.partitions")), new_run_folder(spark, "set-contents")
    name = "set_contents_" + location.rpartition("-")[2]
    once = found.repartition(buckets, "set_id").dropDuplicates(["set_id"])
    with shuffles_removed(spark):
        once.write.bucketBy(buckets, "set_id").option("path", location).saveAsTable(name, format="parquet")
    return spark.table(name)


def _telling_cells(shared: DataFrame, likely: DataFrame) -> DataFrame:
    """Of the cells that the same likely sets share, one, with the first of these sets as ``hub``.

    Similar sets have most cells in common; further cells with the same sets would bring the same pairs.
    """
    members = shared.join(likely.select("set_id"), "set_id", "left_semi")
    digests = [F.bit_xor(F.xxhash64("set_id", F.lit(seed))).alias(f"digest_{seed}") for seed in (0, 1)]
    cells = members.groupBy("key").agg(F.min("set_id").alias("hub"), F.count(F.lit(1)).alias("sets"), *digests).where("sets > 1")
    chosen = cells.groupBy("hub", "sets", "digest_0", "digest_1").agg(F.min("key").alias("key")).select("key", "hub")
    return stored(members.join(chosen, "key"), "telling-cells")


def _open_pairs(shared: DataFrame, brief: DataFrame, groups: DataFrame, sketches: ParitySketches, nearest: bool) -> DataFrame:
    """Possible links between sets of different groups that share a cell; cells with many sets are compared in blocks."""
    members = shared.select("key", "set_id").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    members = members.select("key", "set_id", F.coalesce("component", "set_id").alias("component"))
    cells = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"))
    cells = cells.where("low <> high").select("key", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    rows = members.join(cells, "key").join(brief, "set_id").withColumn("mine", mine)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "set_id", "component", "size", "bits")
    dealt = rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "size")
    return stored(dealt.mapInArrow(_across(sketches, nearest), "key long, a long, b long"), "open-pairs")


def _shared_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and set, those whose key several sets have, once each."""
    key, of, sent = np.zeros(0, np.int64), np.zeros(0, np.int64), False  # the last row, and whether it went out
    for batch in batches:
        key, of = (np.append(old, batch.column(c).to_numpy()) for old, c in ((key, "key"), (of, "set_id")))
        new = np.append(True, (key[1:] != key[:-1]) | (of[1:] != of[:-1])) if len(key) else np.zeros(0, bool)
        key, of = key[new], of[new]
        if not len(key):
            continue
        same = key[1:] == key[:-1]
        many = np.append(False, same) | np.append(same, False)
        last = bool(many[-1]) or (sent and len(key) == 1)
        many[0] &= not sent
        yield pa.RecordBatch.from_arrays([pa.array(key[many]), pa.array(of[many])], ["key", "set_id"])
        key, of, sent = key[-1:], of[-1:], last


def _words(bits: bytes) -> np.ndarray:
    return np.frombuffer(bits, np.uint64)


def _possible(sketches: ParitySketches):
    """Pairs whose bit sketches do not rule a link out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, others = (batch.column(c).to_numpy() for c in ("size", "other_size"))
            most, keep = sketches.apart(sizes, others), np.zeros(len(sizes), bool)
            for k, (a, b) in enumerate(zip(batch.column("bits").to_pylist(), batch.column("other_bits").to_pylist())):
                a, b = _words(a), _words(b)
                n = min(len(a), len(b))
                keep[k] = np.bitwise_count(fold(a, n) ^ fold(b, n)).sum() <= most[k]
            yield pa.RecordBatch.from_arrays([pa.array(batch.column(c).to_numpy()[keep]) for c in ("set_id", "hub")], ["a", "b"])

    return run


def _across(sketches: ParitySketches, nearest: bool):
    """Possible links between sets of different groups in each block, whose rows come
    sorted by size: all of them, or for each set the one with the nearest sketch."""

    def compare(ids: np.ndarray, groups: np.ndarray, sizes: np.ndarray, bits: list[np.ndarray]) -> np.ndarray:
        ends = np.searchsorted(sizes, sizes / sketches.similarity + 1e-6, "right")
        gap, partner, found, table = np.full(len(ids), np.inf), np.full(len(ids), -1), [], None
        for k in range(len(ids) - 1):
            rest = np.flatnonzero(groups[k + 1 : ends[k]] != groups[k]) + k + 1
            if not len(rest):
                continue
            if table is None or table.shape[1] != len(bits[k]):  # sketches never get shorter with size
                table = np.stack([fold(b, len(bits[k])) if len(b) >= len(bits[k]) else bits[k] for b in bits])
            differ = np.bitwise_count(table[rest] ^ bits[k]).sum(1)
            most = sketches.apart(sizes[k], sizes[rest])
            near = differ <= most
            if not near.any():
                continue
            rest, far = rest[near], differ[near] / most[near]
            if nearest:
                closer = rest[far < gap[rest]]
                partner[closer], gap[closer] = k, far[far < gap[rest]]
                if far.min() < gap[k]:
                    partner[k], gap[k] = rest[far.argmin()], far.min()
            else:
                found.append(np.stack([np.full(len(rest), k), rest]))
        if nearest:
            found = [np.stack([np.flatnonzero(partner >= 0), partner[partner >= 0]])]
        return ids[np.concatenate(found, 1)] if found else np.zeros((2, 0), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches, ("key", "i", "j")):
            ids, groups, sizes = (block.column(c).to_numpy() for c in ("set_id", "component", "size"))
            if len(ids) > 1:
                pairs = np.sort(compare(ids, groups, sizes, [_words(b) for b in block.column("bits").to_pylist()]), 0)
                if pairs.shape[1]:
                    a, b = np.unique(pairs, axis=1)
                    key = np.full(len(a), block.column("key")[0].as_py())
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(a), pa.array(b)], ["key", "a", "b"])

    return run


def _runs(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys, as one table each."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], 0)) + 1
        for a, b in zip([0, *change], [*change, batch.num_rows]):
            own = tuple(int(c[a]) for c in columns)
            if own != current and held:
                yield pa.Table.from_batches(held)
                held = []
            current = own
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _verified(pairs: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets are similar, by their shingles.

    Each side's shingles are fetched by itself and meet under the pair, so a set in many pairs loads no single task.
    """
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("own").to_pylist(), batch.column("others").to_pylist()):
                a, b = _words(a), _words(b)
                common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            keep = np.array(keep, bool)
            yield pa.RecordBatch.from_arrays([pa.array(batch.column(c).to_numpy()[keep]) for c in ("a", "b")], ["a", "b"])

    pairs = stored(pairs, "candidates")  # a table's size is known, so that few pairs are broadcast instead of moving all sets
    both = pairs.join(contents.toDF("a", "own"), "a").join(pairs.join(contents.toDF("b", "others"), "b"), ["a", "b"])
    return stored(both.select("a", "b", "own", "others").mapInArrow(run, "a long, b long"), "links")
