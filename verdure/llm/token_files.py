"""Binary files of token ids whose documents can be read one by one.

A file is a row of independent zstandard frames and a seek table. Each frame
holds whole documents: their number (int64), ids (int64), token counts (int64)
and all their tokens (uint32), little-endian. The table names each frame's
place, size, CRC-32 (of the compressed bytes), first and last document id and
token count; the file's last 16 bytes are the number of frames and a magic
number. A reader fetches the table, then only the frames it needs.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdure.llm.common import slices, stored
from verdure.llm.pieces import text_encoder
from verdure.session import new_run_folder

MAGIC = 0x31534B4F54
FRAME = np.dtype([(n, "<i8") for n in ("start", "size", "crc32", "first_id", "last_id", "documents", "tokens")])
#: Stands for a null document id.
NO_ID = np.iinfo(np.int64).min


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class TokenFileWriter:
    """Writes documents, which must come in ascending id order."""

    def __init__(self, path: str, frame_tokens: int = 1 << 18):
        system, place = _open(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        self.out, self.frame_tokens, self.table, self.at = system.open_output_stream(place, compression=None), frame_tokens, [], 0
        self.ids, self.parts, self.waiting = [], [], 0
        self.zstd = zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int, tokens: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.parts.append(tokens)
        self.waiting += len(tokens)
        if self.waiting >= self.frame_tokens:
            self._flush()

    def _flush(self) -> None:
        if not self.ids:
            return
        head = np.concatenate([[len(self.ids)], self.ids, [len(p) for p in self.parts]]).astype("<i8")
        data = self.zstd.compress(head.tobytes() + np.concatenate(self.parts).astype("<u4").tobytes())
        self.out.write(data)
        self.table.append((self.at, len(data), zlib.crc32(data), self.ids[0], self.ids[-1], len(self.ids), self.waiting))
        self.at += len(data)
        self.ids, self.parts, self.waiting = [], [], 0

    def close(self) -> np.ndarray:
        """Finish the file; returns its seek table."""
        self._flush()
        table = np.array(self.table, FRAME)
        self.out.write(table.tobytes() + np.array([len(table), MAGIC], "<i8").tobytes())
        self.out.close()
        return table


def read_token_file(path: str, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(document id, tokens) of a file's documents, or only of the ``wanted`` ids,
    decompressing only frames that can hold them. Damaged frames raise ValueError."""
    wanted = None if wanted is None else np.unique(np.fromiter(wanted, np.int64))
    system, place = _open(path)
    with system.open_input_file(place) as file:
        size = file.size()
        file.seek(size - 16)
        frames, magic = np.frombuffer(file.read(16), "<i8")
        if magic != MAGIC:
            raise ValueError(f"{path} is not a finished token file")
        file.seek(size - 16 - int(frames) * FRAME.itemsize)
        for frame in np.frombuffer(file.read(int(frames) * FRAME.itemsize), FRAME):
            if wanted is not None and np.searchsorted(wanted, frame["first_id"]) == np.searchsorted(wanted, frame["last_id"], "right"):
                continue
            file.seek(int(frame["start"]))
            data = file.read(int(frame["size"]))
            if zlib.crc32(data) != frame["crc32"]:
                raise ValueError(f"frame at {frame['start']} of {path} is damaged")
            raw = zstandard.ZstdDecompressor().decompress(data)
            n = int(frame["documents"])
            ids, counts = np.frombuffer(raw, "<i8", 2 * n, 8).reshape(2, n)
            tokens = np.frombuffer(raw, "<u4", offset=8 + 16 * n)
            ends = np.cumsum(counts)
            for doc_id, a, b in zip(ids.tolist(), (ends - counts).tolist(), ends.tolist()):
                if wanted is None or wanted[min(np.searchsorted(wanted, doc_id), len(wanted) - 1)] == doc_id:
                    yield doc_id, tokens[a:b]


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id``, and write token files in ascending id order.

    Returns one row per file: ``file``, ``first_id``, ``documents``, ``tokens``
    and ``start`` (tokens in all files before it). A null text gives the end
    token alone; a null id sorts first and reads back as null; repeated ids are
    all kept, and no documents give no file. Each task writes files of its own
    under a fresh name and only those of tasks that finished are listed, so
    a repeated task does no harm.
    """
    folder = (folder or new_run_folder(docs.sparkSession, "token-files")).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, path = text_encoder(tokenizer_path), None, f"{folder}/{uuid.uuid4().hex}.tok"
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                writer = writer or TokenFileWriter(path)
                ids, bounds = encode(part.column("text"))
                for k, doc_id in enumerate(part.column("id").fill_null(int(NO_ID)).to_pylist()):
                    writer.add(doc_id, np.concatenate([ids[bounds[k] : bounds[k + 1]], end]))
        if writer:
            t = writer.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [path], "first_id": [int(t["first_id"][0])], "documents": [int(t["documents"].sum())], "tokens": [int(t["tokens"].sum())]}
            )

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    files = stored(ordered.mapInArrow(write, "file string, first_id long, documents long, tokens long"), "token-files-list")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read back files listed by :func:`write_token_files`: per document ``doc_id``,
    ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, counts, sums = [], [], []
                for doc_id, tokens in read_token_file(row["file"]):
                    ids.append(None if doc_id == NO_ID else doc_id)
                    counts.append(len(tokens))
                    sums.append(zlib.crc32(tokens))
                starts = row["start"] + np.cumsum([0, *counts])[:-1]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, starts, counts, sums)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start").repartitionByRange(max(1, files.count()), "start")  # a task per file
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
