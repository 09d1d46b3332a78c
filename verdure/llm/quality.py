"""Text quality by the vote of the nearest labelled texts.

Texts become profiles of what their characters look like (letters, capitals,
digits, signs) and of words that repeat their neighbours. Latent semantic
analysis of labelled profiles gives a small space; there, every document is
compared with all labelled vectors, and the nearest vote with their likeness.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import frugal, slices, text_bytes
from verdure.llm.pieces import release_encoders
from verdure.llm.words import word_hashes

SHAPES = 2048
PROFILED = 1000  #: texts profiled at a time; a profile takes some tens of kilobytes
AT_ONCE = 100  #: of these, texts whose characters are looked at together
REPEATS = 4  #: a word is compared with so many words before it

#: What a byte looks like: small letter, capital, digit; every other ASCII character is itself.
_SHAPE = np.arange(256)
_SHAPE[0x61:0x7B] = _SHAPE[0x80:] = 0x61
_SHAPE[0x41:0x5B], _SHAPE[0x30:0x3A] = 0x41, 0x30


def profiles(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the square roots of the shares of its character shapes in threes, of
    words equal to the last, next to last... word before, and of text without words."""
    n = len(bounds) - 1
    size = bounds[-1] - bounds[0]
    shape = np.concatenate([_SHAPE[data[bounds[0] : bounds[-1] + 2]], [10, 10]])[: size + 2]  # the last threes reach into what follows
    code = (shape[:-2] * 128 + shape[1:-1]) * 128 + shape[2:]
    text = np.repeat(np.arange(n), np.diff(bounds))
    slots = np.bincount(text * SHAPES + (code * 2654435761 >> 11) % SHAPES, minlength=n * SHAPES).reshape(n, SHAPES)
    words, owner = word_hashes(data, bounds)
    total = np.maximum(np.bincount(owner, minlength=n), 1)
    repeats = np.zeros((n, REPEATS + 1))
    for k in range(1, REPEATS + 1):
        same = (words[k:] == words[:-k]) & (owner[k:] == owner[:-k])
        repeats[:, k - 1] = np.bincount(owner[k:][same], minlength=n) / total
    repeats[:, REPEATS] = np.bincount(owner, minlength=n) == 0
    return np.sqrt(np.hstack([slots / np.maximum(slots.sum(1, keepdims=True), 1), repeats])).astype(np.float32)


def _profiles_of(rows: pa.RecordBatch) -> np.ndarray:
    """Profiles of the rows' ``text``, made from few texts at a time: the work needs some hundred bytes for each of theirs."""
    data, bounds = text_bytes(rows.column("text"))
    data = data[: bounds[-1]]
    return np.concatenate([profiles(data, bounds[a : a + AT_ONCE + 1]) for a in range(0, rows.num_rows, AT_ONCE)])


@dataclass
class QualityModel:
    mean: np.ndarray
    axes: np.ndarray  #: a column per latent dimension
    vectors: np.ndarray  #: labelled texts, of length 1
    labels: np.ndarray
    neighbours: int

    def project(self, rows: np.ndarray) -> np.ndarray:
        latent = (rows - self.mean) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray, block: int = 128) -> np.ndarray:
        """Weighted share of label 1 among the nearest labelled texts, from exact cosines."""
        latent, out = self.project(rows), np.zeros(len(rows))
        for a in range(0, len(rows), block):
            near = latent[a : a + block] @ self.vectors.T
            k = min(self.neighbours, near.shape[1])
            top = np.argpartition(-near, k - 1, 1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, top, 1), 1e-6) ** 4
            out[a : a + block] = np.clip((weight * self.labels[top]).sum(1) / weight.sum(1), 0, 1)
        return out


def learn_quality(
    docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    most_labels: int = 8000, dimensions: int = 48, neighbours: int = 15,
) -> QualityModel:
    """Fit on documents with a label; ``usable`` is a condition on the labels' rows.

    At most ``most_labels`` labelled texts are used, chosen by a hash of their
    id, which bounds what is broadcast. Raises ValueError if there are none.
    """
    chosen = labels.where(usable & F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    chosen = chosen.dropDuplicates(["_id"]).orderBy(F.xxhash64("_id")).limit(most_labels)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "_id")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        for batch in batches:
            for part in slices(batch, "text", most=PROFILED):
                made = [r.tobytes() for r in _profiles_of(part).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([part.column("_label"), pa.array(made, pa.binary())], ["label", "profile"])

    found = rows.select("text", "_label").mapInArrow(frugal(profile), "label int, profile binary").toPandas()
    if found.empty:
        raise ValueError("no labelled text to learn quality from")
    x = np.frombuffer(b"".join(found["profile"]), np.float16).reshape(len(found), -1).astype(np.float32)
    mean = x.mean(0)
    values, vectors = np.linalg.eigh((x - mean).T @ (x - mean))
    model = QualityModel(mean, vectors[:, ::-1][:, :dimensions].astype(np.float32), np.zeros((0, 0)), found["label"].to_numpy(float), neighbours)
    model.vectors = model.project(x)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``quality_score``, from 0 to 1; the higher, the likelier is label 1.

    A column of this name is replaced. Null counts as the empty text, which is
    scored as every other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = docs.select(*[c for c in docs.columns if c != "quality_score"])
    names, fields = own.columns, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        for batch in batches:
            for part in slices(batch, "text", most=PROFILED):
                scores = shared.value.score(_profiles_of(part))
                yield pa.RecordBatch.from_arrays([*part.column("row").flatten(), pa.array(scores)], [*names, "quality_score"])

    # the columns travel in one, so that none of their names can clash
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(frugal(run), f"{fields}, quality_score double")
