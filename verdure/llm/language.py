"""Languages of a document as a mixture, estimated by expectation-maximisation.

Each language is a distribution of letter trigrams, learned from labelled texts.
A document is a mixture of languages; expectation-maximisation finds the
proportions under which its trigrams are likeliest, for sets of one, two,
three... languages, and a penalty for each further language picks the set.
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

UNKNOWN = "und"
FEATURES = 4096
COUNTED = 1000  #: texts whose n-grams are counted at a time

#: Bytes as letters: a-z in either case 1 to 26, bytes of other scripts' letters 27 and up, the rest 0.
_LETTER = np.zeros(256, np.int64)
_LETTER[0x61:0x7B] = _LETTER[0x41:0x5B] = np.arange(1, 27)
_LETTER[0x80:] = np.arange(27, 27 + 128)


def trigram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Counts of hashed letter trigrams (``FEATURES`` columns) for each text; words are padded with blanks."""
    n = len(bounds) - 1
    letters = np.concatenate([[0], _LETTER[data[bounds[0] : bounds[-1]]], [0]])
    code = (letters[:-2] * 155 + letters[1:-1]) * 155 + letters[2:]
    inside = np.flatnonzero(letters[1:-1])
    text = np.repeat(np.arange(n), np.diff(bounds))[inside]
    slot = (code[inside] * 2654435761 >> 12) % FEATURES
    return np.bincount(text * FEATURES + slot, minlength=n * FEATURES).reshape(n, FEATURES)


@dataclass
class LanguageModel:
    names: list[str]
    likelihoods: np.ndarray  #: a row per language, summing to 1

    def _fit(self, counts: np.ndarray, start: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Proportions from ``start`` (zeros stay) and the log-likelihood they reach."""
        share, total = start, np.maximum(counts.sum(1, keepdims=True), 1)
        for _ in range(steps):
            share = share * ((counts / np.maximum(share @ self.likelihoods, 1e-30)) @ self.likelihoods.T) / total
        return share, (counts * np.log(np.maximum(share @ self.likelihoods, 1e-30))).sum(1)

    def mixtures(self, counts: np.ndarray, steps: int = 8, penalty: float = 8.0) -> np.ndarray:
        """Each text's language proportions. A further language must raise the
        log-likelihood by more than ``penalty`` times the log of the text's trigrams.
        Sets grow until no larger one can be better, up to all languages."""
        counts = counts.astype(np.float32)
        n, k = len(counts), len(self.names)
        single = counts @ np.log(self.likelihoods).T
        best = np.zeros((n, k), np.float32)
        best[np.arange(n), single.argmax(1)] = 1
        value = single.max(1)
        total = counts.sum(1)
        price = penalty * np.log1p(total)
        full, likelihood = self._fit(counts, np.full((n, k), 1 / k, np.float32), steps)
        # the log-likelihood is concave, so its slopes at any proportions bound it for all others
        slopes = (counts / np.maximum(full @ self.likelihoods, 1e-30)) @ self.likelihoods.T
        bound = likelihood + total * np.log(np.maximum(slopes.max(1) / np.maximum(total, 1), 1))
        order = np.argsort(-full, 1)
        for size in range(2, k + 1):
            rest = np.flatnonzero(bound - price * (size - 1) > value)
            if not len(rest):
                break
            start = np.zeros((len(rest), k), np.float32)
            np.put_along_axis(start, order[rest, :size], 1 / size, 1)
            share, likelihood = self._fit(counts[rest], start, steps)
            likelihood = likelihood - price[rest] * (size - 1)
            better = likelihood > value[rest]
            value[rest[better]] = likelihood[better]
            best[rest[better]] = share[better]
        return best


def learn_languages(docs: DataFrame, usable: Column, text_col: str = "text", lang_col: str = "lang", per_language: int = 2000) -> LanguageModel:
    """Learn from ``usable`` rows with a language and a text: for each language about ``per_language``
    different texts at most, chosen by a hash of the text. Copies count once. Raises ValueError if there are none."""
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"), usable.alias("use"))
    rows = rows.where("use AND lang IS NOT NULL AND text IS NOT NULL").withColumn("hash", F.xxhash64("text"))
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct("hash").alias("n")).collect()}
    if not totals:
        raise ValueError("no labelled text to learn languages from")
    # hashes are uniform, so a threshold per language picks about as many rows as are wanted
    share = F.create_map(*[x for lang, n in totals.items() for x in (F.lit(lang), F.lit(min(1.0, per_language / n)))])
    chosen = rows.where(F.pmod("hash", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    chosen = chosen.groupBy("lang", "hash").agg(F.any_value("text").alias("text")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", most=COUNTED):
                counts = trigram_counts(*text_bytes(part.column("text")))
                langs = np.array(part.column("lang").to_pylist(), object)
                for lang in set(langs):
                    sums[lang] = sums.get(lang, 0) + counts[langs == lang].sum(0)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()), "counts": pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))})

    by_lang = {lang: np.zeros(FEATURES) for lang in sorted(totals)}
    for lang, counts in chosen.mapInArrow(frugal(count), "lang string, counts array<bigint>").toLocalIterator():  # one row per task and language
        by_lang[lang] += counts
    table = np.array(list(by_lang.values())) + 0.05
    return LanguageModel(list(by_lang), (table / table.sum(1, keepdims=True)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, the language with the largest share, ``lang_score``, that share, and
    ``languages``, the shares of all languages found.

    Columns of these names are replaced. A text that is null or has no letter gets
    ``und`` with score 0 and no languages; every other row gets a learned language.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    new = ("lang_pred", "lang_score", "languages")
    own = docs.select(*[c for c in docs.columns if c not in new])
    text = F.col(text_col).cast("string")
    # the columns travel in one, so that none of their names can clash
    row = F.struct(*[F.col(f"`{c}`") for c in own.columns]).alias("row")
    known = docs.select(row, text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letter"))
    names, fields = own.columns, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        model = shared.value
        for batch in batches:
            for part in slices(batch, "text", most=COUNTED):
                shares = model.mixtures(trigram_counts(*text_bytes(part.column("text"))))
                shares[~part.column("letter").to_numpy(zero_copy_only=False)] = 0
                top, best = shares.argmax(1), np.clip(shares.max(1), 0, 1)
                found = [[(n, float(s)) for n, s in zip(model.names, row) if s > 0] for row in shares]
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.column("row").flatten(),
                        pa.array([model.names[t] if b > 0 else UNKNOWN for t, b in zip(top, best)]),
                        pa.array(best.astype(float)),
                        pa.array(found, pa.map_(pa.string(), pa.float64())),
                    ],
                    [*names, *new],
                )

    return known.mapInArrow(frugal(run), f"{fields}, lang_pred string, lang_score double, languages map<string,double>")
