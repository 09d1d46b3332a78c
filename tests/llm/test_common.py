"""Helpers that the corpus operators share."""

import re
import tempfile
import time
from pathlib import Path

import numpy as np
import pyarrow as pa

from verdure.llm import quality
from verdure.llm.common import frugal, stored, text_bytes


def test_shuffled_files_go_once_a_table_is_stored(spark):
    files = Path(spark.conf.get("spark.local.dir", tempfile.gettempdir()))
    found = lambda: set(files.glob("blockmgr-*/*/shuffle_*.data"))
    before = found()
    stored(spark.range(1000).repartition(4, "id"), "numbers")
    until = time.monotonic() + 20  # Spark removes them in the background
    while found() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not found() - before


def _own_mb() -> float:
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


def test_memory_of_a_task_is_given_back():
    kept = []

    def work(batches):
        for batch in batches:
            arrays = [np.ones(12_000) for _ in range(4_000)]  # 380 MB
            kept.append(arrays.pop())  # lies above the others, so the C library cannot shrink its heap by itself
            yield batch

    before = _own_mb()
    assert len(list(frugal(work)(iter([pa.RecordBatch.from_pydict({"n": [1]})])))) == 1
    assert _own_mb() < before + 100


def test_profiles_are_those_of_all_texts_at_once(monkeypatch):
    texts = pa.RecordBatch.from_pydict({"text": ["Some words", None, "", "7", "more, and More words", "é", "end"]})
    whole = quality.profiles(*text_bytes(texts.column("text")))
    for n in (1, 2, 3):
        monkeypatch.setattr(quality, "AT_ONCE", n)
        assert np.array_equal(quality._profiles_of(texts), whole)
