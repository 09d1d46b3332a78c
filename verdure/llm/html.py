"""Main text of web pages by a linear-chain conditional random field.

A page becomes the row of its leaf blocks: runs of text that no block-level tag
interrupts. Features of a block are the tags, classes, ids and roles around it
and what its text looks like. The field weighs them, and how likely main text
follows main text, and Viterbi decoding picks the best labelling of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import slices

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button canvas caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 head header hr html label legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead title tr ul".split()
)
BLOCK = "(block)"  #: stands for any of them
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not page text. Formulas, drawings and fallback text are.
RAW_TAGS = frozenset("iframe script style template textarea".split())
#: Elements whose text stands apart from the words around it.
APART = frozenset("br text object video audio".split())
#: A tag that starts closes these open ones, up to the nearest of the tags after the bar.
CLOSES = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"), "tr": ("tr", "table"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "thead": ("thead tbody", "table"), "tbody": ("thead tbody", "table"),
}
CLOSES_P = BLOCK_TAGS - {"button", "label", "legend", "option", "select", "title", "head", "html", "body"}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
_NAME = re.compile(r"[a-z]+")
MAIN, OTHER = "data-main", "data-other"  #: marks of labelled pages


class Path:
    """Structural features of the elements around a block, as a link to the elements further out.

    Equal paths of a page are one object. Blocks share their links, so deeply nested pages stay cheap.
    """

    __slots__ = ("outer", "features", "fresh", "inner")

    def __init__(self, outer: Path | None = None, features: tuple[str, ...] = (), fresh: tuple[str, ...] = ()):
        self.outer, self.features = outer, features
        self.fresh = fresh  #: features that no element further out has
        self.inner: dict[tuple[str, ...], Path] = {}

    def all(self) -> Iterator[str]:
        """Every feature once."""
        path: Path | None = self
        while path is not None:
            yield from path.fresh
            path = path.outer


@dataclass
class Block:
    path: Path
    text: str
    linked: int  #: characters inside links
    main: bool  #: label, from the marks


def leaf_blocks(page: str | None) -> list[Block]:
    """A page's blocks in order. Character references are decoded, white space is one blank. Broken markup is read as far as it goes."""
    page = page or ""
    blocks: list[Block] = []
    stack: list[tuple[str, Path, bool]] = []  # tag, path to it, whether main text by the marks
    top = Path()
    places: defaultdict[str, list[int]] = defaultdict(list)  # where in the stack each tag is open; any block-level tag: BLOCK
    around: Counter[str] = Counter()  # features of the open elements
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append(Block(stack[-1][1] if stack else top, text, linked, bool(stack) and stack[-1][2]))
        parts.clear()
        linked = 0

    def text(piece: str) -> None:
        nonlocal linked
        if piece:
            parts.append(piece)
            if places["a"]:
                linked += len(piece)

    def close(tags: Iterable[str], within: Iterable[str] = ()) -> None:
        """Close the innermost of ``tags`` and all inside it, unless one of ``within`` lies further in."""
        start, limit = (max((places[tag][-1] for tag in some if places[tag]), default=-1) for some in (tags, within))
        if start < 0 or start < limit:
            return
        if places[BLOCK] and places[BLOCK][-1] >= start:
            flush()
        while len(stack) > start:
            tag, path, _ = stack.pop()
            places[tag].pop()
            if tag in BLOCK_TAGS:
                places[BLOCK].pop()
                around.subtract(path.features)

    at = 0
    while found := _MARKUP.search(page, at):
        text(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in APART:
            parts.append(" ")
        if found[1]:
            close((tag,), () if tag in BLOCK_TAGS else (BLOCK,))
            continue
        if tag in RAW_TAGS and not found[3].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in BLOCK_TAGS:
            flush()
            if tag in CLOSES_P:
                close(("p",), ("table", "button", "object"))
            if tag in CLOSES:
                close(*(names.split() for names in CLOSES[tag]))
        if tag not in VOID_TAGS:
            marks = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(found[3])} if "=" in found[3] else {}
            named = {w for key in ("class", "id", "role", "aria-label") for w in _NAME.findall(marks.get(key, "").lower())}
            main = (bool(stack) and stack[-1][2] or MAIN in marks) and OTHER not in marks
            path = stack[-1][1] if stack else top
            places[tag].append(len(stack))
            if tag in BLOCK_TAGS:
                places[BLOCK].append(len(stack))
                features = (f"<{tag}", *sorted(named))
                if features not in path.inner:
                    path.inner[features] = Path(path, features, tuple(f for f in features if not around[f]))
                path = path.inner[features]
                around.update(features)
            stack.append((tag, path, main))
    text(page[at:])
    flush()
    return blocks


def _looks(block: Block, before: Block | None) -> list[str]:
    """Features of a block's text and of the change from the block before."""
    size = len(block.text)
    looks = ["any", f"size {min(size.bit_length(), 10)}", f"links {4 * min(block.linked, size) // size}", f"in {block.path.features[-1] if block.path.features else ''}"]
    if block.text[-1] in ".!?…»\"":
        looks.append("sentence")
    if before is not None and before.path is block.path:
        looks.append("goes on")
    return looks


@dataclass
class MainTextModel:
    """Weights of features for main text, and of a label after another."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def emissions(self, blocks: list[Block]) -> np.ndarray:
        weigh, out = self.weights.get, []
        known: dict[Path | None, float] = {None: 0.0}
        for before, block in zip([None, *blocks], blocks):
            path, new = block.path, []
            while path not in known:
                new.append(path)
                path = path.outer
            for path in reversed(new):
                known[path] = known[path.outer] + sum(weigh(f, 0.0) for f in path.fresh)
            out.append(known[block.path] + sum(weigh(f, 0.0) for f in _looks(block, before)))
        return np.array(out)

    def label(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        if not blocks:
            return []
        (s00, s01), (s10, s11) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for i, e in enumerate(self.emissions(blocks).tolist()):
            if i:
                back.append((other + s00 < main + s10, other + s01 < main + s11))
                other, main = max(other + s00, main + s10), max(other + s01, main + s11)
            main += e
        labels = [main > other]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        blocks = leaf_blocks(page)
        return "\n\n".join(b.text for b, main in zip(blocks, self.label(blocks)) if main)


def learn_main_text(pages: Iterable[str], rounds: int = 12, rate: float = 0.3, decay: float = 1e-3) -> MainTextModel:
    """Fit on labelled pages, a bounded set: elements with ``data-main`` hold main text, except what is in ``data-other`` within them.

    Maximises the likelihood of the labels by stochastic gradient steps (AdaGrad).
    """
    data, index = [], {}
    for page in pages:
        if blocks := leaf_blocks(page):
            features = [{*b.path.all(), *_looks(b, before)} for before, b in zip([None, *blocks], blocks)]
            rows = [np.array([index.setdefault(f, len(index)) for f in sorted(own)]) for own in features]
            data.append((np.concatenate(rows), np.repeat(np.arange(len(rows)), list(map(len, rows))), np.array([b.main for b in blocks], int)))
    weights, squares = np.zeros(len(index)), np.full(len(index), 1e-6)
    steps, step_squares = np.zeros((2, 2)), np.full((2, 2), 1e-6)
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(data)):
            ids, owner, labels = data[i]
            n = len(labels)
            score = np.zeros((n, 2))
            score[:, 1] = np.bincount(owner, weights[ids], n)
            ahead, behind = score.copy(), np.zeros((n, 2))
            for k in range(1, n):
                ahead[k] += np.logaddexp.reduce(ahead[k - 1][:, None] + steps, 0)
            for k in range(n - 2, -1, -1):
                behind[k] = np.logaddexp.reduce(steps + score[k + 1] + behind[k + 1], 1)
            total = np.logaddexp.reduce(ahead[-1])
            error = labels - np.exp(ahead[:, 1] + behind[:, 1] - total)
            gradient = np.bincount(ids, error[owner], len(index)) - decay * weights
            squares += gradient**2
            weights += rate * gradient / np.sqrt(squares)
            pairs = np.exp(ahead[:-1, :, None] + steps + (score + behind)[1:, None, :] - total).sum(0)
            gradient = np.bincount(2 * labels[:-1] + labels[1:], minlength=4).reshape(2, 2) - pairs - decay * steps
            step_squares += gradient**2
            steps += rate * gradient / np.sqrt(step_squares)
    return MainTextModel(dict(zip(index, weights.tolist())), steps)


def extract_main_text(pages: DataFrame, model: MainTextModel, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text's blocks joined by two line ends, and ``n_chars``, its length in code points.

    Columns of these names are replaced. A null or empty page, or one without main text, gives the empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    own = pages.select(*[c for c in pages.columns if c not in ("text", "n_chars", html_col)])
    names, fields = own.columns, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in own.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_html", 16 << 20):
                texts = [shared.value.main_text(page) for page in part.column("_html").to_pylist()]
                made = [pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in names], *made], [*names, "text", "n_chars"])

    kept = pages.select(*[F.col(c) for c in names], F.col(html_col).cast("string").alias("_html"))
    return kept.mapInArrow(run, f"{fields}text string, n_chars long")
