"""Main text of web pages by a bidirectional LSTM over the blocks of each page."""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks
from reviewscope.llm.words import U, WordReader, text_pieces

HIDDEN_TAGS = {"script", "style", "noscript", "template", "head", "svg", "iframe", "select", "textarea"}
HEAD_TAGS = {"base", "basefont", "bgsound", "link", "meta", "title", "noscript", "noframes", "style", "script", "template",
             "head"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img", "kbd",
               "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTENT_NAMES = ("article", "main", "content", "post", "entry", "story", "body-text")
OTHER_NAMES = ("nav", "header", "footer", "aside", "form", "button", "menu", "sidebar", "notice", "cookie", "ad", "ads",
               "advert", "banner", "promo", "comment", "comments", "reply", "related", "share", "social", "breadcrumb",
               "subscribe", "newsletter", "copyright")
# What can stand around the text inside a container of either kind, so that a list or table says nothing by itself.
INNER_TAGS = (("p",), ("ul", "li"), ("ol", "li"), ("table", "tr", "td"), ("blockquote", "p"), ("pre",), ("dl", "dd"), ("div",),
              ("section", "p"), ("figure", "figcaption"))
PATH_SLOTS, WORD_SLOTS = 512, 64
INPUTS = PATH_SLOTS + WORD_SLOTS


class BlockParser(HTMLParser):
    """Collects the text blocks of a page with the names (tags, classes, ids) on their path."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        self.parts: list[str] = []
        self.path: tuple[str, ...] = ()
        self.hidden = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.path, text))
        self.parts = []

    def pop(self, at: int) -> None:
        self.hidden -= sum(tag in HIDDEN_TAGS for tag, _ in self.stack[at:])
        del self.stack[at:]

    def last(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> int:
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] in tags:
                return at
            if self.stack[at][0] in within:
                break
        return -1

    def end_head(self, body: bool = False) -> None:
        """End an open head, whose closing tag may be left out, before content that can't stand in it."""
        at = self.last(("head",), ("template",)) if body else len(self.stack) - 1
        if at >= 0 and self.stack[at][0] == "head":
            self.pop(at)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_TAGS:
            self.end_head(tag == "body")
        if tag not in INLINE_TAGS:
            self.flush()
            # A new block ends an open paragraph, a new item an open item of the same list.
            at = self.last(("li",), ("ul", "ol")) if tag == "li" else self.last(("p",), ("div", "td", "li", "article"))
            if at >= 0:
                self.pop(at)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        names = [tag]
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names += value.lower().replace("_", "-").split()
        self.hidden += tag in HIDDEN_TAGS
        self.stack.append((tag, tuple(names)))

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self.flush()
        at = self.last((tag,))
        if at >= 0:
            self.pop(at)

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not self.hidden:
            if not self.parts:
                self.path = tuple(name for _, names in self.stack for name in names)
            self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """Text blocks of a page in page order, white space collapsed and character references decoded."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def named_content(path: tuple[str, ...]) -> bool:
    """Whether the names on a path say that a block is main text: the labels that the network is taught with."""
    return any(n in CONTENT_NAMES for n in path) and not any(n in OTHER_NAMES for n in path)


class BlockInputs:
    """Turns blocks into network inputs: hashed path names and hashed words."""

    def __init__(self):
        self.reader, self.slots = WordReader(spaces_only=False), {}

    def slot(self, name: str) -> int:
        if name not in self.slots:
            data = np.frombuffer(name.encode(), np.uint8)
            hashes = self.reader.read(data, np.array([0, len(data)])).hashes
            self.slots[name] = int(hashes.sum(dtype=U) >> U(55)) if len(hashes) else 0
        return self.slots[name]

    def __call__(self, blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
        x = np.zeros((len(blocks), INPUTS), np.float32)
        for i, (path, _) in enumerate(blocks):
            x[i, [self.slot(name) for name in path]] = 1
        for row, end, data, offsets in text_pieces(pa.array([text for _, text in blocks], pa.string())):
            words = self.reader.read(data, offsets)
            counts = np.diff(words.first)
            place = np.repeat(np.arange(end - row), counts) * WORD_SLOTS + (words.hashes >> U(58)).astype(np.int64)
            seen = np.bincount(place, minlength=(end - row) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
            x[row:end, PATH_SLOTS:] = seen / np.maximum(counts, 1)[:, None]
        return x


@dataclass(frozen=True)
class LabellerSettings:
    """``pages`` bounds the sample of pages that the network is taught on, ``stretch`` the blocks of a page in one step."""

    pages: int = 300
    stretch: int = 100
    hidden: int = 12
    steps: int = 300
    batch: int = 24
    rate: float = 0.02


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def run_lstm(x: np.ndarray, u: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (steps, pages, hidden) for projected inputs (steps, pages, 4 * hidden)."""
    n = u.shape[0]
    h = c = np.zeros((x.shape[1], n), x.dtype)
    out = np.empty((*x.shape[:2], n), x.dtype)
    for t in range(len(x)):
        gates = x[t] + h @ u
        s, g = sigmoid(gates[:, :3 * n]), np.tanh(gates[:, 3 * n:])
        before, old = c, h
        c = s[:, n:2 * n] * c + s[:, :n] * g
        h = s[:, 2 * n:] * np.tanh(c)
        out[t] = h
        if trace is not None:
            trace.append((s, g, before, c, old))
    return out


def lstm_gradients(trace: list, u: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of ``u``, given those of the hidden states."""
    n = u.shape[0]
    dx, du = np.empty((*error.shape[:2], 4 * n), error.dtype), np.zeros_like(u)
    dh = dc = np.zeros(error.shape[1:], error.dtype)
    for t in range(len(error) - 1, -1, -1):
        s, g, before, c, old = trace[t]
        i, f, o, tc = s[:, :n], s[:, n:2 * n], s[:, 2 * n:], np.tanh(c)
        dh = dh + error[t]
        dc = dc + dh * o * (1 - tc * tc)
        dx[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o),
                                dc * i * (1 - g * g)], axis=1)
        du += old.T @ dx[t]
        dh, dc = dx[t] @ u.T, dc * f
    return dx, du


class Labeller:
    """Bidirectional LSTM with a direct path from the inputs; scores every block in the light of the whole page."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def fresh(cls, hidden: int) -> Labeller:
        rng = np.random.default_rng(9)
        shapes = {"w0": (INPUTS, 4 * hidden), "w1": (INPUTS, 4 * hidden), "u0": (hidden, 4 * hidden),
                  "u1": (hidden, 4 * hidden), "v": (2 * hidden, 1), "d": (INPUTS, 1), "b0": (4 * hidden,),
                  "b1": (4 * hidden,), "b": (1,)}
        return cls({k: (rng.normal(0, 0.1, s) if len(s) > 1 else np.zeros(s)).astype(np.float32)
                    for k, s in shapes.items()})

    def pad(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the blocks in (step, page) order forwards and backwards, and which places hold a block."""
        sizes = np.array([len(p) for p in pages])
        steps = np.arange(max(sizes.max(), 1))[:, None]
        there, first = steps < sizes, np.cumsum(sizes) - sizes
        return np.where(there, first + steps, 0), np.where(there, first + sizes - 1 - steps, 0), there

    def scores(self, pages: list[np.ndarray], traces: list | None = None):
        w, x = self.w, np.concatenate(pages)
        forth, back, there = self.pad(pages)
        h = np.zeros((len(x), w["v"].shape[0]), np.float32)
        n = w["v"].shape[0] // 2
        for k, place in enumerate((forth, back)):
            trace = None if traces is None else []
            out = run_lstm((x @ w[f"w{k}"] + w[f"b{k}"])[place], w[f"u{k}"], trace)
            h[place[there], k * n:(k + 1) * n] = out[there]
            if traces is not None:
                traces.append((place, there, trace))
        return (h @ w["v"] + x @ w["d"])[:, 0] + w["b"][0], x, h

    def gradients(self, pages: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        traces: list = []
        score, x, h = self.scores(pages, traces)
        error = ((sigmoid(score) - labels) / len(labels)).astype(np.float32)[:, None]
        out = {"v": h.T @ error, "d": x.T @ error, "b": error.sum(0)}
        back, n = error @ self.w["v"].T, self.w["v"].shape[0] // 2
        for k, (place, there, trace) in enumerate(traces):
            dx, out[f"u{k}"] = lstm_gradients(trace, self.w[f"u{k}"],
                                              back[:, k * n:(k + 1) * n][place] * there[..., None])
            rows = np.zeros((len(x), 4 * n), np.float32)
            rows[place[there]] = dx[there]
            out[f"w{k}"], out[f"b{k}"] = x.T @ rows, rows.sum(0)
        return out


def _varied(blocks: list, rng: np.random.Generator) -> tuple[list, list[bool]]:
    """A page with its containers renamed or unnamed and other blocks set between its paragraphs, with its labels.

    Runs of main text are put into lists, tables and quotes. Some pages lose the names of their main container, so that
    the network also learns what main text is like without them.
    """
    own = ("article", *CONTENT_NAMES, "div", "div", "div")[rng.integers(0, len(CONTENT_NAMES) + 4)]

    def renamed(path: tuple[str, ...]) -> tuple[str, ...]:
        return tuple("div" if own == "div" and name in CONTENT_NAMES else own if name == "article" else name for name in path)

    out, labels, left, inner = [], [], 0, None
    for path, text in blocks:
        content = named_content(path)
        if not left:
            left, inner = rng.integers(1, 9), INNER_TAGS[rng.integers(0, len(INNER_TAGS))] if rng.random() < 0.4 else None
        left -= 1
        out.append(((*renamed(path)[:-1], *inner) if content and inner else renamed(path), text))
        labels.append(content)
        if rng.random() < 0.3:
            name = OTHER_NAMES[rng.integers(0, len(OTHER_NAMES))]
            source = blocks[rng.integers(0, len(blocks))][1]
            inside = renamed(path)[:-1] if rng.random() < 0.5 else ("html", "body")
            out.append(((*inside, name, ("p", "div", "li", "span")[rng.integers(0, 4)]), source))
            labels.append(False)
    return out, labels


def _stretch(page: list, most: int, rng: np.random.Generator) -> list:
    """The page, or ``most`` of its blocks in a row; every second time these are its last ones."""
    if len(page) <= most:
        return page
    start = len(page) - most if rng.random() < 0.5 else rng.integers(0, len(page) - most)
    return page[start:start + most]


def fit_labeller(pages: list[list], s: LabellerSettings) -> Labeller:
    """Teach the network with Adam on pages whose containers carry telling names, and on variations of them."""
    model, inputs, rng = Labeller.fresh(s.hidden), BlockInputs(), np.random.default_rng(4)
    pages = [p for p in pages if p and any(named_content(path) for path, _ in p)]
    if not pages:
        pages = [[(("html", "body", "article", "p"), "text"), (("html", "body", "nav", "li"), "menu")]]
    first = {k: np.zeros_like(v) for k, v in model.w.items()}
    second = {k: np.zeros_like(v) for k, v in model.w.items()}
    for step in range(1, s.steps + 1):
        chosen = [_stretch(pages[i], s.stretch, rng) for i in rng.integers(0, len(pages), s.batch)]
        taught = [_varied(p, rng) if rng.random() < 0.7 else (p, [named_content(path) for path, _ in p]) for p in chosen]
        labels = np.array([label for _, own in taught for label in own], np.float32)
        for k, g in model.gradients([inputs(p) for p, _ in taught], labels).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            model.w[k] -= s.rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
    return model


def _fit(batches: Iterable[pa.RecordBatch], s: LabellerSettings) -> Iterator[pa.RecordBatch]:
    rows = sorted((r["page_id"], r["html"]) for b in batches for r in b.to_pylist())
    file = io.BytesIO()
    np.savez(file, **fit_labeller([page_blocks(html) for _, html in rows], s).w)
    yield pa.RecordBatch.from_arrays([pa.array([file.getvalue()], pa.binary())], ["model"])


def _extract(batches: Iterable[pa.RecordBatch], model: bytes, group: int = 64) -> Iterator[pa.RecordBatch]:
    with np.load(io.BytesIO(model)) as file:
        labeller = Labeller(dict(file))
    inputs = BlockInputs()
    for batch in batches:
        for at in range(0, batch.num_rows, group):
            part = batch.slice(at, group)
            pages = [page_blocks(html) for html in part["_html"].to_pylist()]
            full = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
            texts = [""] * len(pages)
            for start in range(0, len(full), 16):
                rows = full[start:start + 16]
                score, at_block = labeller.scores([inputs(pages[i]) for i in rows])[0], 0
                for i in rows:
                    keep = score[at_block:at_block + len(pages[i])] > 0
                    at_block += len(pages[i])
                    texts[i] = "\n\n".join(text for (_, text), k in zip(pages[i], keep) if k)
            names = [c for c in part.schema.names if c != "_html"]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(texts, pa.string())], [*names, "text"])


def extract_text(pages: DataFrame, settings: LabellerSettings = LabellerSettings()) -> DataFrame:
    """Main text of each page: ``page_id``, ``url`` and ``text``, its blocks joined by an empty line.

    The network is taught on a bounded sample of ``pages`` whose containers have telling names, then labels the blocks
    of every page. White space inside a block becomes one space. A page that is NULL, empty or without main text has
    an empty text.
    """
    s = settings
    sample = pages.where("html is not null").select("page_id", "html") \
        .orderBy(F.xxhash64("page_id"), "page_id").limit(s.pages)
    fitted = sample.repartition(1).mapInArrow(lambda batches: _fit(batches, s), "model binary").first()
    rows = pages.select("page_id", "url", F.col("html").alias("_html"))
    if fitted is None:  # No page has any HTML.
        return rows.drop("_html").withColumn("text", F.lit(""))
    model = bytes(fitted["model"])
    schema = rows.drop("_html").withColumn("text", F.lit("")).schema
    return rows.mapInArrow(lambda batches: _extract(batches, model), schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table with its length in characters."""
    return extract_text(spark.read.parquet(os.path.join(folder, "pages.parquet"))) \
        .withColumn("n_chars", F.length("text").cast("long"))


ship_with_tasks(__name__)
