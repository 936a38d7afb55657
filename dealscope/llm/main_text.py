"""Extract the main text of web pages with a recurrent block labeller.

A page becomes its sequence of text blocks. A bidirectional LSTM reads them in
page order, each as the tags around it and its hashed words, and decides for
every block whether it belongs to the article. So a block is judged by the whole
page, not by its own markup alone.

The model is fitted on pages whose blocks the markup itself labels (``article``,
``nav``, ``footer`` and the like). In training these pages are rearranged: tags
are swapped for plain ones, and the furniture of other pages is put in between.
"""

from __future__ import annotations

import re
import zlib
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.llm.batches import with_columns

#: Pages that the model is fitted on (expected number), and blocks in each piece that training cuts them into.
SAMPLE = 300
WINDOW = 120
#: Hashed places for tags and for words in a block's vector, and cells in each direction.
TAGS, WORDS, CELLS = 64, 32, 16
STEPS = 120

#: Elements whose content is text up to their end tag, other elements without visible text, and those of them that hold their own kind.
RAW = frozenset("script style title iframe textarea".split())
HIDDEN = frozenset("noscript template svg object select button canvas audio video".split())
NESTING = frozenset("template svg object".split())
#: Elements that never hold others, and elements that begin a block.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Words in tag names, classes, ids and roles that tell what a part of a page is for.
ARTICLE_MARKS = frozenset("article main content post entry story body text".split())
OTHER_MARKS = frozenset(
    "nav menu header footer aside sidebar banner ad ads advert advertisement sponsor promo notice cookie consent newsletter subscribe "
    "form login search comment comments reply respond related share social breadcrumb breadcrumbs pagination popup modal widget copyright".split()
)

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|([^<]+|<)", re.S)
_MARK = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f\v ]+")


def _tags_and_texts(html: str) -> list[tuple[str, str, str, str | None]]:
    """A page's tags (slash, name, attributes) and texts in order, without comments and raw-text elements."""
    out = []
    unclosed = set()
    at = 0
    while found := _TOKEN.match(html, at):
        at = found.end()
        close, name, attributes, text = found.groups()
        if text is not None:
            out.append(("", "", "", text))
        elif name is not None:
            name = name.lower()
            if name not in RAW:
                out.append((close, name, attributes, None))
            elif not close and not attributes.endswith("/"):
                end = None if name in unclosed else re.compile(rf"</{name}\s*>", re.I).search(html, at)
                if end:
                    at = end.end()
                else:
                    unclosed.add(name)
                    # A title without an end tag lasts until the next tag; anything else hides the rest, as in browsers.
                    at = max(at, html.find("<", at)) if name == "title" else len(html)
    return out


def _hidden_ends(page: list[tuple[str, str, str, str | None]]) -> dict[int, int]:
    """For each element without visible text, by its start tag's place: the place after its end.

    Without an end tag of its own, before an element around it ends, it lasts
    until the next tag of a block or of its own kind.
    """
    ends: dict[int, int] = {}
    opened: list[tuple[str, int]] = []
    number: dict[str, int] = {}
    for k, (close, name, attributes, _) in enumerate(page):
        if name not in BLOCK and name not in HIDDEN:
            continue
        if close:
            while number.get(name):
                last, start = opened.pop()
                number[last] -= 1
                if last == name:
                    if name in HIDDEN:
                        ends[start] = k + 1
                    break
        elif not attributes.endswith("/"):
            if name in HIDDEN - NESTING and number.get(name):
                # The one before was never closed. What it held stays open.
                at = next(i for i in reversed(range(len(opened))) if opened[i][0] == name)
                del opened[at]
                number[name] -= 1
            opened.append((name, k))
            number[name] = number.get(name, 0) + 1
    following: dict[str, int] = {}
    block = len(page)
    for k in range(len(page) - 1, -1, -1):
        close, name, attributes, _ = page[k]
        if name in HIDDEN:
            if not close and not attributes.endswith("/"):
                ends.setdefault(k, min(block, following.get(name, len(page))))
            following[name] = k
        elif name in BLOCK:
            block = k
    return ends


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page in order: marks of the elements around each, its text, and characters in links.

    Unclosed and wrongly nested elements are taken as browsers do, roughly: a
    new block ends an open paragraph, and an end tag closes what is open in it.
    Marks are tag names and the words of classes, ids and roles, outermost first.
    """
    out: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    held: list[str] = []
    linked = 0
    page = _tags_and_texts(html or "")
    ends = _hidden_ends(page)
    at = 0

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", unescape("".join(held))).strip()
        if text:
            out.append((tuple(m for _, marks in stack for m in marks), text, linked))
        held.clear()
        linked = 0

    while at < len(page):
        close, name, attributes, text = page[at]
        at = ends.get(at, at + 1)
        if text is not None:
            held.append(text)
            if any(tag == "a" for tag, _ in stack):
                linked += len(text.strip())
            continue
        # A head shows nothing by itself, and ends at the first element that can't stand in it.
        if name in HIDDEN or name == "head":
            continue
        if close:
            if name == "p" and not any(tag == "p" for tag, _ in stack):
                continue
            if any(tag == name for tag, _ in stack):
                if name in BLOCK:
                    flush()
                while stack.pop()[0] != name:
                    pass
            continue
        if name in BLOCK:
            flush()
            while stack and (stack[-1][0] == name and name in ("p", "li", "dd", "dt", "tr", "td", "th") or any(tag == "p" for tag, _ in stack)):
                stack.pop()
        if name in ("br", "wbr"):
            held.append(" ")
        elif name not in VOID and not attributes.endswith("/"):
            marks = [name]
            for value in _MARK.findall(attributes):
                marks += re.findall(r"[a-z]+", value.lower())
            stack.append((name, tuple(marks)))
    flush()
    return out


def by_markup(marks: tuple[str, ...]) -> int | None:
    """1 for a block of the article, 0 for one of the page's other parts, None where the markup doesn't say."""
    other = any(m in OTHER_MARKS for m in marks)
    return 0 if other else 1 if "article" in marks or "main" in marks else None


def _vector(marks: tuple[str, ...], text: str, linked: int) -> np.ndarray:
    """Tag path, hashed words, length, share of link text and ending of a block."""
    x = np.zeros(TAGS + WORDS + 6, np.float32)
    for mark in marks:
        x[zlib.crc32(mark.encode()) % TAGS] = 1
    known = set(marks)
    words = [zlib.crc32(word.encode()) % WORDS for word in text.lower().split()]
    x[TAGS : TAGS + WORDS] = np.bincount(words, minlength=WORDS) / len(words)
    x[-6:] = [len(text) ** 0.25 / 5, min(linked / len(text), 1), text[-1] in ".!?…:;\"'”»", bool(known & OTHER_MARKS), bool(known & ARTICLE_MARKS), 1]
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM over block vectors with a logistic output for each block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        size = TAGS + WORDS + 6
        self.p = {"out": np.zeros(2 * CELLS + 1, np.float32)}
        for way in ("on", "back"):
            self.p[way] = rng.normal(0, 0.15, (size + CELLS, 4 * CELLS)).astype(np.float32)
            self.p[way][size - 1, CELLS : 2 * CELLS] = 1  # remember at first

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Run one direction over pages x blocks x features."""
        weights, size = self.p[way], x.shape[2]
        h, c = np.zeros((2, len(x), CELLS), np.float32)
        given = x @ weights[:size]
        out, steps = np.empty((*x.shape[:2], CELLS), np.float32), []
        for t in range(x.shape[1]):
            z = given[:, t] + h @ weights[size:]
            i, f, o = (_sigmoid(z[:, k * CELLS : (k + 1) * CELLS]) for k in range(3))
            g = np.tanh(z[:, 3 * CELLS :])
            steps.append((h, c, i, f, o, g))
            c = f * c + i * g
            h = o * np.tanh(c)
            out[:, t] = h
        return out, steps

    def _learn(self, x: np.ndarray, way: str, steps: list, by_h: np.ndarray) -> np.ndarray:
        """Gradient of one direction's weights, from the last block back to the first."""
        weights, size = self.p[way], x.shape[2]
        total = np.zeros_like(weights)
        later_h, later_c = np.zeros((2, len(x), CELLS), np.float32)
        for t in reversed(range(x.shape[1])):
            h, c, i, f, o, g = steps[t]
            now = np.tanh(f * c + i * g)
            dh = by_h[:, t] + later_h
            dc = later_c + dh * o * (1 - now**2)
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * now * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            total[:size] += x[:, t].T @ dz
            total[size:] += h.T @ dz
            later_h, later_c = dz @ weights[size:].T, dc * f
        return total

    def _reverse(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each page's blocks in reverse order, padding still at the end."""
        t = np.arange(x.shape[1])
        at = np.where(t < lengths[:, None], lengths[:, None] - 1 - t, t)
        return np.take_along_axis(x, at[:, :, None], axis=1)

    def chances(self, x: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, tuple]:
        on, on_steps = self._read(x, "on")
        turned = self._reverse(x, lengths)
        back, back_steps = self._read(turned, "back")
        h = np.concatenate([on, self._reverse(back, lengths)], axis=2)
        return _sigmoid(h @ self.p["out"][:-1] + self.p["out"][-1]), (h, on_steps, turned, back_steps)

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], seed: int = 2) -> Labeller:
        """Cross-entropy over all blocks, in steps over random batches of pages."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            chosen = rng.integers(0, len(pages), 32)
            x, lengths = stack_pages([pages[k] for k in chosen])
            y = np.zeros(x.shape[:2], np.float32)
            for row, k in enumerate(chosen):
                y[row, : lengths[row]] = labels[k]
            inside = np.arange(x.shape[1]) < lengths[:, None]
            p, (h, on_steps, turned, back_steps) = self.chances(x, lengths)
            error = np.where(inside, p - y, 0) / inside.sum()
            by_h = error[:, :, None] * self.p["out"][:-1]
            gradient = {
                "out": np.append(np.einsum("pt,ptc->c", error, h), error.sum()),
                "on": self._learn(x, "on", on_steps, by_h[:, :, :CELLS]),
                "back": self._learn(turned, "back", back_steps, self._reverse(by_h[:, :, CELLS:], lengths)),
            }
            for k, g in gradient.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                self.p[k] = (self.p[k] - 0.02 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self


def stack_pages(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different length in one array, padded at the end, and their lengths."""
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), lengths.max(), pages[0].shape[1]), np.float32)
    for row, page in enumerate(pages):
        x[row, : len(page)] = page
    return x, lengths


#: What parts of a page are also called, so that the model doesn't hang on one page style.
ARTICLE_STYLES = [("article",), ("main",), ("main", "article"), ("div", "content"), ("div", "post", "body"), ("section", "entry", "content"), ("div", "story")]
OTHER_STYLES = {
    "before": [("nav",), ("header",), ("div", "menu"), ("div", "cookie", "notice"), ("div", "ad"), ("header", "nav"), ("form", "search"), ("div", "breadcrumbs")],
    "after": [("footer",), ("aside",), ("div", "sidebar"), ("section", "comments"), ("div", "comment"), ("form", "newsletter"), ("div", "related"), ("div", "footer")],
}


def _restyled(page: list, pool: list, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A training page from a labelled one: other marks around its parts, and blocks of other pages as furniture."""

    def dressed(style: tuple, block: tuple) -> np.ndarray:
        own = tuple(m for m in block[0] if m not in OTHER_MARKS | ARTICLE_MARKS)[-2:]
        return _vector(("html", "body", *style, *own), block[1], block[2])

    def furniture(place: str) -> list:
        rows = []
        for _ in range(rng.integers(0, 4)):
            style = OTHER_STYLES[place][rng.integers(len(OTHER_STYLES[place]))]
            start = rng.integers(len(pool))
            rows += [dressed(style, block) for block in pool[start : start + rng.integers(1, 7)]]
        return rows

    style = ARTICLE_STYLES[rng.integers(len(ARTICLE_STYLES))]
    article = [dressed(style, block) for block in page if by_markup(block[0]) == 1]
    middle = rng.integers(0, len(article) + 1)
    inside = furniture("before")[:2] if rng.random() < 0.3 else []
    pieces = [(furniture("before"), 0), (article[:middle], 1), (inside, 0), (article[middle:], 1), (furniture("after"), 0)]
    rows = [row for some, _ in pieces for row in some]
    return np.array(rows, np.float32), np.concatenate([np.full(len(some), label) for some, label in pieces])


def train(pages: DataFrame, html: str = "html", sample: int = SAMPLE) -> Labeller:
    """Fit the labeller on about ``sample`` pages whose markup tells the article from the rest."""
    rows = pages.select(F.col(html).alias("html")).where("html is not null")
    count = rows.count()
    held = rows.sample(min(1.0, sample / max(count, 1)), seed=3).collect()
    read = [[(m, t, k) for m, t, k in blocks(r["html"]) if by_markup(m) is not None] for r in held]
    # Long pages are read to their end, in pieces.
    read = [page[k : k + WINDOW] for page in read if any(by_markup(m) == 1 for m, _, _ in page) for k in range(0, len(page), WINDOW)]
    # Comments, notices and sidebars can read like articles, so some article blocks serve as furniture too.
    pool = [block for page in read for block in page if by_markup(block[0]) == 0]
    articles = [[b for b in page if by_markup(b[0]) == 1] for page in read]
    pool += [block for article in articles for block in article[:: len(article) // 5 + 1]]
    if not read:
        # No page says what is what: judge by the names alone, on blocks made up here.
        read, pool = [[(("article", "p"), "A sentence of some length.", 0)] * 5], [(("nav", "li"), "Home", 4)]
    rng = np.random.default_rng(4)
    made = [_restyled(page, pool, rng) for page in read * 2]
    asis = [(np.array([_vector(*b) for b in page], np.float32), np.array([by_markup(b[0]) for b in page])) for page in read]
    made = [x for x in made + asis if len(x[0])]
    return Labeller().fit([x for x, _ in made], [y for _, y in made])


def extract(pages: DataFrame, model: Labeller, html: str = "html") -> DataFrame:
    """Add ``main_text`` to every page: its article's blocks, one on each line, and nothing else.

    Character references are decoded and white space inside a block is one
    blank. Null and empty pages, and pages without an article, get an empty
    text. An input column called ``main_text`` is replaced.
    """
    held = pages.sparkSession.sparkContext.broadcast(model)

    def compute(part: pa.RecordBatch) -> list:
        read = [blocks(x) for x in part.column(html).to_pylist()]
        texts = [""] * len(read)
        filled = sorted((k for k, page in enumerate(read) if page), key=lambda k: len(read[k]))
        begin = 0
        while begin < len(filled):
            # Pages of like length together, up to a bounded number of blocks.
            end = begin + 1
            while end < len(filled) and (end - begin + 1) * len(read[filled[end]]) <= 20_000:
                end += 1
            some = filled[begin:end]
            x, lengths = stack_pages([np.array([_vector(*b) for b in read[k]], np.float32) for k in some])
            chances = held.value.chances(x, lengths)[0]
            for row, k in enumerate(some):
                texts[k] = "\n".join(b[1] for b, p in zip(read[k], chances[row]) if p > 0.5)
            begin = end
        return [texts]

    return with_columns(pages, html, T.StructType([T.StructField("main_text", T.StringType())]), compute)


def main_text_report(spark, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    found = extract(pages, train(pages))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
