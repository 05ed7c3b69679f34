"""The main text of web pages, by a recurrent network that labels their blocks.

A page is the sequence of its text blocks. Each enters as vectors for the tags and
class names around it and for its words, and a bidirectional LSTM reads the whole
sequence before it decides on any block. Pages carry no labels, so the network learns
from what markup says outright (`nav`, `article`, a class named `sidebar`), on a
bounded sample of pages that is varied with boilerplate in all kinds of containers.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.bytetext import SPACE, blocks, runs, spans
from markbook.sources.tables import table_path

UNITS, WIDTH, BUCKETS = 16, 16, 1 << 12
# At most so many pages are learned from, none longer than so many characters.
TRAINING_PAGES, TRAINING_CHARS = 300, 50_000
# Share of the pages that are learned from without telling names.
RENAMED = 0.2

# Elements that begin and end a block of text; other elements are part of the line.
BLOCK = frozenset("""address article aside blockquote body button center dd details dialog dir div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol
option p pre section select summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset({"hr"})
# Elements whose content is no text of the page.
SILENT = "script|style|template|noscript|textarea|title|svg|iframe"

# What tags and the words of class names, ids and roles say about their content.
BOILERPLATE = frozenset("""nav header footer aside form button select menu dialog ad ads advert advertisement
banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus login masthead menu modal navbar
navigation newsletter notice pagination popup promo promoted related replies share sharing sidebar signup social
sponsor sponsored subscribe toolbar topbar widget""".split())
MAIN = frozenset("article main content post story entry body-text".split())
# Elements that give text a form and say nothing about its place on the page.
PLAIN = frozenset("""html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table tbody thead tr td th
figure figcaption""".split())

TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z) | <({SILENT})\b.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?>"[^"]*"|'[^']*'|[^>"'])*)> | <[!?/][^>]*>""", re.I | re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def names_of(tag: str, attributes: str) -> tuple[str, ...]:
    """A tag with the lower-case words of its class, id and role."""
    found = " ".join("".join(m) for m in NAMES.findall(attributes)) if attributes else ""
    return (tag, *(f".{w}" for w in re.split(r"[\s_]+|-(?=\w)", found.lower()) if w))


def text_blocks(page: str) -> list[tuple[tuple[tuple[str, ...], ...], str]]:
    """The path of elements and the text of every block, in page order.

    Character references are decoded and white space becomes single spaces. Unclosed
    elements end where HTML ends them: a paragraph at the next block, an item at the next.
    """
    out, path, line, at = [], [], [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            out.append((tuple(path), text))
        line.clear()

    for m in TOKEN.finditer(page):
        line.append(page[at:m.start()])
        at = m.end()
        tag = m[3] and m[3].lower()
        if not tag or tag not in BLOCK:
            if tag == "br" or m[1]:
                line.append(" ")
            continue
        end_block()
        open_tags = [p[0] for p in path]
        if m[2]:
            if tag in open_tags:
                del path[len(path) - 1 - open_tags[::-1].index(tag):]
        elif tag not in VOID:
            if open_tags and (open_tags[-1] == "p" or open_tags[-1] == tag == "li"):
                path.pop()
            path.append(names_of(tag, m[4]))
    line.append(page[at:])
    end_block()
    return out


def markup_label(path: tuple[tuple[str, ...], ...]) -> int:
    """Whether markup alone marks a block as main text: the innermost clear name decides."""
    for names in reversed(path):
        words = {n.lstrip(".") for n in names}
        if words & BOILERPLATE and not (names[0] == "header" and any(p[0] == "article" for p in path)):
            return 0
        if words & MAIN:
            return 1
    return 0


def varied(page: list, rng: np.random.Generator) -> list:
    """A page with runs of its own texts put into containers for boilerplate, anywhere."""
    page = list(page)
    for _ in range(rng.integers(1, 4)):
        name = str(rng.choice(sorted(BOILERPLATE)))
        at = int(rng.integers(0, len(page) + 1))
        base = page[min(at, len(page) - 1)][0][:-1 if rng.random() < 0.5 else 1]
        own = (name,) if name in BLOCK else (str(rng.choice(["div", "section", "ul"])), f".{name}")
        inner = (str(rng.choice(["p", "li", "div", "h3"])),)
        texts = [page[int(i)][1] for i in rng.integers(0, len(page), rng.integers(1, 5))]
        page[at:at] = [((*base, own, inner), text) for text in texts]
    if rng.random() < 0.5:
        other = [("main",), ("div", ".content"), ("div", ".post"), ("section", ".story")][rng.integers(4)]
        page = [(tuple(other if p[0] == "article" else p for p in path), text) for path, text in page]
    return page


def renamed(page: list, rng: np.random.Generator) -> list:
    """A page whose containers are all `div` and whose class names say nothing, as on unknown sites."""
    known: dict[str, str] = {}

    def other(name: str) -> str:
        if name.startswith("."):
            return known.setdefault(name, f".{rng.integers(1 << 40):x}")
        return name if name in PLAIN else "div"

    return [(tuple(tuple(other(n) for n in part) for part in path), text) for path, text in page]


class Pages:
    """Blocks of some pages as indices of vectors: for the elements around, and for words."""

    def __init__(self, pages: list[list]):
        flat = [b for page in pages for b in page]
        self.size = np.array([len(p) for p in pages], np.int64)
        known: dict[tuple, list[int]] = {}
        for path, _ in flat:
            if path not in known:
                names = {n for part in path for n in part} | {"in " + " ".join(path[-1]) if path else "in"}
                known[path] = [zlib.crc32(n.encode("utf-8", "replace")) % BUCKETS for n in sorted(names)]
        paths = [known[path] for path, _ in flat]
        count = np.array([len(p) for p in paths], np.int64)
        self.names = np.array([i for p in paths for i in p], np.int64), np.cumsum(count) - count, count
        words, count = [], []
        for block in blocks(pa.array([text for _, text in flat], pa.large_string())):
            found = spans(block, SPACE, lower=True)
            words.append((found.hash % np.uint64(BUCKETS)).astype(np.int64))
            count.append(np.diff(runs(found.row, block.rows)))
        count = np.concatenate([np.zeros(0, np.int64), *count])
        self.words = np.concatenate([np.zeros(0, np.int64), *words]), np.cumsum(count) - count, count


def _squash(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def _slope(y: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(y))


class Labeller:
    """A bidirectional LSTM over the blocks of a page."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.w = {"names": np.zeros((BUCKETS, WIDTH), np.float32),  # unknown names say nothing
                  "words": np.zeros((BUCKETS, WIDTH), np.float32),
                  "judge": draw(0.3, 2 * UNITS), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.w |= {f"in_{way}": draw(0.2, 2 * WIDTH + 1, 4 * UNITS),
                       f"own_{way}": draw(0.2, UNITS, 4 * UNITS), f"gate_{way}": np.zeros(4 * UNITS, np.float32)}
        self.moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.w.items()}
        self.steps = 0

    def vectors(self, pages: Pages) -> np.ndarray:
        """One vector per block: means for its elements and its words, and its length."""
        parts = [np.add.reduceat(self.w[k][which], first, axis=0) / count[:, None]
                 for k, (which, first, count) in (("names", pages.names), ("words", pages.words))]
        return np.hstack([*parts, np.log1p(pages.words[2])[:, None] / 5]).astype(np.float32)

    def run(self, x: np.ndarray, at: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, dict]:
        """Logit of each block. `at` (page, place) indexes x; `inside` masks the padding."""
        pages, steps = at.shape
        logit, trace = np.full((pages, steps), self.w["bias"][0], np.float32), {}
        for way in "fb":
            h = c = np.zeros((pages, UNITS), np.float32)
            into = x @ self.w[f"in_{way}"] + self.w[f"gate_{way}"]
            half = slice(0, UNITS) if way == "f" else slice(UNITS, None)
            for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
                s = _squash(into[at[:, t]] + h @ self.w[f"own_{way}"])
                keep, let, out = (0.5 + 0.5 * s[:, i * UNITS:(i + 1) * UNITS] for i in range(3))
                c_new = (keep * c + let * s[:, 3 * UNITS:]) * inside[:, t, None]
                shown = _squash(c_new)
                trace[way, t] = (h, c, s, keep, let, out, shown)
                h, c = out * shown * inside[:, t, None], c_new
                logit[:, t] += h @ self.w["judge"][half]
        return logit, trace

    def learn(self, pages: Pages, wanted: np.ndarray, rate: float) -> None:
        """One step on the cross-entropy of all blocks of some pages."""
        x, (at, inside) = self.vectors(pages), laid_out(pages.size)
        logit, trace = self.run(x, at, inside)
        error = ((0.5 * np.tanh(0.5 * logit) + 0.5 - wanted[at]) * inside / inside.sum()).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in self.w.items()}
        g["bias"][0], by_x, steps = error.sum(), np.zeros_like(x), at.shape[1]
        for way in "fb":
            half = slice(0, UNITS) if way == "f" else slice(UNITS, None)
            by_h = by_c = np.zeros((len(at), UNITS), np.float32)
            by_in = np.zeros((len(x), 4 * UNITS), np.float32)
            for t in range(steps - 1, -1, -1) if way == "f" else range(steps):
                h, c, s, keep, let, out, shown = trace[way, t]
                g["judge"][half] += error[:, t] @ (out * shown * inside[:, t, None])
                by_h = (by_h + error[:, t, None] * self.w["judge"][half]) * inside[:, t, None]
                by_c = (by_c + by_h * out * _slope(shown)) * inside[:, t, None]
                by_s = np.hstack([0.5 * by_c * c, 0.5 * by_c * s[:, 3 * UNITS:], 0.5 * by_h * shown,
                                  by_c * let]) * _slope(s)
                g[f"own_{way}"] += h.T @ by_s
                by_in[at[inside[:, t], t]] += by_s[inside[:, t]]
                by_h, by_c = by_s @ self.w[f"own_{way}"].T, by_c * keep
            g[f"in_{way}"], g[f"gate_{way}"] = x.T @ by_in, by_in.sum(axis=0)
            by_x += by_in @ self.w[f"in_{way}"].T
        for k, part, (which, _, count) in (("names", by_x[:, :WIDTH], pages.names),
                                           ("words", by_x[:, WIDTH:2 * WIDTH], pages.words)):
            np.add.at(g[k], which, np.repeat(part / count[:, None], count, axis=0))
        self.steps += 1
        for k, (mean, square) in self.moments.items():
            mean += 0.1 * (g[k] - mean)
            square += 0.01 * (g[k] ** 2 - square)
            self.w[k] -= rate * mean / (1 - 0.9 ** self.steps) / (
                np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-7)

    def main_text(self, pages: list[list]) -> list[str]:
        """The texts of each page's blocks that count as main text, one to a line."""
        out, order = [""] * len(pages), sorted(range(len(pages)), key=lambda i: len(pages[i]))
        order = [i for i in order if pages[i]]
        for i in range(0, len(order), 256):
            some = [pages[j] for j in order[i:i + 256]]
            own = Pages(some)
            logit, _ = self.run(self.vectors(own), *laid_out(own.size))
            for j, page, found in zip(order[i:i + 256], some, logit, strict=True):
                out[j] = "\n".join(text for (_, text), z in zip(page, found) if z > 0)
        return out


def laid_out(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block at each place of each page, and which places are not padding."""
    place = np.arange(size.max())
    inside = place < size[:, None]
    return np.where(inside, (np.cumsum(size) - size)[:, None] + place, 0), inside


def train(pages: list[str], steps: int = 300, batch: int = 32, rate: float = 0.03, seed: int = 2) -> Labeller:
    """Fit a labeller to pages whose markup tells main text from the rest.

    Some of the pages are shown without the names that their labels come from, so that the
    network learns to tell main text by its words, its form and its place too.
    """
    net, rng = Labeller(), np.random.default_rng(seed)
    parsed = [p for p in map(text_blocks, pages) if p]
    for step in range(steps if parsed else 0):
        some = [varied(parsed[i], rng) for i in rng.integers(0, len(parsed), batch)]
        wanted = np.array([markup_label(path) for page in some for path, _ in page], np.float32)
        shown = [renamed(page, rng) if rng.random() < RENAMED else page for page in some]
        net.learn(Pages(shown), wanted, rate * (1 - 0.9 * step / steps))
    net.moments = {}
    return net


def learn_pages(pages: DataFrame) -> Labeller:
    """Train on a bounded sample of different pages, drawn by a hash of their content.

    The hashes are drawn first, so only the pages chosen travel to the driver.
    """
    short = pages.where(F.length("html").between(1, TRAINING_CHARS)).select("html", F.xxhash64("html").alias("key"))
    drawn = [r.key for r in short.select("key").distinct().orderBy("key").limit(TRAINING_PAGES).collect()]
    sample = short.where(F.col("key").isin(drawn)).groupBy("key").agg(F.first("html").alias("html"))
    return train([r.html for r in sample.orderBy("key").collect()])


def extract(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """page_id, url, text and n_chars (characters) of every row of pages (page_id, url, html).

    A NULL or empty page, and one without main text, has an empty text. Repeated rows
    keep a row each, other columns are left out.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)  # under 1 MB

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = shared.value.main_text([text_blocks(p or "") for p in part.column(2).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        tasks, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return extract(pages, learn_pages(pages))
