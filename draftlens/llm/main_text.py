"""Main text of web pages by a recurrent labeller of their blocks.

A page is read into its blocks: runs of text that no block element interrupts,
each with the names on its path (element names and the words of classes and
identifiers) and the share of it inside links.  A bidirectional LSTM sees the
whole sequence of blocks and decides for each whether it is part of the
article.

No page comes with such decisions, so the network learns them from layouts
built for that purpose: texts of the stored pages are set into articles and
into the usual parts around them, whose names are listed below.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.quality import ROWS as WORD_ROWS
from draftlens.llm.quality import WordRows
from draftlens.sources.tables import read_table

PATH_ROWS = 1 << 12
PATH_DIMS = 24
WORD_DIMS = 8
HIDDEN = 24
GATES = [slice(i * HIDDEN, (i + 1) * HIDDEN) for i in range(4)]
SAMPLE_PAGES = 400
SAMPLE_CHARS = 300
LAYOUTS = 2200
BLOCKS_AT_ONCE = 1 << 13
CHARS_AT_ONCE = 1 << 20

# Elements that run on within a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold text for readers.
SILENT = frozenset("script style template title noscript svg iframe object canvas".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
# An opening element ends an open one of its own kind, up to the elements that may hold it.
SELF_CLOSING = {"p": (), "li": ("ul", "ol"), "td": ("tr", "table"), "th": ("tr", "table"), "tr": ("table",),
                "dt": ("dl",), "dd": ("dl",), "option": ("select",)}

# Names that pages give to the article and to the parts around it.
ARTICLE_NAMES = "article main content post entry story body text".split()
PART_NAMES = {
    "menu": "nav menu navbar navigation breadcrumbs toc pagination".split(),
    "header": "header masthead topbar logo branding".split(),
    "advert": "ad ads advert advertisement sponsored sponsor promo promotion".split(),
    "notice": "notice cookie cookies consent banner alert popup modal paywall gdpr hidden".split(),
    "sidebar": "aside sidebar related recommended widget trending tags share social".split(),
    "form": "form newsletter subscribe signup login search button select".split(),
    "comments": "comments comment replies reply discussion disqus respond reviews".split(),
    "footer": "footer copyright colophon legal bottom".split(),
}
# Where each part may stand: before, inside or after the article.
PART_PLACES = {"menu": (0, 0, 0, 1, 2), "header": (0,), "advert": (0, 1, 2), "notice": (0, 1, 2),
               "sidebar": (0, 1, 2), "form": (0, 1, 2), "comments": (1, 2, 2), "footer": (2,)}
ELEMENTS = frozenset("article main nav header aside form footer button select".split())
FRAMES = "div section wrapper container page row col inner site block layout".split()


@dataclass
class Block:
    """A run of text with the names on its path and the number of its characters inside links."""

    path: tuple[str, ...]
    text: str
    linked: int = 0


class BlockReader(HTMLParser):
    """Collects the blocks of one page in ``blocks``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.pieces: list[str] = []
        self.linked = self.links = 0
        self.silent: str | None = None

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(Block(tuple(n for _, names in self.open for n in names), text, self.linked))
        self.pieces, self.linked = [], 0

    def close_element(self, tag: str, within: tuple[str, ...] = ()) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            return
        if tag in SILENT:
            self.silent = tag
        elif tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.pieces.append(" ")
        else:
            self.end_block()
            self.links = 0
            if tag in SELF_CLOSING:
                self.close_element(tag, SELF_CLOSING[tag])
            if tag not in VOID:
                said = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
                hidden = ("hidden",) if any(k == "hidden" for k, _ in attrs) else ()
                words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", said).lower())
                self.open.append((tag, (tag, *hidden, *words)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE or tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.silent = None if tag == self.silent else self.silent
        elif tag in INLINE:
            self.links -= tag == "a" and self.links > 0
        else:
            self.end_block()
            self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order; white space within a block is one space."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def lstm(inputs: np.ndarray, w_in: np.ndarray, w_back: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, ...]:
    """Outputs, cells and gates of every step for ``inputs`` of shape (steps, rows, width)."""
    steps, rows = inputs.shape[:2]
    gates = inputs @ w_in + bias
    outputs, cells = (np.zeros((steps + 1, rows, len(w_back)), inputs.dtype) for _ in range(2))
    for t in range(steps):
        gates[t] += outputs[t] @ w_back
        keep, take, show, new = (gates[t, :, part] for part in GATES)
        gates[t, :, : 3 * HIDDEN] = 1 / (1 + np.exp(-gates[t, :, : 3 * HIDDEN]))
        np.tanh(new, out=new)
        cells[t + 1] = keep * cells[t] + take * new
        outputs[t + 1] = show * np.tanh(cells[t + 1])
    return outputs, cells, gates


def lstm_slopes(inputs: np.ndarray, w_in: np.ndarray, w_back: np.ndarray, run: tuple[np.ndarray, ...],
                wanted: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Slopes of the inputs and of the three weights, from the slopes ``wanted`` of the outputs."""
    outputs, cells, gates = run
    slopes, after, cell = np.empty_like(gates), np.zeros_like(outputs[0]), np.zeros_like(cells[0])
    for t in range(len(inputs) - 1, -1, -1):
        keep, take, show, new = (gates[t, :, part] for part in GATES)
        now, shown = wanted[t] + after, np.tanh(cells[t + 1])
        cell = cell + now * show * (1 - shown**2)
        for part, slope in zip(GATES, (cell * cells[t], cell * new, now * shown, cell * take), strict=True):
            slopes[t, :, part] = slope
        slopes[t, :, : 3 * HIDDEN] *= gates[t, :, : 3 * HIDDEN] * (1 - gates[t, :, : 3 * HIDDEN])
        slopes[t, :, GATES[3]] *= 1 - new * new
        cell, after = cell * keep, slopes[t] @ w_back.T
    flat = slopes.reshape(-1, slopes.shape[2])
    return slopes @ w_in.T, [inputs.reshape(len(flat), -1).T @ flat,
                             outputs[:-1].reshape(len(flat), -1).T @ flat, flat.sum(axis=0)]


def backwards(lengths: np.ndarray, steps: int) -> np.ndarray:
    """For each step and row, the step that stands there when every row runs from its own end; padding stays."""
    step = np.arange(steps)[:, None]
    return np.where(step < lengths, lengths - 1 - step, step)


@dataclass
class BlockLabeller:
    """Name vectors, an LSTM in each direction, and the weights of the decision."""

    weights: list[np.ndarray]
    names: dict[tuple[str, ...], np.ndarray] = field(default_factory=dict)

    @classmethod
    def untrained(cls, seed: int = 5) -> BlockLabeller:
        rng, width = np.random.default_rng(seed), PATH_DIMS + WORD_DIMS + 2
        direction = [(width, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (4 * HIDDEN,)]
        shapes = [(PATH_ROWS, PATH_DIMS), *direction, *direction, (2 * HIDDEN, 1), (1,)]
        return cls([rng.normal(0, 0.3 if i == 0 else 0.15, s).astype(np.float32) for i, s in enumerate(shapes)])

    def scores(self, features: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log odds of (steps, rows) blocks to be article text, and what training needs of the way there."""
        order = backwards(lengths, len(features))[:, :, None]
        turned = np.take_along_axis(features, order, axis=0)
        runs = lstm(features, *self.weights[1:4]), lstm(turned, *self.weights[4:7])
        both = np.concatenate((runs[0][0][1:], np.take_along_axis(runs[1][0][1:], order, axis=0)), axis=2)
        return (both @ self.weights[7] + self.weights[8])[:, :, 0], (turned, runs, both, order)

    def slopes(self, features: np.ndarray, kept: tuple, error: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Slopes of the features and of all weights but the name vectors."""
        turned, runs, both, order = kept
        wanted = error[:, :, None] * self.weights[7][:, 0]
        ahead, first = lstm_slopes(features, *self.weights[1:3], runs[0], wanted[:, :, :HIDDEN])
        back, second = lstm_slopes(turned, *self.weights[4:6], runs[1],
                                   np.take_along_axis(wanted[:, :, HIDDEN:], order, axis=0))
        out = both.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, 1)
        return ahead + np.take_along_axis(back, order, axis=0), [*first, *second, out, np.array([error.sum()])]

    def is_article(self, pages: list[list[Block]], words: WordRows) -> list[np.ndarray]:
        """For every page, which of its blocks belong to the article."""
        found: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        flat = [block for page in pages for block in page]
        if not flat:
            return found
        for block in flat:
            if block.path not in self.names:
                self.names[block.path] = self.weights[0][name_rows(block.path)].sum(axis=0)
        rows = np.hstack((np.array([self.names[b.path] for b in flat]), text_features(flat, words)))
        ends = np.cumsum([len(page) for page in pages])
        by_length = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]), reverse=True)
        while by_length:
            steps = len(pages[by_length[0]])
            some, by_length = np.split(by_length, [max(1, BLOCKS_AT_ONCE // steps)])
            some, by_length = some.tolist(), by_length.tolist()
            features = np.zeros((steps, len(some), rows.shape[1]), dtype=np.float32)
            for column, i in enumerate(some):
                features[: len(pages[i]), column] = rows[ends[i] - len(pages[i]) : ends[i]]
            scores = self.scores(features, np.array([len(pages[i]) for i in some]))[0]
            for column, i in enumerate(some):
                found[i] = scores[: len(pages[i]), column] > 0
        return found

    def main_text(self, html: Column) -> Column:
        """The article's blocks of each page, one a line; empty for null, blank and text-free pages."""
        model = self

        @F.arrow_udf("string")
        def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            words = WordRows()

            def texts(pages: list[list[Block]]) -> list[str]:
                if len(model.names) > 100_000:
                    model.names.clear()
                return ["\n".join(b.text for b, kept in zip(page, chosen, strict=True) if kept)
                        for page, chosen in zip(pages, model.is_article(pages, words), strict=True)]

            for batch in batches:
                found, pages, size = [], [], 0
                for html in batch:
                    pages.append(page_blocks(html.as_py()))
                    size += sum(len(b.text) for b in pages[-1])
                    if size >= CHARS_AT_ONCE:
                        found += texts(pages)
                        pages, size = [], 0
                yield pa.array(found + texts(pages), pa.string())

        return extract(html)


def name_rows(path: tuple[str, ...]) -> list[int]:
    """Rows of the name vectors for the distinct names of a path; the empty path has a row, too."""
    return [zlib.crc32(name.encode()) % PATH_ROWS for name in sorted(set(path)) or [""]]


def text_features(blocks: list[Block], words: WordRows, seed: int = 13) -> np.ndarray:
    """Per block the mean of its words' hashed vectors, its length and its share inside links."""
    table = np.random.default_rng(seed).choice(np.float32([-1, 1]), (WORD_ROWS, WORD_DIMS))
    split = [b.text.split() for b in blocks]
    counts = np.array([len(s) for s in split])
    rows = np.fromiter(map(words.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
    means = np.add.reduceat(table[rows], np.cumsum(counts) - counts) / counts[:, None]
    sizes = np.array([len(b.text) for b in blocks])
    linked = np.array([min(1.0, b.linked / len(b.text)) for b in blocks])
    return np.column_stack((means, np.log1p(sizes) / 5, linked)).astype(np.float32)


def built_layout(rng: random.Random, texts: list[str]) -> tuple[list[Block], list[bool]]:
    """A page of ``texts`` set into an article and the parts around it, and which blocks are the article's."""
    frame = ("html", "body", *rng.choices(FRAMES, k=rng.choice((0, 0, 1, 2, 3))))

    def names(kind: list[str], mixed: list[str]) -> tuple[str, ...]:
        own = rng.choice(kind)
        if own in ELEMENTS and rng.random() < 0.5:
            return (own,)
        return (rng.choice(("div", "section", "ul", "div")), own, *rng.choices(mixed, k=rng.choice((0, 0, 0, 1))))

    def part(kind: str, within: tuple[str, ...]) -> list[Block]:
        path = within + names(PART_NAMES[kind], ARTICLE_NAMES + FRAMES)
        items, links = [], rng.random() < (0.9 if kind == "menu" else 0.3)
        inner = rng.choice((("ul", "li"), ("p",), (), ("div",), ("h2",), ("h3",), ("div", "p")))
        for _ in range(rng.choice((1, 1, 2, 3, 5, 7))):
            text = rng.choice(texts)
            if links:
                text = " ".join(text.split()[: rng.randint(1, 4)])
            items.append(Block(path + inner, text, len(text) * links))
        return items

    own = frame + (names(ARTICLE_NAMES, FRAMES) if rng.random() < 0.9 else ())
    article = [Block((*own, rng.choice(("h1", "h1", "h2", "p"))), rng.choice(texts))]
    while rng.random() < 0.88:
        inner = rng.choice((*[("p",)] * 8, ("h2",), ("ul", "li"), ("blockquote", "p"), ("pre",), ("div",),
                            ("table", "tr", "td"), ()))
        text = rng.choice(texts)
        article.append(Block(own + inner, text, len(text) if rng.random() < 0.05 else 0))
    page: list[list[tuple[Block, bool]]] = [[], [(b, True) for b in article], []]
    for kind in PART_NAMES:
        if rng.random() < 0.55:
            place = rng.choice(PART_PLACES[kind])
            blocks = [(b, False) for b in part(kind, own if place == 1 else frame)]
            at = rng.randint(0, len(page[place])) if place == 1 else len(page[place])
            page[place][at:at] = blocks
    flat = page[0] + page[1] + page[2]
    return [b for b, _ in flat], [kept for _, kept in flat]


def fit_labeller(texts: list[str], layouts: int = LAYOUTS, epochs: int = 6, rate: float = 0.01,
                 seed: int = 3) -> BlockLabeller:
    """A labeller trained with Adam on ``layouts`` pages built from ``texts``."""
    rng, drop, model, words = random.Random(seed), np.random.default_rng(seed), BlockLabeller.untrained(), WordRows()
    built = [built_layout(rng, texts or ["text"]) for _ in range(layouts)]
    mean, square = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    names = [[name_rows(b.path) for b in blocks] for blocks, _ in built]
    own = [text_features(blocks, words) for blocks, _ in built]
    lengths_of = np.array([len(rows) for rows in names])
    step = 0
    for _ in range(epochs):
        order = sorted(range(layouts), key=lambda i: (lengths_of[i] // 2, rng.random()))
        groups = [order[i : i + 32] for i in range(0, layouts, 32)]
        for group in rng.sample(groups, len(groups)):
            lengths = lengths_of[group]
            at = np.concatenate([np.arange(n) for n in lengths]), np.repeat(np.arange(len(group)), lengths)
            used = [rows for i in group for rows in names[i]]
            sizes = np.array([len(rows) for rows in used])
            used = np.fromiter(chain.from_iterable(used), np.int64, sizes.sum())
            # Names are left out at random, so that no single one decides alone.
            seen = (drop.random((len(used), 1)) < 0.95).astype(np.float32)
            features = np.zeros((lengths.max(), len(group), PATH_DIMS + WORD_DIMS + 2), dtype=np.float32)
            features[at] = np.hstack((np.add.reduceat(model.weights[0][used] * seen, np.cumsum(sizes) - sizes),
                                      np.concatenate([own[i] for i in group])))
            scores, kept = model.scores(features, lengths)
            error = np.zeros_like(scores)
            wanted = np.concatenate([built[i][1] for i in group])
            error[at] = (1 / (1 + np.exp(-scores[at])) - wanted) / len(wanted)
            of_features, slopes = model.slopes(features, kept, error)
            of_names = np.zeros_like(model.weights[0])
            np.add.at(of_names, used, np.repeat(of_features[at][:, :PATH_DIMS], sizes, axis=0) * seen)
            step += 1
            for i, slope in enumerate([of_names, *slopes]):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.99 * square[i] + 0.01 * slope**2
                model.weights[i] -= (rate * mean[i] / (1 - 0.9**step) / (
                    np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def sampled_texts(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """One block of each of about ``sample_pages`` pages, drawn by hash, cut to SAMPLE_CHARS characters."""
    wanted = max(1, pages.count() // sample_pages)

    @F.arrow_udf("string")
    def one_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pages = (page_blocks(html.as_py()) for html in batch)
            yield pa.array([b[len(b[-1].text) % len(b)].text[:SAMPLE_CHARS] if b else None for b in pages], pa.string())

    return pages.where(F.length(html_col) > 0).where(F.pmod(F.xxhash64(html_col), F.lit(wanted)) == 0).select(
        one_block(F.col(html_col)).alias("text")).where("text IS NOT NULL").distinct()


def trained_labeller(texts: DataFrame) -> BlockLabeller:
    """A labeller fitted in one task on layouts of ``texts``, a bounded sample; untrained without any text."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit_labeller(sorted(text for b in batches for text in b.column(0).to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(model.weights)), pa.int32()),
             pa.array([w.ravel() for w in model.weights], pa.list_(pa.float32()))], ["number", "values"])

    rows = texts.repartition(1).mapInArrow(fit, "number int, values array<float>").toArrow().sort_by("number")
    model = BlockLabeller.untrained()
    for weights, row in zip(model.weights, rows["values"] if rows.num_rows else [], strict=False):
        weights[...] = row.values.to_numpy().reshape(weights.shape)
    return model


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text",
                   sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``pages`` with ``text_col``, the article of each page: its blocks in order, one a line.

    Character references are decoded.  Pages that are null, empty or without
    any text get an empty text; a page without markup is one block.
    """
    model = trained_labeller(sampled_texts(pages, html_col, sample_pages))
    return pages.withColumn(text_col, model.main_text(F.col(html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its number of characters."""
    pages = with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
