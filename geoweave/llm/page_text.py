"""Extract the main text of web pages with a graphical model over their element trees.

Every element and every run of text of a page is a node that is either main text
or not.  A node's tag, the words in its class and id, the length of its text and the
share of links in it speak for one or the other; the potential between parent and
child says how readily the two differ.  Sum-product messages go up each tree and down
again, which gives each node's exact chance given the whole page.  Runs of text with a
chance of one half or more are kept.

The model learns from pages with known main text: layouts labelled by hand
(``labelled_pages``), and up to ``LEARN_FROM`` pages of the table whose publishers
mark the article themselves.  The gradient of the likelihood needs the same messages.

A null or empty page, and one without main text, gives an empty text.  Scripts,
styles and other elements whose content is never shown have no nodes.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.arrays import map_text
from geoweave.llm.labelled_pages import LAYOUTS
from geoweave.sources.tables import read_table

#: Pages of the table that the model learns from, at most, and their greatest length in characters.
LEARN_FROM, LEARN_CHARS = 200, 50_000

#: Different weights for features.
BUCKETS = 1 << 16

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|textarea|noscript|iframe|object)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^=>]|=\s*(?:"[^"]*"?|'[^']*'?)?)*+)>?"""
    r"|<[!?/][^>]*>?", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
MARKED = re.compile(r"""data-main\s*=\s*["']?([01])""")

#: Elements that begin and end a block of text; all others run within one.
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre
search section select summary table tbody td tfoot th thead tr ul""".split())

#: Elements that end an open one of the listed kinds, unless one of the others lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
          "option": ({"option"}, {"select"})}
CELLS = {"td", "th", "caption"}


@lru_cache(maxsize=100_000)
def _bucket(feature: str) -> int:
    return crc32(feature.encode()) % BUCKETS


@lru_cache(maxsize=100_000)
def _element_features(parent: str, tag: str, attributes: str) -> tuple[int, ...]:
    names = " ".join(NAMES.findall(attributes))
    words = {w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)}
    return tuple(_bucket(f) for f in ("element", f"<{tag}>", f"<{parent}><{tag}>", *(f".{w}" for w in words)))


@lru_cache(maxsize=100_000)
def _text_features(parent: str, tag: str, length: int, links: int, sentence: bool) -> tuple[int, ...]:
    return tuple(_bucket(f) for f in ("text", f"in {tag}", f"in {parent} {tag}", f"length {length}", f"links {links}", f"sentence {sentence}"))


@dataclass
class Tree:
    """Nodes of one page; a parent comes before its children."""

    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    features: list[tuple[int, ...]] = field(default_factory=lambda: [(_bucket("page"),)])
    text: dict[int, str] = field(default_factory=dict)
    tag: list[str] = field(default_factory=lambda: [""])
    mark: dict[int, bool] = field(default_factory=dict)  # nodes said to be main text, or not

    def add(self, parent: int, tag: str, features: tuple[int, ...]) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.tag.append(tag)
        self.features.append(features)
        return len(self.parent) - 1


def parse(html: str) -> Tree:
    """The elements that form blocks, and the runs of text in them."""
    tree, stack, opened = Tree(), [0], Counter()
    run: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_run() -> None:
        nonlocal linked
        text = " ".join("".join(run).split())
        if text:
            inside, around = tree.tag[stack[-1]], tree.tag[tree.parent[stack[-1]]]
            features = _text_features(around, inside, len(text).bit_length(), min(4, 4 * linked // len(text)), text[-1] in ".!?:\"”")
            node = tree.add(stack[-1], "", features)
            tree.text[node] = text
        run.clear()
        linked = 0

    def close(to: int) -> None:
        for node in stack[to:]:
            opened[tree.tag[node]] -= 1
        del stack[to:]

    def find(tags: set[str], behind: set[str]) -> int:
        """Place in the stack of the innermost open element of some kinds, or 0."""
        if any(opened[t] for t in tags):
            for k in range(len(stack) - 1, 0, -1):
                if tree.tag[stack[k]] in tags:
                    return k
                if tree.tag[stack[k]] in behind:
                    break
        return 0

    for found in TAG.finditer(html):
        if found.start() > at:
            piece = html[at:found.start()]
            run.append(unescape(piece) if "&" in piece else piece)
            linked += len(piece) * in_link
        at = found.end()
        name = found[3]
        if not name:
            continue
        tag = name.lower()
        if tag not in BLOCKS:
            if tag == "a":
                in_link = not found[2]
            elif tag == "br":
                run.append(" ")
            continue
        end_run()
        if found[2]:
            place = find({tag}, set() if tag in CLOSES or tag == "table" else CELLS)
            if place:
                close(place)
            continue
        if tree.tag[stack[-1]] == "p":
            close(len(stack) - 1)
        if tag in CLOSES and (place := find(*CLOSES[tag])):
            close(place)
        node = tree.add(stack[-1], tag, _element_features(tree.tag[stack[-1]], tag, found[4].strip()))
        if "data-main" in found[4] and (mark := MARKED.search(found[4])):
            tree.mark[node] = mark[1] == "1"
        if tag != "hr":
            stack.append(node)
            opened[tag] += 1
    run.append(unescape(html[at:]))
    end_run()
    return tree


# ---------------------------------------------------------------- the model


class Forest:
    """The trees of several pages in arrays, their nodes also listed level by level."""

    def __init__(self, trees: list[Tree]):
        sizes = [len(t.parent) for t in trees]
        self.first = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        self.parent = np.concatenate([np.zeros(0, np.int64), *(np.array(t.parent) + f for t, f in zip(trees, self.first))])
        depth = np.concatenate([np.zeros(0, np.int64), *(np.array(t.depth) for t in trees)])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max() + 1))) if len(order) else []
        features = [f for t in trees for f in t.features]
        counts = np.fromiter(map(len, features), np.int64, len(features))
        self.owner = np.repeat(np.arange(len(features)), counts)
        self.features = np.fromiter((x for f in features for x in f), np.int64, int(counts.sum()))
        self.is_text = np.zeros(len(depth), np.int64)
        self.is_text[[k + f for t, f in zip(trees, self.first) for k in t.text]] = 1


def _either(a: np.ndarray) -> np.ndarray:
    """Log of the sum of exponentials over the last axis, of length 2."""
    return np.logaddexp(a[..., 0], a[..., 1])


@dataclass
class Model:
    """Weights of features for main text, and potentials [child is text, parent's state, child's state]."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each node to be main text, and joint chances of each node's parent's and own state."""
        n = len(forest.parent)
        up = np.zeros((n, 2))
        up[:, 1] = np.bincount(forest.owner, self.weights[forest.features], n)
        message, joint = np.zeros((n, 2)), np.zeros((n, 2, 2))
        for level in forest.levels[:0:-1]:
            message[level] = _either(self.edges[forest.is_text[level]] + up[level, None, :])
            np.add.at(up, forest.parent[level], message[level])
        belief = up.copy()
        for level in forest.levels[1:]:
            rest = belief[forest.parent[level]] - message[level]
            joint[level] = rest[:, :, None] + self.edges[forest.is_text[level]] + up[level, None, :]
            belief[level] = np.logaddexp(joint[level, 0], joint[level, 1])
        joint = np.exp(joint - _either(_either(joint))[:, None, None])
        joint[forest.levels[0] if forest.levels else []] = 0
        return np.exp(belief[:, 1] - _either(belief)), joint


def states(tree: Tree) -> np.ndarray:
    """1 for each node that is main text by the marks of its page: runs of text, and elements that hold mostly such."""
    main = np.zeros(len(tree.parent), np.int64)
    for k, parent in enumerate(tree.parent[1:], 1):
        main[k] = tree.mark.get(k, main[parent])
    share = np.zeros((len(main), 2))
    for k in range(len(main) - 1, 0, -1):
        share[k, main[k]] += len(tree.text.get(k, ""))
        share[tree.parent[k]] += share[k]
    return np.where(share.sum(axis=1) > 0, share[:, 1] >= share[:, 0], main).astype(np.int64)


def train(trees: list[Tree], steps: int = 150) -> Model:
    """Fit weights and potentials to marked pages: gradient steps on the likelihood of their states (Adagrad)."""
    forest, truth = Forest(trees), np.concatenate([states(t) for t in trees])
    model = Model(np.zeros(BUCKETS), np.zeros((2, 2, 2)))
    seen = [np.full(BUCKETS, 1e-6), np.full((2, 2, 2), 1e-6)]
    child = np.concatenate(forest.levels[1:])
    actual = np.zeros((2, 2, 2))
    np.add.at(actual, (forest.is_text[child], truth[forest.parent[child]], truth[child]), 1)
    for _ in range(steps):
        chance, joint = model.marginals(forest)
        expected = np.stack([joint[forest.is_text == 0].sum(axis=0), joint[forest.is_text == 1].sum(axis=0)])
        off = np.bincount(forest.features, (truth - chance)[forest.owner], BUCKETS)
        for values, gradient, past in ((model.weights, off, seen[0]), (model.edges, actual - expected, seen[1])):
            gradient = gradient / len(trees) - 1e-4 * values
            past += gradient ** 2
            values += 0.3 * gradient / np.sqrt(past)
    return model


# ---------------------------------------------------------------- pages to learn from


def labelled_layouts(fillings: int = 30, seed: int = 0) -> list[Tree]:
    """The layouts labelled by hand, filled with words several times over.

    Every third time their main texts lie in elements without names, as those of
    unknown publishers do.
    """
    rng = np.random.default_rng(seed)

    def words(found: re.Match) -> str:
        n = max(1, round(int(found[1]) * rng.lognormal(0, 0.7))) if int(found[1]) > 3 else int(found[1])
        text = " ".join("x" * size for size in rng.integers(2, 9, n))
        return text + "." * (n > 6 or int(found[1]) == 5)

    layouts = LAYOUTS.strip().split("\n\n")
    unnamed = [re.sub(r"(<\w+)[^<>]*(?= data-main=\"1\")", r"\1", layout) for layout in layouts]
    return [parse(re.sub(r"\[(\d+)]", words, layout)) for k in range(fillings) for layout in (layouts if k % 3 else unnamed)]


def _publishers_marks(html: str) -> Tree:
    """A page with its articles marked as main text, without what such elements usually hold besides."""
    tree = parse(html)
    tree.mark = {k: tag in ("article", "main") for k, tag in enumerate(tree.tag)
                 if tag in ("article", "main", "nav", "aside", "footer", "form")}
    return tree


def fit(pages: DataFrame, *, html: str = "html", most: int = LEARN_FROM) -> Model:
    """Train on the layouts labelled by hand and on at most ``most`` pages with exactly one article of their own."""
    one_article = F.size(F.split(F.lower(html), "<article[ >]")) == 2
    known = pages.filter((F.length(html) <= LEARN_CHARS) & one_article).select(F.col(html).alias("html"))
    rows = known.orderBy(F.xxhash64("html"), "html").limit(most).collect()
    return train(labelled_layouts() + [_publishers_marks(r["html"]) for r in rows])


def extract(model: Model, pages: list[str]) -> list[str]:
    """Main text of each page, its blocks joined by line feeds."""
    trees = [parse(page) for page in pages]
    forest = Forest(trees)
    main = model.marginals(forest)[0] >= 0.5
    return ["\n".join(text for k, text in t.text.items() if main[first + k]) for t, first in zip(trees, forest.first.tolist())]


def with_main_text(pages: DataFrame, model: Model, *, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length in characters."""
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> dict:
        texts = extract(sent.value, [page or "" for page in batch.column(html).to_pylist()])
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}

    return map_text(pages, html, compute, "text string, n_chars bigint", pages.columns if keep is None else keep)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, without menus, adverts, notices, forms, comments and the like."""
    pages = read_table(spark, base, "pages")
    return with_main_text(pages, fit(pages), keep=["page_id", "url"])
