"""The main text of web pages, without navigation, notices, adverts and comments.

A page becomes a tree of its block elements.  Boosted trees judge every node by
its subtree's text and link density, its attribute tokens and those above it,
its depth and its siblings.  Decoding goes from the top down: a node that is
dropped takes its descendants with it, and a doubtful node stays when a
descendant clearly holds text, so no two decisions contradict each other.

The trees learn from pages that a small generator lays out in many ways, so
their labels are certain; training takes seconds and reads no table.

Defined cases: a null or empty page, or one without main text, gives an empty
text; unclosed and stray tags are tolerated; character references are decoded
and white space in a block becomes one space; ``br`` is white space; repeated
rows give equal texts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import Remembered, sliced
from eventide.llm.boosting import BoostedTrees, fit_boosted_trees
from eventide.sources.tables import read_table

BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
#: Elements whose content is no text of the page.
SKIPPED = "script|style|template|noscript|svg|math|iframe|object|select|button|textarea|canvas|video|audio"
#: A start tag of the key's kind ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
HOLDS = {"ul", "ol", "dl", "table"}

# A script or style ends at its own end tag only; of the others, one left open ends where the body begins.
_WHOLE = r"<!--.*?(?:-->|$)|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>"
_TAG = re.compile(rf"{_WHOLE}|<head\b[^>]*>(?:{_WHOLE}|.)*?(?:</head\s*>|(?=<body\b)|$)"
                  rf"|<({SKIPPED})\b[^>]*>.*?(?:</\1\s*>|(?=<body\b)|$)|<[!?][^>]*>"
                  r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """Block elements in page order and the runs of text between their tags."""

    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[tuple[str, str]] = field(default_factory=lambda: [("html", "")])
    runs: list[tuple[int, str, int]] = field(default_factory=list)  # node, text, characters inside links


def parse(source: str) -> Page:
    """The block tree of a page, whatever state its tags are in."""
    page, node, at, linked, link = Page(), 0, 0, 0, False
    text: list[str] = []

    def close_run() -> None:
        nonlocal linked
        joined = "".join(text)
        if joined and not joined.isspace():
            page.runs.append((node, " ".join((html.unescape(joined) if "&" in joined else joined).split()), linked))
        text.clear()
        linked = 0

    for tag in _TAG.finditer(source):
        if tag.start() > at:
            text.append(source[at:tag.start()])
            linked += link * (tag.start() - at)
        at = tag.end()
        name = tag[3]
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            link = not tag[2]
        elif name in ("br", "img", "input"):
            text.append(" ")
        elif name in BLOCKS:
            close_run()
            if tag[2]:
                above = node
                while above >= 0 and page.names[above][0] != name:
                    above = page.parents[above]
                node = page.parents[above] if above > 0 else node
                continue
            ended = ENDS.get(name, set())
            above = node
            while above > 0 and page.names[above][0] not in HOLDS and ended:
                if page.names[above][0] in ended:
                    node = page.parents[above]
                    break
                above = page.parents[above]
            if page.names[node][0] == "p":
                node = page.parents[node]
            page.parents.append(node)
            page.names.append((name, tag[4]))
            if name != "hr":
                node = len(page.parents) - 1
    text.append(source[at:])
    close_run()
    return page


def tokens(name: tuple[str, str]) -> list[str]:
    """The tag and the parts of its class, id and role."""
    values = (value for found in _ATTRIBUTE.finditer(name[1]) for value in found.groups() if value)
    return [f"<{name[0]}>", *(part.lower() for value in values for part in _PART.findall(value))]


def node_features(pages: list[Page], weigh) -> tuple[np.ndarray, np.ndarray]:
    """Features of all nodes of all pages, and the first node of each page.

    ``weigh`` gives the lowest and highest weight of an element's tokens.
    """
    counts = np.array([len(page.parents) for page in pages])
    first = np.cumsum(counts) - counts
    parents = np.concatenate([page.parents for page in pages])
    roots = np.zeros(len(parents), bool)
    roots[first] = True
    parents = np.where(roots, np.arange(len(parents)), parents + np.repeat(first, counts))
    low, high = np.array([weigh[name] for page in pages for name in page.names]).T

    own = np.zeros((len(parents), 4))  # characters, linked characters, sentence marks, runs
    runs = [(node + start, len(text), linked, text.count(".") + text.count(","))
            for page, start in zip(pages, first) for node, text, linked in page.runs]
    if runs:
        at, *values = np.array(runs).T
        for column, value in enumerate([*values, np.ones(len(at))]):
            own[:, column] = np.bincount(at, value, len(parents))

    depth, lowest = np.zeros(len(parents)), low.copy()
    last = np.arange(len(parents))  # of the subtree
    siblings = np.bincount(parents[~roots], minlength=len(parents))
    for i in np.flatnonzero(~roots):
        depth[i] = depth[parents[i]] + 1
        lowest[i] = min(lowest[i], lowest[parents[i]])
    for i in np.flatnonzero(~roots)[::-1]:
        last[parents[i]] = max(last[parents[i]], last[i])
    summed = np.vstack([np.zeros(4), own.cumsum(axis=0)])
    below = summed[last + 1] - summed[np.arange(len(parents))]
    whole = np.repeat(below[first], counts, axis=0)
    size = last - np.arange(len(parents)) + 1
    order = (np.arange(len(parents)) - np.repeat(first, counts)) / np.repeat(counts, counts)
    chars = np.maximum(below[:, 0], 1)
    return np.stack([np.log1p(below[:, 0]), below[:, 0] / np.maximum(whole[:, 0], 1), below[:, 1] / chars,
                     below[:, 2] / chars, np.log1p(below[:, 0] / size), np.log1p(below[:, 0] / np.maximum(below[:, 3], 1)),
                     low, high, lowest, lowest[parents], depth, np.log1p(siblings[parents]), order], axis=1), first


def decode(page: Page, logits: np.ndarray) -> list[str]:
    """The runs of text in kept nodes; a node is kept only below kept ones."""
    best = logits.copy()
    support = np.zeros(len(best))
    for i in range(len(best) - 1, 0, -1):
        best[i] += support[i]
        above = page.parents[i]
        support[above] = max(support[above], best[i] / 2)
    kept = [True]
    for i in range(1, len(best)):
        kept.append(kept[page.parents[i]] and best[i] > 0)
    kept[0] = "body" not in {tag for tag, _ in page.names}  # text beside a body is none of the page's
    return [text for node, text, _ in page.runs if text and kept[node]]


#: Names that pages give to their parts: (tags, attribute values), main text first.
MAIN = (["article", "main", "section", "div", "div", "td"],
        ["", "", "content", "post", "entry-content", "article-body", "main", "story", "text", "post-body", "page"])
OTHERS = {
    "menu": (["nav", "div", "ul", "header"], ["", "nav", "menu", "navbar", "navigation", "breadcrumb", "links", "tabs"]),
    "head": (["header", "div"], ["header", "top", "masthead", "branding", "site-header", "logo"]),
    "foot": (["footer", "div"], ["footer", "copyright", "site-footer", "bottom", "legal", "credits"]),
    "side": (["aside", "div", "section"], ["sidebar", "widget", "related", "popular", "recommended", "side", "more",
                                           "trending", "tags", "author-bio", "share", "social"]),
    "advert": (["div", "section", "aside"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner"]),
    "notice": (["div", "section", "dialog"], ["cookie", "notice", "consent", "popup", "modal", "alert", "gdpr",
                                              "newsletter", "subscribe", "paywall"]),
    "form": (["form", "div"], ["form", "search", "login", "signup", "contact-form", "subscribe"]),
    "comments": (["section", "div", "ol"], ["comments", "comment-list", "disqus", "replies", "discussion", "responses",
                                            "reader-comments", "respond"]),
}
BARE = {"nav", "header", "footer", "aside", "form"}


def _made_up_page(rng: np.random.Generator) -> tuple[str, np.ndarray]:
    """A page with random layout and words, and whether each of its nodes holds main text."""
    parts: list[str] = []
    labels = [1]

    def pick(values: list[str]) -> str:
        return values[rng.integers(len(values))]

    def sentence(n: int) -> str:
        words = ["w" * int(k) for k in rng.integers(1, 10, max(n, 1))]
        for i in rng.integers(0, len(words), len(words) // 9):
            words[i] += pick([",", "."])
        return " ".join(words) + "."

    def element(tag: str, value: str, main: bool, inside) -> None:
        labels.append(int(main))
        named = f' {pick(["class", "id", "class"])}="{value}"' if value else ""
        parts.append(f"<{tag}{named}>")
        inside()
        parts.append(f"</{tag}>")

    def text(tag: str, main: bool, n: int, link: bool = False) -> None:
        element(tag, "", main, lambda: parts.append(f'<a href="#">{sentence(n)}</a>' if link else sentence(n)))

    def boilerplate(kind: str) -> None:
        tags, values = OTHERS[kind]
        tag = pick(tags)
        value = pick(values) if tag not in BARE or rng.random() < 0.5 else ""

        def inside() -> None:
            if kind == "menu" or kind in ("side", "foot", "head") and rng.random() < 0.5:
                if tag != "ul":
                    return element("ul", "", False, lambda: [text("li", False, rng.integers(1, 5), True)
                                                             for _ in range(rng.integers(2, 12))])
                return [text("li", False, rng.integers(1, 5), True) for _ in range(rng.integers(2, 12))]
            if kind == "comments":
                return [element(pick(["div", "li", "article"]), pick(["comment", "reply", ""]), False,
                                lambda: [text("p", False, rng.integers(3, 60)) for _ in range(rng.integers(1, 3))])
                        for _ in range(rng.integers(1, 8))]
            if rng.random() < 0.5:
                return parts.append(sentence(rng.integers(2, 40)))
            return [text(pick(["p", "div", "h3"]), False, rng.integers(2, 40)) for _ in range(rng.integers(1, 4))]

        element(tag, value, False, inside)

    def article() -> None:
        if rng.random() < 0.7:
            text(pick(["h1", "h1", "h2"]), True, rng.integers(2, 14))
        for _ in range(rng.integers(1, 16)):
            kind = rng.random()
            if kind < 0.06:
                boilerplate(pick(["advert", "side", "notice", "form"]))
            elif kind < 0.14:
                text(pick(["h2", "h3", "blockquote", "pre"]), True, rng.integers(1, 20))
            elif kind < 0.2:
                element(pick(["ul", "ol"]), "", True, lambda: [text("li", True, rng.integers(2, 25))
                                                               for _ in range(rng.integers(2, 7))])
            else:
                text("p", True, int(rng.choice([rng.integers(1, 10), rng.integers(10, 150)])))

    def body() -> None:
        for kind in ("notice", "head", "menu", "advert"):
            if rng.random() < 0.5:
                boilerplate(kind)
        element(pick(MAIN[0]), pick(MAIN[1]), True, article)
        for kind in ("advert", "comments", "side", "form", "foot"):
            if rng.random() < 0.5:
                boilerplate(kind)

    element("body", "", True, lambda: element("div", pick(["", "wrapper", "container", "page"]), True, body)
            if rng.random() < 0.4 else body())
    return "".join(parts), np.array(labels)


class MainTextModel:
    """Token weights and boosted trees, both learned from made-up pages."""

    def __init__(self, pages: int = 1500, seed: int = 5):
        rng = np.random.default_rng(seed)
        made = [_made_up_page(rng) for _ in range(pages)]
        trees = [parse(source) for source, _ in made]
        labels = np.concatenate([own for _, own in made])
        found: dict[str, list[int]] = {}
        for name, label in zip((name for page in trees for name in page.names), labels):
            for token in tokens(name):
                found.setdefault(token, [0, 0])[label] += 1
        self.weights = {token: float(np.log((yes + 1) / (no + 1))) for token, (no, yes) in found.items()}
        self.seen = Remembered(self.weigh, 100_000)
        self.trees: BoostedTrees = fit_boosted_trees(node_features(trees, self.seen)[0], labels)

    def weigh(self, name: tuple[str, str]) -> tuple[float, float]:
        """Lowest and highest weight of an element's tokens; unknown ones weigh nothing."""
        own = [self.weights.get(token, 0.0) for token in tokens(name)]
        return min(own), max(own)

    def extract(self, sources: list[str]) -> list[str]:
        """The main text of each page."""
        pages = [parse(source) for source in sources]
        features, first = node_features(pages, self.seen)
        logits = np.split(self.trees.logits(features), first[1:])
        return ["\n".join(decode(page, own)) for page, own in zip(pages, logits)]


@lru_cache(maxsize=1)
def main_text_model() -> MainTextModel:
    """The model, trained once in each process; every process gets the same."""
    return MainTextModel()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page."""
    shared = pages.sparkSession.sparkContext.broadcast(main_text_model())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in sliced(batches, "html", 1 << 20):
            texts = model.extract([source.as_py() or "" for source in batch["html"]]) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, f"page_id {kind['page_id']}, url {kind['url']}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages", "page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))
