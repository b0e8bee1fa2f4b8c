"""Main text of web pages by a tree-structured graphical model.

The blocks of a page form a tree.  Each is content or not; its tag, names and text
speak for one or the other, and a block tends to be what its parent is.  Messages
passed from the leaves to the root and back give every block's exact marginal
probability.  The weights are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages that the model is trained on at most, chosen by a hash of their id.
TRAINING_PAGES = 300

#: Elements that start a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html iframe li main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead title tr ul".split())
#: Elements whose text is never shown.
HIDDEN = frozenset("script style template noscript svg math object".split())
#: A new element of these kinds ends an open one of the same kind.
SELF_ENDING = frozenset("p li dt dd option tr td th".split())
#: Elements that stand in articles and around them alike; what they hold follows from their place.
PLAIN = frozenset("body dd div dl dt h1 h2 h3 h4 h5 h6 html li ol p pre table tbody td th tr ul".split())
CONTENT_NAMES = frozenset("article main content post entry story".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form header menu nav"
    " copyright disclaimer dialog hidden login modal navbar navigation newsletter notice pagination popup promo related replies respond search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())


#: Names such as "has-sidebar" speak of other blocks.
_ABSENT = re.compile(r"\b(has|with|without|no)[-_][a-z]+")


class Block:
    __slots__ = ("tag", "names", "parent", "parts", "linked", "size")

    def __init__(self, tag: str, names: frozenset[str], parent: int):
        self.tag, self.names, self.parent = tag, names, parent
        self.parts: list[tuple[int, str]] = []
        self.linked = self.size = 0


class _Reader(HTMLParser):
    """Collects the tree of blocks; a run of text belongs to the innermost open block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.open = [Block("html", frozenset(), -1)], [0]
        self.run: list[str] = []
        self.order = self.hidden = self.links = 0

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.blocks[self.open[-1]].parts.append((self.order, text))
            self.order += 1
        self.run = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in HIDDEN:
            self.hidden += 1
        elif tag == "a":
            self.links += 1
        elif tag in ("br", "img"):
            self.run.append(" ")
        elif tag in BLOCKS:
            self.end_run()
            if tag in SELF_ENDING and self.blocks[self.open[-1]].tag == tag or self.blocks[self.open[-1]].tag == "p":
                self.open.pop()
            names = frozenset(re.findall(r"[a-z]+", _ABSENT.sub(" ", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())))
            if any(k == "hidden" or k == "style" and re.search(r"display\s*:\s*none", v or "") for k, v in attrs):
                names |= {"hidden"}
            self.blocks.append(Block(tag, names, self.open[-1]))
            if tag != "hr":
                self.open.append(len(self.blocks) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.hidden = max(0, self.hidden - 1)
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            self.end_run()
            for k in range(len(self.open) - 1, 0, -1):
                if self.blocks[self.open[k]].tag == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            block = self.blocks[self.open[-1]]
            block.size += len(data)
            block.linked += len(data) if self.links else 0
            self.run.append(data)


def read_blocks(html: str | None) -> list[Block]:
    """The blocks of a page, parents before their children."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_run()
    return reader.blocks


def set_aside(blocks: list[Block]) -> list[bool]:
    """Blocks whose tag or names say that they are no content, and what lies in them, but for an article of its own."""
    out: list[bool] = []
    for b in blocks:
        named = b.tag not in ("html", "body") and bool((b.names | {b.tag}) & OTHER_NAMES)
        out.append(named or b.parent >= 0 and out[b.parent] and b.tag not in ("article", "main"))
    return out


def _signs(block: Block) -> list[str]:
    out = [] if block.tag in PLAIN else [f"tag {block.tag}"]
    out += [f"size {min(6, int(math.log(block.size + 1)))}", f"linked {round(4 * block.linked / max(1, block.size))}"]
    return out + ["named content"] * bool((block.names | {block.tag}) & CONTENT_NAMES)


class PageModel(NamedTuple):
    """``weights``: the log-ratio of each sign's share among content blocks and others.

    ``same``: the log-odds that a block is content given that its parent is, or is not.
    """

    weights: dict[str, float]
    same: tuple[float, float]


def marginals(blocks: list[Block], model: PageModel) -> list[float]:
    """The probability that each block is content, by one pass of messages up the tree and one down.

    Blocks set aside by name are known not to be content wherever they stand, so they tell their parents nothing.
    """
    known = set_aside(blocks)
    own = [sum(model.weights.get(s, 0.0) for s in _signs(b)) for b in blocks]
    own[0] -= 10.0  # a page as a whole is not its article
    chance = [1 / (1 + math.exp(-x)) for x in model.same]

    def passed(odds: float, up: bool) -> float:
        p = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        if up:
            return math.log((chance[0] * p + (1 - chance[0]) * (1 - p)) / (chance[1] * p + (1 - chance[1]) * (1 - p)))
        yes = p * chance[0] + (1 - p) * chance[1]
        return math.log(yes / (1 - yes))

    inner, message = own[:], [0.0] * len(blocks)
    for k in range(len(blocks) - 1, 0, -1):
        message[k] = 0.0 if known[k] else passed(inner[k], True)
        inner[blocks[k].parent] += message[k]
    whole = inner[:]
    for k in range(1, len(blocks)):
        whole[k] = -30.0 if known[k] else inner[k] + passed(whole[blocks[k].parent] - message[k], False)
    return [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in whole]


def label_by_markup(blocks: list[Block]) -> list[bool] | None:
    """Labels of a page that marks its own article: blocks within it that are not set aside."""
    labels: list[bool] = []
    for b, aside in zip(blocks, set_aside(blocks), strict=True):
        labels.append(not aside and (b.tag in ("article", "main") or b.parent >= 0 and labels[b.parent]))
    return labels if any(labels) else None


def _unmarked(block: Block) -> Block:
    """The block as it would stand on a page whose tags and names say nothing."""
    plain = Block("div" if block.tag in CONTENT_NAMES | OTHER_NAMES else block.tag, frozenset(), block.parent)
    plain.parts, plain.size, plain.linked = block.parts, block.size, block.linked
    return plain


def train(pages: list[tuple[list[Block], list[bool]]]) -> PageModel:
    """Count how often signs come with content and without, and how often content lies within content and without.

    Each page counts twice, the second time without telling tags and names, so that
    the size and links of blocks carry pages that do not mark their article.
    """
    pages = pages + [([_unmarked(b) for b in blocks], labels) for blocks, labels in pages]
    rows = [(b, labels[b.parent] if b.parent >= 0 else None, own) for blocks, labels in pages for b, own in zip(blocks, labels, strict=True)]
    signs = Counter((s, own) for b, _, own in rows for s in _signs(b))
    pairs, total = Counter((parent, own) for _, parent, own in rows), Counter(own for *_, own in rows)
    share = lambda sign, own: (signs[sign, own] + 0.5) / (total[own] + 1)
    return PageModel({s: math.log(share(s, True) / share(s, False)) for s in {s for s, _ in signs}},
                     tuple(math.log((pairs[k, True] + 0.05 * total[k] + 1) / (pairs[k, False] + 0.05 * total[k] + 1)) for k in (True, False)))


def main_text(html: str | None, model: PageModel) -> str:
    """The blocks that are rather content than not, in page order, one a line."""
    blocks = read_blocks(html)
    parts = [part for b, p in zip(blocks, marginals(blocks, model), strict=True) if p > 0.5 for part in b.parts]
    return "\n".join(text for _, text in sorted(parts))


def extract_pages(pages: DataFrame, model: PageModel) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``; a null page has an empty text."""

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(html, model) for html in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"].astype("Int64"), "url": frame["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page; pages that mark their own article serve as labelled ones."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    sample = pages.where("html is not null").select("page_id", "html").orderBy(F.xxhash64("page_id")).limit(TRAINING_PAGES).toPandas()
    read = [read_blocks(html) for html in sample["html"]]
    return extract_pages(pages, train([(b, y) for b in read if (y := label_by_markup(b))]))
