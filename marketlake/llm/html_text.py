"""Main text of web pages: flat text blocks, classified by a decision tree.

A page is cut into blocks at the boundaries of block elements. A block is known by its number of words, the share of its
words in links, both numbers for its neighbours, and the kind of container it stands in. A decision tree, trained on a
small labelled table of such blocks, tells the article from everything else.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import map_slices

#: Elements that hold no text of the page.
SILENT = "script style noscript template title svg math iframe object canvas".split()
#: Elements within a line of text; every other element ends the block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Containers of other things than the article, by element, by role and by the words of class and id.
ASIDE = set("nav header footer aside form dialog menu select textarea button".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header"
    r"|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|pager|popup|promo|related|replies|share"
    r"|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
ARTICLE = set("article main".split())
ARTICLE_WORDS = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.I)
PLACES = {"aside": 0.0, "none": 1.0, "article": 2.0}

PIECE = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)|([^<]+|<)", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in SILENT}

FEATURES = ("place", "words", "links", "words before", "links before", "words after", "links after")
#: Labelled blocks, made up to show typical pages: the seven features, and 1 for text of the article.
LABELLED = """
0  6 1.0  0 0.0 5 1.0  0
0  5 1.0  6 1.0 4 1.0  0
0  12 0.1 3 1.0 60 0.0 0
0  40 0.0 30 0.0 35 0.0 0
0  25 0.0 80 0.0 0 0.0 0
0  3 0.0  50 0.0 2 0.0 0
0  90 0.0 45 0.0 20 0.0 0
0  1 0.0  1 0.0 1 0.0 0
2  9 0.0  4 1.0 70 0.0 1
2  70 0.0 9 0.0 65 0.0 1
2  65 0.1 70 0.0 1 0.0 1
2  1 0.0  65 0.0 40 0.0 1
2  3 0.0  0 0.0 2 0.0 1
2  40 0.0 1 0.0 15 0.3 1
2  14 0.3 40 0.0 0 0.0 1
2  2 0.0  1 0.0 10 0.0 1
2  8 1.0  60 0.0 7 1.0 0
2  7 1.0  8 1.0 9 1.0 0
2  12 0.9 7 1.0 0 0.0 0
1  5 1.0  0 0.0 6 1.0 0
1  6 1.0  5 1.0 4 1.0 0
1  2 0.0  6 1.0 3 1.0 0
1  9 0.5  0 0.0 8 0.7 0
1  60 0.0 2 0.0 80 0.0 1
1  80 0.1 60 0.0 4 0.0 1
1  5 0.0  80 0.0 55 0.0 1
1  7 0.0  2 1.0 60 0.0 1
1  55 0.0 5 0.0 30 0.0 1
1  30 0.0 55 0.0 4 1.0 1
1  18 0.2 30 0.0 25 0.0 1
1  4 0.0  0 0.0 3 0.0 0
1  3 0.0  4 0.0 5 0.0 0
1  6 0.0  3 0.0 0 0.0 0
1  20 0.8 5 1.0 9 1.0 0
"""


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], dtype=float)
    return table[:, :-1], table[:, -1]


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | float:
    """A binary decision tree by Gini impurity: (feature, threshold, low side, high side), or a share of ones at a leaf."""
    if depth == 0 or len(set(y)) == 1:
        return float(y.mean())
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, f] < cut
            impurity = sum(side.sum() * y[side].mean() * (1 - y[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, f, float(cut), low
    if best is None:
        return float(y.mean())
    _, f, cut, low = best
    return f, cut, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def is_article(tree: tuple | float, features: list[float]) -> bool:
    while isinstance(tree, tuple):
        f, cut, low, high = tree
        tree = low if features[f] < cut else high
    return tree >= 0.5


def container(tag: str, attributes: str) -> str | None:
    """Whether an element holds the article, something else, or says nothing about its text."""
    known = {a.lower(): b or c or d for a, b, c, d in ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    names = f"{known.get('class', '')} {known.get('id', '')}"
    if tag in ASIDE or "hidden" in known or known.get("role", "").lower() in ASIDE_ROLES:
        return "aside"
    if tag not in ARTICLE and tag != "body" and ASIDE_WORDS.search(names):
        return "aside"
    return "article" if tag in ARTICLE or known.get("role") == "main" or ARTICLE_WORDS.search(names) else None


def blocks(page: str) -> list[tuple[str, int, int, str]]:
    """(text, words, words in links, place) of each block with text, in page order; references are decoded."""
    found: list[tuple[str, int, int, str]] = []
    open_tags: list[tuple[str, str]] = []
    text: list[str] = []
    linked: list[str] = []
    link = False

    def close_block() -> None:
        own = " ".join(html.unescape("".join(text)).split())
        if own:
            found.append((own, own.count(" ") + 1, len(html.unescape(" ".join(linked)).split()),
                          open_tags[-1][1] if open_tags else "none"))
        text.clear()
        linked.clear()

    at = 0
    while at < len(page):
        piece = PIECE.match(page, at)
        at = piece.end()
        closing, tag, attributes, plain = piece.groups()
        if plain is not None:
            text.append(plain)
            if link:
                linked.append(plain)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            link = not closing
        if tag == "br":
            text.append(" ")
        if tag in RAW_END and not closing:
            end = RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        own = None if closing or tag in INLINE and not attributes else container(tag, attributes)
        if tag in INLINE and own != "aside" and not any(t == tag for t, _ in open_tags[-1:]):
            continue
        close_block()
        if closing:
            link = False
            level = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
            if level is not None:
                del open_tags[level:]
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in ("p", "li") and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()  # these elements end where the next one begins
            around = open_tags[-1][1] if open_tags else "none"
            # What stands in a menu or a notice stays so; within an article, only such a container changes the place.
            open_tags.append((tag, around if around == "aside" or own is None else own))
    close_block()
    return found


def main_text(page: str | None, tree: tuple | float) -> str:
    """The article's blocks, one to a line."""
    own = blocks(page or "")
    numbers = [(float(words), links / words) for _, words, links, _ in own]
    around = [(0.0, 0.0), *numbers, (0.0, 0.0)]
    return "\n".join(text for k, (text, _, _, place) in enumerate(own)
                     if is_article(tree, [PLACES[place], *around[k + 1], *around[k], *around[k + 2]]))


def extract(pages: DataFrame, page: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep``, the main ``text`` (empty for a NULL page or one without an article) and ``n_chars``."""
    tree = grow_tree(*labelled_blocks())

    def work(batch: pa.RecordBatch) -> dict:
        texts = [main_text(p, tree) for p in batch["page"].to_pylist()]
        return {c: batch[c] for c in keep} | {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}

    kinds = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in keep)
    rows = pages.select(*keep, F.col(page).alias("page"))
    return map_slices(rows, work, f"{kinds}text string, n_chars long")
