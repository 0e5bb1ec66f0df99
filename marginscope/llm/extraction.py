"""Main text of web pages from flat text blocks.

A page is cut into blocks at block-level tags.  A small decision tree decides for
each block whether it is main text, from its number of words and the share of
them in links, the same of its neighbours, and whether an enclosing element
says that it is article or boilerplate.  The tree is grown from the labelled
blocks in :data:`LABELLED_PAGES`.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose contents are never text of the page.
UNREAD = frozenset("script style title noscript template svg math iframe object textarea select button".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr br".split()
)
ARTICLE = frozenset(["article", "main"])
BOILERPLATE = frozenset(["nav", "footer", "aside", "form", "dialog", "menu"])
# A name in class, id or role says that an element is boilerplate if it is made up of these
# words, and of no others than COMPANIONS: ``related-posts``, but not ``related-work``.
MARKS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice comment comments"
    " replies disqus sidebar menu navbar navigation breadcrumb breadcrumbs footer share social related newsletter popup modal".split()
)
COMPANIONS = frozenset(
    "area articles bar block box button buttons column container form group header inner item items left link links list main"
    " media outer page panel post posts primary reader readers respond right secondary section site slot thread title top unit"
    " user widget widgets wrap wrapper".split()
)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.IGNORECASE)
_WORDS_IN_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+|[^<>]*)>|<[!?/][^<>]*>", re.DOTALL
)

# Blocks of sample pages in page order, made up for training: words, share of
# words in links, place (1 in an article, -1 in boilerplate, 0 neither), and
# whether the block is main text.
LABELLED_PAGES = (
    ((1, 1, -1, 0), (1, 1, -1, 0), (2, 1, -1, 0), (9, 0, -1, 0), (11, 0, 1, 1), (60, 0, 1, 1), (4, 0, 1, 1), (90, 0.02, 1, 1), (12, 0, -1, 0)),
    ((2, 1, -1, 0), (8, 0, 1, 1), (1, 0, 1, 1), (2, 0, 1, 1), (35, 0.1, 1, 1), (5, 1, 1, 1), (70, 0, 1, 1), (25, 0, -1, 0), (40, 0.1, -1, 0)),
    ((1, 1, 0, 0), (2, 1, 0, 0), (1, 1, 0, 0), (9, 0, 0, 1), (45, 0, 0, 1), (80, 0.03, 0, 1), (14, 0, 0, 1), (66, 0, 0, 1), (6, 1, 0, 0), (7, 1, 0, 0)),
    ((2, 1, 0, 0), (2, 1, 0, 0), (2, 0, 0, 1), (2, 0, 0, 1)),
    ((2, 0, 0, 1),),
    ((1, 0, 0, 1), (1, 0, 0, 1), (3, 1, 0, 0)),
    ((2, 0, 0, 1), (14, 0, 0, 1), (2, 1, 0, 0), (25, 0, 0, 1), (3, 1, 0, 0), (16, 0, 0, 1), (1, 1, 0, 0)),
    ((2, 0, 0, 1), (3, 0, 0, 1), (2, 1, 0, 0), (2, 0, 0, 0), (2, 1, 0, 0)),
    ((2, 1, 0, 0), (6, 0, 0, 1), (120, 0.05, 0, 1), (5, 0, 0, 1), (95, 0, 0, 1), (3, 0, 0, 1), (50, 0.1, 0, 1), (4, 0.6, 0, 0), (3, 1, 0, 0)),
    ((30, 0, -1, 0), (3, 1, -1, 0), (12, 0, 1, 1), (150, 0, 1, 1), (200, 0.01, 1, 1), (18, 0, -1, 0), (22, 0, -1, 0), (55, 0, -1, 0)),
    # the heading of a list of links is a label, also between two lists
    ((1, 0, 0, 0), (2, 1, 0, 0), (3, 1, 0, 0), (1, 0, 0, 0), (2, 1, 0, 0), (28, 0, 0, 1), (33, 0.06, 0, 1), (41, 0, 0, 1), (5, 0.8, 0, 0), (12, 0.9, 0, 0)),
    ((2, 1, 0, 0), (2, 0, 0, 0), (3, 1, 0, 0), (1, 0, 0, 0), (1, 1, 0, 0), (15, 0, 0, 1), (9, 0, 0, 1)),
    # a short last line stays, and so does all of an article
    ((60, 0, 0, 1), (8, 0, 0, 1), (2, 1, 0, 0), (3, 1, 0, 0)),
    ((70, 0, 0, 1), (2, 0, 0, 1), (1, 1, 0, 0), (9, 0, 0, 1), (1, 0, 0, 1), (2, 1, 0, 0), (12, 0, 0, 1), (2, 0, 0, 1), (4, 1, 0, 0)),
    ((2, 0, 0, 0), (1, 1, 0, 0), (5, 0, 0, 1), (4, 0, 0, 1), (3, 0, 0, 1), (2, 1, 0, 0), (4, 0, 0, 0), (3, 1, 0, 0)),
    ((3, 0, 1, 1), (5, 1, 1, 1), (4, 1, 1, 1), (30, 0, 1, 1), (2, 0, 1, 1), (5, 1, 1, 1), (1, 0, 1, 1), (2, 1, 1, 1), (3, 1, -1, 0), (4, 0, -1, 0)),
    # a linked line within running text belongs to it
    ((20, 0.9, 0, 0), (18, 0.8, 0, 0), (10, 0, 0, 1), (75, 0, 0, 1), (6, 1, 0, 1), (90, 0, 0, 1), (8, 0.9, 0, 1), (60, 0, 0, 1), (2, 1, 0, 0), (4, 1, 0, 0)),
    ((1, 1, -1, 0), (14, 0, -1, 0), (4, 0, 1, 1), (1, 0, 1, 1), (2, 0, 1, 1), (3, 1, 1, 1), (1, 0, 1, 1), (12, 0, -1, 0), (80, 0, -1, 0)),
    ((70, 0, -1, 0), (1, 0, 1, 1), (65, 0.1, -1, 0), (45, 0, 1, 1), (2, 1, -1, 0), (33, 0, 1, 1), (90, 0, -1, 0), (2, 0, 1, 1)),
)


def _features(blocks: np.ndarray) -> np.ndarray:
    """Own values of each block (words, link share, place), then words and link
    share of the block before and after; there are none at the page's ends."""
    around = np.zeros((len(blocks) + 2, 2))
    around[1:-1] = blocks[:, :2]
    return np.hstack([blocks, around[:-2], around[2:]])


def _grow(x: np.ndarray, y: np.ndarray, depth: int):
    """A decision tree as nested (feature, cut, low side, high side); a leaf is
    the share of main text among its blocks."""
    share = float(y.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = (1.0, 0, 0.0)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, f] < cut
            impurity = sum(side.mean() * p * (1 - p) for side in (low, ~low) for p in [y[side].mean()])
            best = min(best, (round(impurity, 12), f, float(cut)))
    if best[0] >= share * (1 - share):
        return share
    _, f, cut = best
    low = x[:, f] < cut
    return f, cut, _grow(x[low], y[low], depth - 1), _grow(x[~low], y[~low], depth - 1)


def train(pages=LABELLED_PAGES, depth: int = 6):
    """Grow the tree from labelled pages."""
    tables = [np.array(page, dtype=float) for page in pages]
    return _grow(np.vstack([_features(t[:, :3]) for t in tables]), np.concatenate([t[:, 3] for t in tables]), depth)


def is_main(tree, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, cut, low, high = tree
        tree = low if row[feature] < cut else high
    return tree >= 0.5


@lru_cache(maxsize=None)
def _end_of(name: str) -> re.Pattern:
    return re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.IGNORECASE)


def is_marked(attributes: str) -> bool:
    """Whether a name in class, id or role says that an element is boilerplate."""
    for found in _NAMES.findall(attributes):
        for name in " ".join(found).split():
            words = {w.lower() for w in _WORDS_IN_NAME.findall(name)}
            if words & MARKS and words <= MARKS | COMPANIONS:
                return True
    return False


def _place(name: str, attributes: str, around: int) -> int:
    """Place of what an element holds, given the place of the element itself: 1 in an
    article, -1 in boilerplate, -2 in an element that only its names or a form mark."""
    if name in ARTICLE and (around == 0 or around == -2 and name == "main"):
        return 1  # a form or a marked element may wrap the whole page
    if name in BOILERPLATE or (name == "header" and around != 1):
        return min(around, -1) if name != "form" or around == -1 else -2
    return -2 if around != -1 and is_marked(attributes) else around


def blocks_of(html: str) -> list[tuple[str, int, float, int]]:
    """Text, words, link share and place of every block with text."""
    found: list[tuple[str, int, float, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    around: list[tuple[str, int]] = [("", 0)]  # open elements and the place of what they hold
    still_open: Counter[str] = Counter()
    in_link = False

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            links = len(unescape("".join(linked)).split())
            found.append((text, words, min(1.0, links / words), max(around[-1][1], -1)))
        parts.clear()
        linked.clear()

    at = 0
    while True:
        tag = TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            parts.append(text)
            if in_link:
                linked.append(text + " ")
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not tag[1]
            elif name == "br":
                parts.append(" ")
            continue
        closing = bool(tag[1])
        if name in UNREAD:
            if not closing and not tag[3].endswith("/"):
                end = _end_of(name).search(html, at)
                at = end.end() if end else len(html)
            continue
        end_block()
        in_link = False
        if closing:
            while still_open[name]:  # it also ends what was left open inside
                last, _ = around.pop()
                still_open[last] -= 1
                if last == name:
                    break
        elif name not in ("p", "li", "hr", "img", "meta", "link", "input", "td", "tr", "dt", "dd", "html", "body", "head"):
            around.append((name, _place(name, tag[3], around[-1][1])))
            still_open[name] += 1
    end_block()
    return found


def main_text(html: str, tree) -> str:
    """Main text of a page, its blocks joined by an empty line."""
    blocks = blocks_of(html)
    if not blocks:
        return ""
    rows = _features(np.array([b[1:] for b in blocks], dtype=float))
    return "\n\n".join(b[0] for b, row in zip(blocks, rows.tolist()) if is_main(tree, row))


def extract(pages: DataFrame, labelled=LABELLED_PAGES) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded and white space within a block becomes one
    space.  A null or empty page, or one without main text, gives an empty text, and an
    empty table no rows.  Repeated rows are kept, and pages are read whole however long
    they are, in time that grows with their length.  Other columns of ``pages`` are ignored.
    """
    tree = train(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", tree) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
