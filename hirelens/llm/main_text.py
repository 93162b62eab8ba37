"""The main text of web pages: flat text blocks, sorted out by a small decision tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from hirelens.llm.batches import by_bytes

#: Where a block stands in its page: in none of the others, in an article, in a form, or in a part beside the text.
PAGE, ARTICLE, FORM, ASIDE = range(4)

#: Blocks labelled by hand: one line for each made-up page; each block is ``place words/linked words``,
#: and ``+`` marks main text. The places are p(age), a(rticle), f(orm) and s for parts aside.
LABELLED_BLOCKS = """
s6/6 s9/0 +a7/0 +a60/0 +a85/2 +a3/0 +a40/0 s12/0
s5/5 s14/0 +a4/0 +a1/0 +a2/0 s9/0
s8/8 +a9/9 +a12/0 +a120/6 +a1/1 +a30/30 s4/4
+a11/0 s20/0 +a45/0 f6/0 +a70/3 f2/0 s30/2 s80/0
+a2/0
s3/3 s2/0 +a5/0 s7/7 s60/4 s45/0
p4/4 p3/3 p5/5 +p8/0 +p70/0 +p55/3 +p6/0 +p90/1 p5/5 p7/3
p1/1 p1/1 p2/2 p1/1 +p9/0 +p40/2 +p35/0 p3/3 p2/2 p8/1
p2/2 p2/2 +p6/0 +p110/4 +p25/0 +p65/0 p4/4 p4/4 p3/3
s7/7 p6/6 +p10/0 +p50/0 +p48/1 f5/0 f3/0 s11/1
f2/0 f3/0 f1/0 p12/12 p3/3 p4/4
f4/0 f12/0 f6/1 +p9/0 +p80/0 +p44/0
p20/20 p18/15 p6/6 p9/9 +p7/0 +p33/1 +p75/2 p10/9
s5/5 +a6/0 +a3/3 +a2/1 +a50/0 +a4/4 +a8/5 +a70/12 +a5/1 s6/0
s4/4 +a5/0 +a110/0 +a2/2 +a8/4 +a1/1 +a6/6 s3/3
f3/3 f4/4 f4/4 +f8/0 +f60/0 +f90/2 +f40/0 f2/0 f5/5
+p30/0
+p3/0
+p12/0 +p14/0
"""

# Elements that begin and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td"
    " tfoot th thead tr ul".split()
)
# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't text to read, although it may contain text.
_SILENT = frozenset("audio button canvas datalist head iframe map math noscript object select svg template video".split())
_PLACES = {"article": ARTICLE, "main": ARTICLE, "form": FORM} | dict.fromkeys("aside dialog footer header menu nav search".split(), ASIDE)
_ROLES = {"article": ARTICLE, "main": ARTICLE, "form": FORM} | dict.fromkeys(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split(), ASIDE
)
# First or last words in the class or id of parts that stand beside the text.
_ASIDE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies copyright disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
    " widgets".split()
)
# Elements that a head may hold.
_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp|noframes)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-zA-Z!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """Text without markup between two block elements."""

    text: str
    place: int
    words: int
    linked: int


def _place(name: str, values: dict[str, str], around: int) -> int:
    """The place of an element's content, given that of the element ``around`` it."""
    if name == "main":
        return ARTICLE
    if around == ASIDE or name in ("html", "body"):
        return around
    found = _ROLES.get(values.get("role", "").lower(), _PLACES.get(name, around))
    if name == "header" and around == ARTICLE:  # an article's own header holds its title
        found = ARTICLE
    if name == "article":
        return found
    for label in f"{values.get('class', '')} {values.get('id', '')}".split():
        words = [w.lower() for w in _WORDS.findall(label)]
        # "no-sidebar" and "content-with-ads" only describe the layout.
        if words and not {"has", "no", "with", "without"} & set(words):
            if {words[0], words[-1]} & _ASIDE_NAMES or (words[-1] == "header" and around == PAGE):
                return ASIDE
    return found


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(text)}


def _hidden(values: dict[str, str]) -> bool:
    return "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", "")) is not None


def blocks_of(page: str) -> list[Block]:
    """The text blocks of an HTML page in order, with white space and character references resolved."""
    blocks: list[Block] = []
    pieces: list[str] = []
    linked = 0
    # Open elements with the place and silence that their content has.
    open_elements: list[tuple[str, int, bool]] = [("", PAGE, False)]
    in_link = False

    def read(text: str) -> None:
        nonlocal linked
        if text and not open_elements[-1][2]:
            text = html.unescape(text)
            pieces.append(text)
            if in_link:
                linked += len(text.split())

    def close_block() -> None:
        nonlocal linked
        words = "".join(pieces).split()
        if words:
            blocks.append(Block(" ".join(words), open_elements[-1][1], len(words), min(linked, len(words))))
        pieces.clear()
        linked = 0

    at = 0
    for tag in _MARKUP.finditer(page):
        read(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            pieces.append(" ")
        if name in _BLOCKS:
            close_block()
        if tag[2]:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), 0)
            if depth:
                del open_elements[depth:]
        elif name not in _VOID and not tag[4].endswith("/"):
            values = _attributes(tag[4]) if tag[4] else {}
            if name in _BLOCKS or name in _SILENT or _hidden(values):
                if name == "body" or (open_elements[-1][0] == "head" and name not in _HEAD):
                    del open_elements[1:]  # the end of the head was left out
                if name in ("p", "li", "option", "tr", "td", "th", "dt", "dd") and open_elements[-1][0] == name:
                    open_elements.pop()  # its end tag was left out
                _, around, silent = open_elements[-1]
                silent = silent or name in _SILENT or _hidden(values)
                open_elements.append((name, _place(name, values, around), silent))
    read(page[at:])
    close_block()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """For each block its place, and the words and share of linked words of it and of its neighbours."""
    table = np.array([(b.place, b.words, b.linked / b.words) for b in blocks]).reshape(-1, 3)
    edge = np.zeros((1, 2))
    own = table[:, 1:]
    return np.hstack([table[:, :1], own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


class DecisionTree:
    """A binary classification tree: each split lowers the Gini impurity most."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 6):
        self.split, self.answer = None, bool(2 * labels.sum() >= len(labels))
        if depth == 0 or labels.all() or not labels.any():
            return
        best = len(labels) * self._impurity(labels)
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for cut in (values[1:] + values[:-1]) / 2:
                low = rows[:, column] <= cut
                mixed = low.sum() * self._impurity(labels[low]) + (~low).sum() * self._impurity(labels[~low])
                if mixed < best - 1e-9:
                    best, self.split = mixed, (column, cut)
        if self.split:
            low = rows[:, self.split[0]] <= self.split[1]
            self.low, self.high = (DecisionTree(rows[part], labels[part], depth - 1) for part in (low, ~low))

    @staticmethod
    def _impurity(labels: np.ndarray) -> float:
        share = labels.mean()
        return share * (1 - share)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Whether each row is main text."""
        if self.split is None:
            return np.full(len(rows), self.answer)
        low = rows[:, self.split[0]] <= self.split[1]
        found = np.empty(len(rows), dtype=bool)
        found[low], found[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return found


def train_tree(labelled: str = LABELLED_BLOCKS) -> DecisionTree:
    """The tree learned from ``labelled`` blocks, written as in :data:`LABELLED_BLOCKS`."""
    rows, labels = [], []
    for page in labelled.strip().splitlines():
        found = re.findall(r"(\+?)([pafs])(\d+)/(\d+)", page)
        blocks = [Block("", "pafs".index(place), int(words), int(linked)) for _, place, words, linked in found]
        rows.append(features(blocks))
        labels += [mark == "+" for mark, *_ in found]
    return DecisionTree(np.vstack(rows), np.array(labels))


def main_text(page: str, tree: DecisionTree) -> str:
    """The blocks of ``page`` that ``tree`` takes for main text, one on each line."""
    blocks = blocks_of(page)
    if not blocks:
        return ""
    return "\n".join(b.text for b, main in zip(blocks, tree.predict(features(blocks))) if main)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the column ``html``, which it replaces.

    Main text is the article without menus, headers, footers, sidebars, notices, adverts, forms
    and reader comments. White space within a block is one space; blocks stand on lines of
    their own. A page that is null, empty or without main text gives an empty text. Repeated rows
    each give their own; a column of ``pages`` that is already called ``text`` is replaced.
    """
    pages = pages.drop("text").withColumn("html", pages["html"].cast("string"))
    others = [f for f in pages.schema.fields if f.name != "html"]
    schema = StructType([*others, StructField("text", StringType())])
    tree = train_tree()

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "html"):
            texts = [main_text(page or "", tree) for page in batch.column("html").to_pylist()]
            columns = [batch.column(f.name) for f in others]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=schema.names)

    return pages.mapInArrow(extracted, schema)
