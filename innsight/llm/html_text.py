"""Main text of web pages by a two-pass block classification.

The first pass judges each block by itself, from stop-word density, length and link density; the
second gives undecided short blocks the label of their nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section table td th tr ul".split()
)
FURNITURE_TAGS = frozenset("nav header footer aside form button select dialog menu".split())
# Containers that their class, id or role can name as furniture; a paragraph is text whatever its class.
LABELLED_TAGS = frozenset("article div section ul ol table".split())
LABELS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Whole names: "site-footer" and "share-buttons" are furniture, "has-sidebar" is a page that has some.
FURNITURE_LABEL = re.compile(
    r"(?:(?:site|page|main|top|bottom|global|primary|secondary|cookie|social|user|post|article|left|right)[-_])*"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|header|menu|nav|navigation|navbar|newsletter|"
    r"notice|popup|promo|related|share|sidebar|social|sponsored|subscribe)"
    r"(?:[-_](?:area|articles|banner|bar|box|buttons?|consent|container|form|inner|items?|left|links?|list|menu|"
    r"notice|posts|right|section|slot|top|widget|wrapper|\d+))*",
    re.I,
)
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that it for as with was on be at by this are or from "
    "der die das und ist von zu den ein eine nicht mit auf für im sich des dem "
    "le la les de et un une des du que qui est dans pour sur pas au avec "
    "el los las y en es por con para una del se su al lo como".split()
)
GOOD, BAD, OPEN = 1, -1, 0
SHORT = 70
MAX_LINK_SHARE = 0.5
MIN_STOP_SHARE = 0.1


def is_furniture(attributes: str) -> bool:
    """Whether a class, id or role among the attributes of a tag names page furniture."""
    return any(FURNITURE_LABEL.fullmatch(name) for m in LABELS.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split())


def blocks(page: str) -> Iterator[tuple[str, int, bool]]:
    """``(text, link characters, inside the article element)`` of each block outside furniture."""
    parts: list[str] = []
    links = pos = in_link = article = depth = 0
    skipped = ""

    def take(end: int) -> None:
        nonlocal links
        if not skipped and end > pos:
            piece = html.unescape(page[pos:end])
            parts.append(piece)
            links += len(piece) if in_link else 0

    for tag in MARKUP.finditer(page):
        take(tag.start())
        pos = tag.end()
        name, closing = (tag[3] or "").lower(), tag[2] == "/"
        if name in BLOCK_TAGS or name in FURNITURE_TAGS:
            if text := " ".join("".join(parts).split()):
                yield text, links, article > 0
            parts, links = [], 0
        elif name == "br":
            parts.append(" ")
        if skipped and name == "main" and not closing:
            skipped = ""  # a page has one main part, so furniture before it was left open
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
        elif not closing and name in LABELLED_TAGS and is_furniture(tag[4]):
            skipped, depth = name, 1
        elif name in ("article", "main"):
            article = max(0, article - 1) if closing else article + 1
        elif name == "a":
            in_link = not closing
        elif not closing and name in FURNITURE_TAGS and not (name == "header" and article):
            skipped, depth = name, 1
    take(len(page))
    if text := " ".join("".join(parts).split()):
        yield text, links, article > 0


def first_label(text: str, links: int, inside: bool) -> int:
    """Label of a block by itself.  Links are no sign of furniture inside the article."""
    if links > MAX_LINK_SHARE * len(text) and not inside:
        return BAD
    words = [w.strip(".,;:!?\"'()#*$%&|").lower() for w in text.split()]
    dense = sum(w in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words)
    return GOOD if dense and len(text) >= SHORT else OPEN


def main_text(page: str) -> str:
    """Article text, one line per block.  Pages with an article element are judged inside it.  Where
    no block is surely text, as in other languages, all undecided ones are kept."""
    found = list(blocks(page))
    inside = [b for b in found if b[2]]
    labels = [first_label(*block) for block in inside or found]
    before, after = [], []
    last = OPEN
    for label in labels:
        last = label or last
        before.append(last)
    last = OPEN
    for label in reversed(labels):
        last = label or last
        after.append(last)
    default = GOOD if inside else BAD
    if GOOD not in labels:
        return "\n".join(text for (text, _, _), label in zip(inside or found, labels) if label == OPEN)
    kept = []
    for (text, _, _), label, left, right in zip(inside or found, labels, before, reversed(after)):
        nearest = GOOD if GOOD in (left, right) else (default if inside else left or right or default)
        if (label or nearest) == GOOD:
            kept.append(text)
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """Text of every row of ``pages(page_id, url, html)``; empty for a NULL or textless page.
    Repeated rows are each extracted; further columns are ignored."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts]).astype({"page_id": "Int64"})

    return pages.select("page_id", "url", "html").mapInPandas(
        run, "page_id bigint, url string, text string, n_chars bigint"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
