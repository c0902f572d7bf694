"""Main text of web pages by the text ratios of their tag paths.

Blocks of text are gathered per path from the root to the element that holds
them.  Paths with much text and punctuation per block, smoothed over neighbouring
paths, tell which element contains the content.  All text in that element stays,
short list items, table cells and captions too, except for boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A quote opens a value only after an equals sign; elsewhere it is a plain character.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|"
                    r"<(/?)([A-Za-z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.S)
_RAW = {"script", "style", "textarea", "noscript", "template", "svg", "title", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
_BOILERPLATE = {"nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "head"}
_BOILERPLATE_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|menu|nav\w*|"
                               r"newsletter|notice|popup|promo|related|share|sidebar|social|sponsor\w*)(?:$|[\s_-])", re.I)
#: What a head may hold; any other element ends it.
_IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements whose names tell of the page or of a topic, not of their own role.
_UNNAMED = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?]")
#: Paths below this share of the page's mean measure do not tell where the content is.
THRESHOLD = 0.2

#: Number and tag of each element around a block, outermost first.
Outer = tuple[tuple[int, str], ...]
Block = tuple[Outer, set[int], str]


def text_blocks_of(html: str) -> list[Block]:
    """``(elements around it, those named like boilerplate, text)`` of each
    block in page order, without what is boilerplate by its tag.

    A paragraph or list item that is not closed ends where the next one begins,
    an open head where the body begins.  A form counts as named like boilerplate,
    as some pages wrap all their content in one.
    """
    stack: list[tuple[str, bool, bool, int]] = []
    blocks, parts, last = [], [], 0

    def flush():
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text and not any(bad for _, bad, _, _ in stack):
            blocks.append((tuple((at, tag) for tag, _, _, at in stack), {at for _, _, named, at in stack if named}, text))

    while match := _TOKEN.search(html, last):
        parts.append(html[last:match.start()])
        last = match.end()
        if not match[2]:
            continue
        closing, tag = bool(match[1]), match[2].lower()
        if tag in _INLINE:
            parts.append(" " if tag == "br" else "")
            continue
        flush()
        if not closing and tag not in _IN_HEAD and stack and stack[-1][0] == "head":
            stack.pop()
        if tag == "svg" and match[3].endswith("/"):
            continue
        if closing:
            open_ = [t for t, *_ in stack]
            if tag in open_:
                del stack[len(open_) - 1 - open_[::-1].index(tag):]
        elif tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, last)
            last = end.end() if end else len(html)
        elif tag not in _VOID:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th") and stack and stack[-1][0] == tag or (
                    stack and stack[-1][0] == "p"):
                stack.pop()
            names = " ".join("".join(found) for found in _NAMES.findall(match[3]))
            stack.append((tag, tag in _BOILERPLATE and not (tag == "header" and any(t == "article" for t, *_ in stack)),
                          tag == "form" or tag not in _UNNAMED and bool(_BOILERPLATE_NAME.search(names)), last))
    parts.append(html[last:])
    flush()
    return blocks


def _rich(blocks: list[Block]) -> list[Block]:
    """The blocks whose paths have much text and punctuation per block."""
    paths = ["/".join(tag for _, tag in outer) for outer, _, _ in blocks]
    number = {path: i for i, path in enumerate(dict.fromkeys(paths))}
    sums = np.zeros((3, len(number)))
    for path, (_, _, text) in zip(paths, blocks):
        sums[:, number[path]] += 1, len(text), len(_PUNCTUATION.findall(text))
    fused = sums[1] / sums[0] * (1 + sums[2] / sums[0])
    smooth = np.convolve(np.pad(fused, 1, mode="edge"), np.array([0.25, 0.5, 0.25]), "valid")
    rich = smooth >= THRESHOLD * smooth.mean()
    return [block for path, block in zip(paths, blocks) if rich[number[path]]]


def _container(blocks: list[Block]) -> Outer:
    """The innermost element around all ``blocks``, or the article it is part of."""
    around = [outer[:-1] for outer, _, _ in blocks]
    shared = tuple(level[0] for level in takewhile(lambda level: len(set(level)) == 1, zip(*around)))
    whole = next((i for i, (_, tag) in enumerate(shared) if tag in ("article", "main")), len(shared))
    return shared[:whole + 1]


def main_text(html: str | None) -> str:
    """Content blocks joined by blank lines; NULL gives an empty text.

    An element named like boilerplate is none if it holds most of the rich text.
    """
    blocks = text_blocks_of(html or "")
    if any(named for _, named, _ in blocks):
        held, total = Counter(), 0
        for _, named, text in _rich(blocks):
            held.update(dict.fromkeys(named, len(text)))
            total += len(text)
        blocks = [block for block in blocks if all(2 * held[at] > total for at in block[1])]
    if not blocks:
        return ""
    container = _container(_rich(blocks))
    return "\n\n".join(text for outer, _, text in blocks if outer[:len(container)] == container)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``, from the whole html."""
    rows = pages.select("page_id", "url", "html")

    def extract(batches):
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return rows.mapInArrow(extract, rows.withColumnRenamed("html", "text").schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
