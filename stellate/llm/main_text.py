"""Main text of web pages by tag-path ratios.

Every piece of visible text hangs on a path of block elements (``body/article/p``).
Article text sits on few paths that carry much text and punctuation; menus and
lists of links sit on paths that carry little. Per page the text and punctuation
of each path are summed and divided by the number of its blocks, the ratios are
smoothed along the page and multiplied, and blocks on paths under a threshold are
dropped. The ``article`` or ``main`` element with most of the selected text, or else the
smallest container of all of it, is the article; its other blocks, such as headings and
lists of links, come with it.

Labels such as "sidebar" mark an element as page furniture, however much text it holds.
They may also speak of the layout around the article ("has-sidebar"). So a labelled
element counts as layout if it holds the ``main`` element, or, on pages without an
``article`` elsewhere, an ``article`` that isn't a comment or a teaser. If nothing else
is left of a page, its outermost labelled elements are looked into.
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stellate.llm.tables import table

#: Elements whose content is never read. Scripts and styles without an end tag take the rest of the page.
RAW = "script|style|title|template|iframe|svg|select|textarea|noscript|button|object|canvas"
#: Block elements; other elements leave the path as it is.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Block elements that an opening tag of the key ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements around which a missing end tag isn't made up.
WALLS = frozenset("html body article section div table ul ol dl main aside form nav footer header td th blockquote".split())
#: Elements that can be the article.
CONTAINERS = frozenset("article body center div main section table tbody td".split())
#: Elements that hold no article text.
FURNITURE = frozenset("aside dialog fieldset footer form menu nav".split())
#: Words in an element's class, id or role that mark page furniture, adverts, notices and comments.
LABELS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination popup promo promotion related"
    " replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
    " complementary contentinfo alert".split()
)
#: Labels of lists whose entries may be ``article`` elements themselves.
LISTS = frozenset("comment comments disqus promo promotion related replies respond sponsor sponsored".split())
#: Words before a label that make it speak of the page's layout: "has-sidebar", "page-with-comments".
LAYOUT = frozenset("has no with without".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*+>.*?</(?P=raw)\s*>|<(?:script|style)\b.*\Z"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<end2>/?)(?P<name2>[a-z][^\s/>]*+)(?P<rest2>[^>]*+)>|<[!?][^>]*+>",
    re.S | re.I,
)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Half width of the smoothing along the page, in blocks, and its weights.
SMOOTH = np.array([0.25, 0.5, 0.25])
#: A block is content if its fused ratio reaches this share of the page's mean.
THRESHOLD = 0.3


def page_blocks(page: str) -> list[tuple[tuple[tuple[str, int], ...], str, int]]:
    """Visible blocks in page order: path of (element, its number), text, and characters inside links."""
    stack: list[tuple[str, int, bool]] = []
    blocks: list[tuple[tuple[tuple[str, int], ...], str, int]] = []
    labelled: dict[int, frozenset[str]] = {}
    named: list[tuple[str, list[int]]] = []
    text: list[str] = []
    linked, in_link, number, at = 0, False, 0, 0

    def flush() -> None:
        nonlocal linked, text
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined and not any(s[2] for s in stack):
                blocks.append((tuple((s[0], s[1]) for s in stack), joined, min(linked, len(joined))))
            text = []
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            text.append(piece)
            linked += in_link * len(piece.strip())

    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        name = (token["name"] or token["name2"] or "").lower()
        if not name:
            continue
        closing = token["end"] or token["end2"]
        if name == "a":
            in_link = not closing
        elif name == "br":
            text.append(" ")
        elif name in BLOCKS:
            flush()
            in_link = False
            if closing:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == name:
                        del stack[i:]
                        break
                continue
            ends = ENDS.get(name, {"p"})
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ends:
                    del stack[i:]
                    break
                if stack[i][0] in WALLS:
                    break
            if name == "hr":
                continue
            number += 1
            if name in ("article", "main"):
                named.append((name, [s[1] for s in stack] + [number]))
            if found := labels(name, token["rest"] or token["rest2"] or ""):
                labelled[number] = found
            stack.append((name, number, furniture(name, stack)))
    add(page[at:])
    flush()
    gone = labelled.keys() - layout(labelled, named)
    while True:
        left = [b for b in blocks if not any(step in gone for _, step in b[0])]
        if left or not blocks:
            return left
        gone = gone - {next(step for _, step in path if step in gone) for path, _, _ in blocks}


def layout(labelled: dict[int, frozenset[str]], named: list[tuple[str, list[int]]]) -> set[int]:
    """Labelled elements around the article. ``named`` holds the numbers from the root to each ``article`` or ``main``."""
    around = {step for name, path in named if name == "main" for step in path}
    free = labelled.keys() - around
    if all(any(step in free for step in path) for _, path in named):
        around.update(
            step for _, path in named if not any(labelled.get(s, frozenset()) & LISTS for s in path) for step in path
        )
    return around


def furniture(name: str, above: list[tuple[str, int, bool]]) -> bool:
    """Whether an element is page furniture by its name."""
    return name in FURNITURE or (name == "header" and not any(s[0] in ("article", "main") for s in above))


def labels(name: str, attributes: str) -> frozenset[str]:
    """Words in an element's class, id or role that mark page furniture."""
    if name in ("html", "body", "main") or "=" not in attributes:
        return frozenset()
    found = set()
    for value in _LABEL.findall(attributes):
        for token in "".join(value).split():
            parts = [part.lower() for part in _PART.findall(token)]
            if not LAYOUT.intersection(parts):
                found.update(LABELS.intersection(parts))
    return frozenset(found)


def main_text(page: str | None) -> str:
    """The article of one page; empty for null, for pages without text and for pages of links only."""
    whole = page_blocks(page or "")
    blocks = [b for b in whole if b[2] <= 0.5 * len(b[1])]
    if not blocks:
        return ""
    chars, marks, count = Counter(), Counter(), Counter()
    paths = ["/".join(step[0] for step in b[0]) for b in blocks]
    for path, (_, text, linked) in zip(paths, blocks, strict=True):
        chars[path] += len(text) - linked
        marks[path] += len(PUNCTUATION.findall(text))
        count[path] += 1
    ratio = np.array([[chars[p] / count[p], 1 + marks[p] / count[p]] for p in paths])
    padded = np.pad(ratio, ((1, 1), (0, 0)), mode="edge")
    fused = np.prod([np.convolve(padded[:, i], SMOOTH, "valid") for i in range(2)], axis=0)
    chosen = fused >= THRESHOLD * fused.mean()
    held: Counter[tuple[tuple[str, int], ...]] = Counter()
    for (path, text, _), keep in zip(blocks, chosen, strict=True):
        inside = [i for i, (name, _) in enumerate(path) if name in ("article", "main")]
        if keep and inside:
            held[path[: inside[0] + 1]] += len(text)
    if held:
        article = max(held, key=held.__getitem__)
    else:
        article = tuple(os.path.commonprefix([b[0] for b, keep in zip(blocks, chosen, strict=True) if keep]))
        while article and article[-1][0] not in CONTAINERS:
            article = article[:-1]
    return " ".join(text for path, text, _ in whole if path[: len(article)] == article)


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame, source: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page as column ``into``.

    Pages are independent of each other, so there is no shuffle. Null and empty
    pages get an empty text; the other columns stay, except an earlier ``into``.
    """
    return pages.withColumn(into, _main_texts(F.col(source)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every web page."""
    pages = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
