"""Extract the article from raw web pages.

A page is a sequence of words and tags. Words score positive and tags
negative, and the contiguous part with the highest total is the article; one
linear scan finds it. The weights are learned from labelled pages, those that
mark their article with an ``article`` or ``main`` element. Words beside a
marked article are never part of it, and tags within one never end it, so on
such a page words count only inside the mark and tags cost next to nothing
there. On all other pages a tag costs the more, the more often its kind
stands outside of marked articles.

Elements that are never part of an article (menus, forms, adverts, reader
comments and the like) are cut out first, so one in the middle of an article
doesn't split it. Costs are learned without them too, or links and lists in
articles would be charged for those in menus.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrow import map_blocks

#: Labelled pages that the tag costs are learned from, at most about this many.
SAMPLE = 5000

#: Elements that are no part of an article, wherever they stand.
ASIDE_ELEMENTS = frozenset(
    "nav footer aside form script style noscript template iframe button select textarea svg head dialog menu".split()
)
#: Words in a class, id or role that mark any other element as no part of an article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner sidebar menu nav navigation navbar breadcrumb breadcrumbs "
    "footer comment comments disqus notice cookie cookies consent popup modal newsletter subscribe signup share social "
    "related recommended".split()
)
#: Elements that start and end a block of text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 head header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE_ELEMENTS = ("article", "main")

#: Elements whose content is no markup.
RAW_ELEMENTS = frozenset("script style textarea title".split())

#: The start of a comment, a declaration or a tag.
MARKUP = re.compile(r"<(?:(?P<comment>!--)|[!?]|(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*+))")
#: The rest of a tag; quotes count only after an equals sign.
ATTRIBUTES = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+>")
ATTRIBUTE = re.compile(r"([^\s=>\"'/]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?")

#: What a tag costs that is no sign of leaving the article.
INSIDE_COST = 1e-9

Token = tuple[str, str, bool]


def _marks(attributes: str) -> str:
    """The classes, id and role of a tag in lower case."""
    if "=" not in attributes:
        return ""
    return " ".join(a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role")).lower()


def tokens(page: str) -> tuple[list[Token], dict[int, int]]:
    """Texts and tags in order, and for each tag that opens an element the place of the one that closes it.

    A token is its kind ("" for text), its text or marks, and whether it
    breaks a block. The kind of a tag is its element's name and first class,
    with a slash if it closes. The page is read once: an ending that was
    looked for in vain is not looked for again, and a quote or a script that
    never ends counts as if it weren't there.
    """
    out: list[Token] = []
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = defaultdict(list)
    missing: set[str] = set()
    at = 0
    while tag := MARKUP.search(page, at):
        if tag.start() > at:
            out.append(("", page[at : tag.start()], False))
        if not tag["name"]:
            ending = "-->" if tag["comment"] else ">"
            stop = page.find(ending, tag.start() + 2)
            at = stop + len(ending) if stop >= 0 else len(page)
            continue
        rest = None if "quote" in missing else ATTRIBUTES.match(page, tag.end())
        if rest:
            at = rest.end()
        else:
            missing.add("quote")
            at = page.find(">", tag.end()) + 1 or len(page)
        name = tag["name"].lower()
        if tag["end"]:
            start = opened[name].pop() if opened[name] else None
            if start is not None:
                ends[start] = len(out)
            out.append((f"/{name}" if start is None else f"/{out[start][0]}", "", name in BLOCK_ELEMENTS))
            continue
        if name in RAW_ELEMENTS and name not in missing:
            if close := re.compile(rf"</{name}(?![\w:-])[^>]*+>", re.IGNORECASE).search(page, at):
                at = close.end()
                continue
            missing.add(name)
        marks = _marks(page[tag.end() : at - 1])
        if name not in VOID_ELEMENTS:
            opened[name].append(len(out))
        out.append((f"{name}.{marks.split(maxsplit=1)[0]}" if marks.strip() else name, marks, name in BLOCK_ELEMENTS))
    if at < len(page):
        out.append(("", page[at:], False))
    return out, ends


def _name(kind: str) -> str:
    return kind.lstrip("/").split(".", 1)[0]


def _named_aside(marks: str) -> bool:
    return bool(marks) and not ASIDE_NAMES.isdisjoint(re.split(r"[\s_-]+", marks))


def content(page: str) -> list[Token]:
    """The page's tokens without the elements that are no part of an article.

    An element stays if it never closes or holds an article. Reader comments
    and teasers are often marked as articles too: those named so don't count,
    unless the page has no others. On a page that marks no article, an element
    that only its name speaks against stays if it holds most of the words.
    """
    found, ends = tokens(page)
    articles = [k for k, (kind, _, _) in enumerate(found) if kind and kind[0] != "/" and _name(kind) in ARTICLE_ELEMENTS]
    own = [k for k in articles if not _named_aside(found[k][1])] or articles
    edges = sorted([*own, *(ends[k] for k in own if k in ends)])
    words = None if articles else [0, *accumulate(0 if kind else len(text.split()) for kind, text, _ in found)]
    out, k, depth = [], 0, 0
    while k < len(found):
        kind, marks, _ = found[k]
        name = _name(kind)
        if k in ends and name not in ("body", "html"):
            stop = ends[k]
            known = name in ASIDE_ELEMENTS or (name == "header" and not depth)
            named = _named_aside(marks) and (name not in ARTICLE_ELEMENTS or depth > 0)
            if named and not known and words:
                named = 2 * (words[stop] - words[k]) <= words[-1]
            if (known or named) and bisect_left(edges, k + 1) == bisect_left(edges, stop):
                out.append(("", "", True))
                k = stop + 1
                continue
        if name in ARTICLE_ELEMENTS:
            depth += -1 if kind[0] == "/" else 1
        out.append(found[k])
        k += 1
    return out


def article_mark(found: list[Token]) -> str | None:
    """The element that marks the page's article, if one does."""
    names = {_name(kind) for kind, _, _ in found if kind and kind[0] != "/"}
    return next((name for name in ARTICLE_ELEMENTS if name in names), None)


def best_part(found: list[Token], costs: dict[str, float]) -> tuple[int, int]:
    """Start and stop of the tokens with the highest total score; of equal ones, the first."""
    mark = article_mark(found)
    best, total, start, part, depth = 0.0, 0.0, 0, (0, 0), 0
    for k, (kind, text, _) in enumerate(found):
        if not kind:
            total += len(text.split()) if depth or not mark else 0
        elif mark and _name(kind) == mark:
            depth = max(depth + (-1 if kind[0] == "/" else 1), 0)
            if depth == (kind[0] != "/"):
                total = 0.0
        else:
            total -= INSIDE_COST if mark else costs.get(kind, INSIDE_COST)
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, part = total, (start, k + 1)
    return part


def article(page: str, costs: dict[str, float]) -> str:
    """The text of the page's article, one line per block."""
    found = content(page)
    start, stop = best_part(found, costs)
    blocks, current = [], []
    for kind, text, breaks in [*found[start:stop], ("", "", True)]:
        if breaks:
            blocks.append(" ".join(html.unescape("".join(current)).split()))
            current = []
        elif not kind:
            current.append(text)
        elif _name(kind) == "br":
            current.append(" ")
    return "\n".join(filter(None, blocks))


def tag_costs(pages: DataFrame, page: str = "html", sample: int = SAMPLE) -> dict[str, float]:
    """What each kind of tag costs, learned from about ``sample`` pages that mark their article.

    A kind that only stands outside of articles costs more than the longest
    text beside it there; one that stands inside as often costs nothing.
    """
    labelled = pages.where(F.col(page).rlike("(?i)<(article|main)\\b")).select(F.col(page).alias("html"))
    total = labelled.count()
    if not total:
        return {}

    def count(block: pa.RecordBatch) -> dict:
        seen: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
        for text in block.column(0).to_pylist():
            depth, last, before, found = 0, None, 0, content(text)
            mark = article_mark(found)
            for kind, words, _ in found:
                if not kind:
                    before = 0 if depth else len(words.split())
                    if last:
                        seen[last][2] = max(seen[last][2], before)
                    continue
                marks_article = _name(kind) == mark
                depth += marks_article * (-1 if kind[0] == "/" else 1)
                seen[kind][0 if depth > 0 or marks_article else 1] += 1
                seen[kind][2] = max(seen[kind][2], before)
                last, before = kind, 0
        inside, outside, longest = zip(*seen.values(), strict=True) if seen else ((), (), ())
        return {"kind": list(seen), "inside": pa.array(inside, pa.int64()), "outside": pa.array(outside, pa.int64()), "longest": pa.array(longest, pa.int64())}

    chosen = labelled.where(F.rand(3) < sample / total).limit(2 * sample)
    counted = map_blocks(chosen, "html", count, "kind string, inside long, outside long, longest long")
    rows = counted.groupBy("kind").agg(F.sum("inside"), F.sum("outside"), F.max("longest")).collect()
    return {
        kind: (2.0 * longest + 1) * (outside - inside) / (outside + inside)
        for kind, inside, outside, longest in rows
        if outside > inside
    }


def extract_articles(pages: DataFrame, page: str = "html", costs: dict[str, float] | None = None) -> DataFrame:
    """Add ``text``, the article of each page, and ``n_chars``, its length in characters.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks. NULL, an empty page and one
    without an article give an empty text. The page itself is dropped; all
    rows and other columns stay, and columns called like the new ones are
    replaced.
    """
    costs = tag_costs(pages, page) if costs is None else costs

    @F.arrow_udf("string")
    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([article(t or "", costs) for t in texts.to_pylist()], pa.string())

    out = pages.withColumn("_text", extract(F.col(page))).drop(page, "text", "n_chars")
    return out.withColumnRenamed("_text", "text").withColumn("n_chars", F.length("text").cast("long"))
