"""The main text of web pages by line-block distribution.

Markup is stripped to lines, one per block element, and text lengths are summed over a
window sliding along the lines. Main text begins where the sums surge and ends where they
dive; a page may have several such stretches. Lines of menus, forms, adverts and the like
weigh nothing, lines of a marked article weigh more than others, and windows do not reach
across an article's border. If no sum surges, all text outside links is main text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines in the sliding window.
WINDOW = 3
#: A window belongs to main text from this many characters on; a line of a marked article weighs so much more.
SURGE = 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    # a quote opens a value only after an equals sign; a stray one is part of an attribute's name
    r"|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|=|[^>=]+)*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
_MAIN = {"article", "main"}
_BESIDE = {"nav", "footer", "aside", "form", "select", "button", "menu", "dialog"}
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_COMMENTS = re.compile(r"(?<![a-z])(?:comments?|replies|respond)(?![a-z])", re.IGNORECASE)
_BESIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav|navbar|navigation|"
    r"breadcrumbs?|sidebar|cookies?|consent|notice|notification|alert|popup|modal|comments?|replies|respond|footer|share|sharing|"
    r"social|related|recommended|newsletter|subscribe|complementary|contentinfo|search)(?![a-z])", re.IGNORECASE)
#: A class such as `has-sidebar` says what is beside an element, not what it is.
_LAYOUT = re.compile(r"(?:has|no|with|without|hide|show)[-_]", re.IGNORECASE)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Blocks that stand side by side in the element that holds a text.
_LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "ul", "ol", "dl", "dt", "dd"}


@dataclass
class Line:
    """A block's text, the length of its text outside links, its article's number (0 outside), whether it is side
    matter, and the number of the element that holds it."""

    text: str
    plain: int
    article: int
    beside: bool
    holder: int


def _extents(tags: list[re.Match]) -> tuple[list[int], list[bool], list[int]]:
    """For the tag that opens an element: the tag that ends it, whether that is its own, and the element that holds
    its text; an element without an end tag ends with the one around it."""
    end, own, holder = [len(tags)] * len(tags), [False] * len(tags), [-1] * len(tags)
    stack: list[int] = []
    named: dict[str, list[int]] = defaultdict(list)
    for k, tag in enumerate(tags):
        name = (tag["name"] or "").lower()
        around = holder[stack[-1]] if stack else -1
        holder[k] = around
        if not name or name in _VOID:
            continue
        if not tag["end"]:
            holder[k] = around if name in _LEAVES or name in _INLINE else k
            stack.append(k)
            named[name].append(k)
        elif named[name]:
            first = named[name][-1]
            own[first] = True
            while stack and stack[-1] >= first:
                closed = stack.pop()
                named[tags[closed]["name"].lower()].pop()
                end[closed] = k
            holder[k] = holder[stack[-1]] if stack else -1
    return end, own, holder


def _side_matter(name: str, attributes: str, in_article: bool, share: float) -> bool:
    """Whether an element that holds `share` of the page's text is side matter.

    One that holds most of it is the page itself, whatever its name, unless it is a list of comments.
    """
    if name in ("html", "body") or name in _VOID:
        return False
    names = [n for found in _NAMED.findall(attributes) for n in "".join(found).split() if not _LAYOUT.match(n)]
    if name in ("nav", "aside", "footer") or any(map(_COMMENTS.search, names)):
        return True
    return share <= 0.5 and (name in _BESIDE or name == "header" and not in_article or any(map(_BESIDE_NAMES.search, names)))


def lines(page: str) -> list[Line]:
    """The blocks of a page that hold text, in page order."""
    tags = list(_MARKUP.finditer(page))
    end, own, holder = _extents(tags)
    bounds = [0, *(tag.end() for tag in tags)]
    texts = [page[lo : tag.start()] for lo, tag in zip(bounds, tags)] + [page[bounds[-1] :]]
    before = [0, *accumulate(len(t.strip()) for t in texts)]
    mains = [k for k, tag in enumerate(tags) if (tag["name"] or "").lower() in _MAIN and not tag["end"]]
    out: list[Line] = []
    parts: list[str] = []
    plain = number = holds = 0
    beside_to = article_to = link_to = -1  # the tags that end what this place is in

    def flush():
        nonlocal parts, plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Line(text, plain, number if article else 0, beside, holds))
        parts, plain = [], 0

    for k, text in enumerate(texts):
        article, beside = k <= article_to, k <= beside_to
        parts.append(text)
        plain += 0 if k <= link_to else len(text.strip())
        if k == len(tags):
            flush()
            break
        name, opens = (tags[k]["name"] or "").lower(), not tags[k]["end"]
        if name == "br":
            parts.append(" ")
        if not name or name == "br":
            continue
        attributes = tags[k]["attributes"] if opens else ""
        side = opens and not beside and (name not in _INLINE or bool(attributes.strip())) and _side_matter(
            name, attributes, article, (before[end[k] + 1] - before[k + 1]) / max(before[-1], 1))
        if name not in _INLINE or side or k == beside_to:
            flush()
            holds = holder[k]
        if side:
            # an element left open doesn't reach into the next article
            following = bisect_right(mains, k)
            beside_to = end[k] if own[k] or following == len(mains) else min(end[k], mains[following])
        if opens and name in _MAIN and not article:
            number, article_to = number + 1, end[k]
        if opens and name == "a" and own[k]:
            link_to = end[k]
    return out


def _surging(weights: list[int], least: int) -> list[bool]:
    """Whether each line lies in a window whose weights add up to `least`."""
    sums = [sum(weights[k : k + WINDOW]) for k in range(len(weights))]
    return [max(sums[max(0, k - WINDOW + 1) : k + 1]) >= least for k in range(len(weights))]


def _mostly_text(part: list[Line]) -> bool:
    """Whether text outside links outweighs link text."""
    return 2 * sum(x.plain for x in part) > sum(len(x.text) for x in part)


def _main_lines(part: list[Line], weights: list[int], least: int) -> list[str]:
    """The lines of all surging stretches, of the gaps between them that are mostly text, and of the edges that stand
    in the same element as a surging line; without bare links."""
    runs = [(main, [k for k, _ in run]) for main, run in groupby(enumerate(_surging(weights, least)), key=lambda x: x[1])]
    holders = {part[k].holder for main, places in runs if main for k in places if weights[k]}
    kept = []
    for n, (main, places) in enumerate(runs):
        if not main and n in (0, len(runs) - 1):
            places = [k for k in places if holders and part[k].holder in holders]
        if main or places and _mostly_text([part[k] for k in places]):
            kept += places
    return [part[k].text for k in kept if weights[k]]


def main_text(page: str | None) -> str:
    """The main text's blocks, joined by line ends; empty if the page has no text outside links and side matter."""
    found = [line for line in lines(page or "") if not line.beside]
    parts = [list(part) for _, part in groupby(found, key=lambda x: x.article)]
    story_outside = any(any(_surging([x.plain for x in part], SURGE)) for part in parts if not part[0].article)
    weighed = []
    for part in parts:
        # beside a story of its own, an article that is mostly links is a teaser
        marked = part[0].article and (not story_outside or _mostly_text(part))
        weighed.append((part, [len(x.text) + SURGE if marked else x.plain for x in part]))
    least = SURGE if any(any(_surging(weights, SURGE)) for _, weights in weighed) else 1
    return "\n".join(text for part, weights in weighed for text in _main_lines(part, weights, least))


def extract(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` of every page (`page_id`, `url`, `html`).

    `text` is the main text, with references decoded and runs of white space inside a block
    as one space; empty for null, empty and textless pages. Repeated rows are each answered.
    """
    article = F.pandas_udf(lambda found: found.map(main_text), "string")
    return (pages.select("page_id", "url", article(F.coalesce("html", F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
