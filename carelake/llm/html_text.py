"""The main text of web pages, by two passes over their blocks.

First pass: a block inside a part of the page that names itself (menu, footer,
advert, comments, article and so on) takes that part's label. Any other block is
judged by its share of stop words, its length and its share of linked text. Short
or unclear blocks stay open. Second pass: open blocks take the label of the
nearest decided block, first within their own container, then on the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_BLOCK = 140
LEAST_STOP_WORDS = 0.2
MOST_LINKED = 0.5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this
to was we were which who will with you
als am auch auf aus bei bis das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach
nicht noch nur oder sich sie sind und von war wie wir wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que
qui sa se ses son sont sur un une vous
al como con del desde el ella esta este fue ha hay las lo los más muy no para pero por porque se ser si sin sobre su sus
también una y ya
""".split())

_HIDDEN_TEXT = "script|style|noscript|template|title|textarea|select|button|svg|math|iframe|object|canvas|audio|video"
_HIDDEN_TAGS = frozenset(_HIDDEN_TEXT.split("|"))
_HIDDEN_END = {tag: re.compile(rf"</{tag}\s*+>", re.I) for tag in _HIDDEN_TAGS}
_MARK = re.compile(r"<(?:!--|(/?)([a-z][a-z0-9:-]*)(?=[\s/>\"'=])|[/!?a-z])", re.I)
_SIMPLE = re.compile(r"[^<>]*+>")
_VALUE_OR_END = re.compile(r"""=\s*+["']|>""")
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?""")
_NAMING = frozenset("class id role hidden itemprop".split())

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark
meta q ruby rt rp s samp small span strike strong sub sup time tt u var wbr""".split())
_ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
_MAIN_TAGS = frozenset("article main".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|adsense|sponsor\w*|promo\w*|banner|side-?bar|menu|nav\w*|breadcrumbs?|footer|"
    r"masthead|cookies?|consent|gdpr|notices?|notification|alert|popup|modal|newsletter|subscribe|sign-?up|login|"
    r"comments?|disqus|repl(?:y|ies)|discussion|shar(?:e|ing)|social|related|recommend\w*|widgets?|toolbar|"
    r"pagination|pager|copyright|search|navigation|contentinfo|complementary)(?:$|[\s_-])", re.I)
_HEADER_NAMES = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
_LAYOUT_NAMES = re.compile(r"\b(?:has|with|no|without)-\S+", re.I)
_MAIN_NAMES = re.compile(
    r"(?:^|\s)(?:main|(?:main|page)?-?content|(?:article|post|entry|story)(?:-?(?:body|content|text))?|articleBody)(?:$|\s)",
    re.I)
# Sections of a paper that are named like parts around an article.
_PAPER_SECTIONS = re.compile(r"\s*(?:discussion|related-?works?)\s*", re.I)
_COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies)|discussion)(?:$|[\s_-])", re.I)

ASIDE, MAIN, OPEN, REMARKS = "aside", "main", "open", "remarks"


def _part(tag: str, attributes: str, around: str) -> str:
    """Which part of the page an element opens, given the part around it."""
    names = ""
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden":
            return ASIDE
        if name.lower() in _NAMING:
            names += " " + value.strip("\"'")
    names = _LAYOUT_NAMES.sub("", names)
    if around == MAIN and tag == "section" and _PAPER_SECTIONS.fullmatch(names):
        return MAIN
    if around == REMARKS or _COMMENT_NAMES.search(names):
        return REMARKS
    if tag in ("html", "body"):
        return around
    if tag in _ASIDE_TAGS or _ASIDE_NAMES.search(names):
        return ASIDE
    if around != MAIN and (tag == "header" or _HEADER_NAMES.search(names)):
        return ASIDE
    if tag in _MAIN_TAGS or around == OPEN and _MAIN_NAMES.search(names):
        return MAIN
    return around


def _tag_end(html: str, at: int, failed: set[int]) -> int:
    """Where the tag ends whose name ends at ``at``; 0 if it never does.

    Quoted values may hold anything. ``failed`` remembers the values from which no
    end was found, so a page of broken tags is read in linear time.
    """
    passed = []
    while (m := _VALUE_OR_END.search(html, at)) and m.start() not in failed:
        if m[0] == ">":
            return m.end()
        passed.append(m.start())
        at = html.find(m[0][-1], m.end()) + 1 or m.end()
    failed.update(passed)
    return 0


def _markup(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start and end of every stretch of markup; for a tag also whether it closes, its name and attributes.

    An element whose content isn't text is one stretch, a comment another.
    """
    at, failed = 0, set()
    while m := _MARK.search(html, at):
        start, at, tag = m.start(), m.end(), (m[2] or "").lower()
        if m[0] == "<!--":
            at = html.find("-->", at) + 3
            at = at if at > 2 else len(html)
            yield start, at, False, "", ""
        elif tag and (end := _tag_end(html, at, failed)):
            attributes = html[at:end - 1]
            if tag in _HIDDEN_TAGS and not m[1]:
                if not (tag in ("svg", "math") and attributes.endswith("/")):
                    closed = _HIDDEN_END[tag].search(html, end)
                    end = closed.end() if closed else len(html)
                tag = ""
            at = end
            yield start, at, bool(m[1]), tag, attributes
        elif simple := _SIMPLE.match(html, at):
            at = simple.end()
            yield start, at, False, "", ""


def page_blocks(html: str, forms: bool = True) -> list[tuple[str, str, int, float, bool]]:
    """text, part, container, linked share and whether in a list, per block.

    Without ``forms`` the form element is a container like any other.
    """
    blocks = []
    stack = [("", OPEN, 0)]
    pieces: list[str] = []
    linked: list[str] = []
    containers = links = at = 0

    def close_block() -> None:
        if pieces:
            if text := " ".join(unescape("".join(pieces)).split()):
                in_links = " ".join(unescape(" ".join(linked)).split())
                blocks.append((text, stack[-1][1], next(c for t, _, c in reversed(stack) if t not in ("p", "li")),
                               min(1.0, len(in_links) / len(text)), any(t == "li" for t, _, _ in stack)))
            pieces.clear()
            linked.clear()

    def add(text: str) -> None:
        if text:
            pieces.append(text)
            if links:
                linked.append(text)

    for start, end, closes, tag, attributes in _markup(html):
        add(html[at:start])
        at = end
        if not tag:
            continue
        if tag == "form" and not forms:
            tag = "div"
        if tag == "a":
            links = 0 if closes else 1
        if tag == "br":
            pieces.append(" ")
        elif tag in _INLINE:
            if not closes and tag not in _VOID and attributes and _part(tag, attributes, OPEN) in (ASIDE, REMARKS):
                stack.append((tag, _part(tag, attributes, stack[-1][1]), stack[-1][2]))
            elif closes and stack[-1][0] == tag:
                close_block()
                stack.pop()
        else:
            close_block()
            links = 0
            if tag in _VOID:
                continue
            if closes:
                opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if opened:
                    del stack[opened:]
            else:
                if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and stack[-1][0] == tag:
                    stack.pop()  # the end tag of these may be left out
                containers += 1
                stack.append((tag, _part(tag, attributes, stack[-1][1]), containers))
    add(html[at:])
    close_block()
    return blocks


def _judge(text: str, part: str, linked: float, in_list: bool) -> bool | None:
    """First pass: True for main text, False for the rest, None if open."""
    if part in (ASIDE, REMARKS):
        return False
    if linked > MOST_LINKED and (in_list or part != MAIN):
        return False
    if part == MAIN:
        return True
    if len(text) < LONG_BLOCK:
        return None
    words = text.lower().split()
    return True if sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * len(words) else None


def _inherit(labels: list[bool | None], groups: list[int]) -> list[bool | None]:
    """Second pass: open blocks take the nearest decided label of their group; on a tie, the earlier one's."""
    best: list[tuple[int, bool | None]] = [(len(labels) + 1, None)] * len(labels)
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            if labels[i] is not None:
                last[groups[i]] = (i, labels[i])
            elif groups[i] in last and abs(i - last[groups[i]][0]) < best[i][0]:
                best[i] = (abs(i - last[groups[i]][0]), last[groups[i]][1])
    return [b[1] if label is None else label for label, b in zip(labels, best)]


def main_text(html: str) -> str:
    """The main text of a page: its blocks in order, joined by one space.

    A page on which nothing can be decided is taken whole. If all text lies in forms
    and their like, and some of it reads like main text, the page is one big form, as
    some servers send them, and is read as if it had none.
    """
    def judged(blocks):
        return [_judge(text, part, linked, in_list) for text, part, _, linked, in_list in blocks]

    blocks = page_blocks(html)
    if all(part == ASIDE for _, part, *_ in blocks) and any(judged(inside := page_blocks(html, forms=False))):
        blocks = inside
    labels = judged(blocks)
    labels = _inherit(labels, [b[2] for b in blocks])
    labels = _inherit(labels, [0] * len(blocks))
    return " ".join(b[0] for b, label in zip(blocks, labels) if label is not False)


def main_text_column(html: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract.asNondeterministic()(F.coalesce(html, F.lit("")))  # one extraction per page


def extract_pages(pages: DataFrame, html: str = "html", page_id: str = "page_id", url: str = "url") -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``.

    A null or empty page gives an empty text; repeated rows repeat the result.
    """
    return (pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"),
                         main_text_column(pages[html]).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
