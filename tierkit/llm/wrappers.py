"""Main text of web pages through wrappers inferred for each host.

A page is read as a stream of text slots, each named by the elements around
it. The streams of a host are aligned one after another into a union-free
expression: slots met several times in a row become repeated groups, and slots
that some pages lack become optional. The wrapper also tells for each slot
whether its text varies over the pages. Text that stays the same beside
different articles is part of the template and left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierkit.session import checkpoint_root

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)|<![^>]*>",
                     re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""")
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track".split())
_BOILERPLATE_TAGS = frozenset("head nav header footer aside form button select dialog iframe menu".split())
_BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|newsletter|subscribe|sidebar|"
    r"menu|nav\w*|breadcrumbs?|comments?|repl(?:y|ies)|share|social|related|footer|header|popup|modal)(?:$|[\s_-])", re.I)
_ARTICLE = ("article", "main")
# Names of these elements describe the whole page, such as "has-sidebar".
_FRAME = frozenset(("html", "body", *_ARTICLE))
PROSE_CHARS = 80
# Different articles beside which a text must stay the same to be template: on every page, or on some.
TEMPLATE_PAGES, OPTIONAL_PAGES = 3, 6
# Wrappers aligned in one task, and those a task holds before it passes them on.
ALIGNED, HELD = 64, 5_000


def text_slots(html: str) -> list[tuple[str, str, int]]:
    """(slot, text, characters in links) of each text block of a page, in order.

    A slot is the path of block elements with their class, id and role names,
    numbers left out. Inline elements do not end a block. Unclosed elements end
    with the element around them, links too.
    """
    out: list[tuple[str, str, int]] = []
    stack: list[tuple[str, str]] = []
    held: list[str] = []
    links, link, at = 0, None, 0
    html = _HIDDEN.sub(" ", html)

    def close_block() -> None:
        nonlocal links
        text = " ".join(unescape("".join(held)).split())
        if text:
            out.append(("/".join(n for _, n in stack), text, links))
        held.clear()
        links = 0

    for m in _TAG.finditer(html):
        if m.start() > at:
            held.append(html[at:m.start()])
            links += (link is not None) * (m.start() - at)
        at = m.end()
        closing, tag = m[1], m[2].lower()
        if tag == "a":
            link = None if closing else len(stack)
        if tag in _INLINE:
            continue
        close_block()
        if tag in _VOID:
            continue
        if closing:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
                if link is not None and len(stack) < link:
                    link = None
            continue
        if stack and stack[-1][0] == "p" or stack and stack[-1][0] == tag == "li":
            stack.pop()
            if link is not None and len(stack) < link:
                link = None
        names = " ".join(sorted(re.sub(r"[\d/]+", "", a or b or c).lower() for a, b, c in _NAME.findall(m[3])))
        stack.append((tag, f"{tag}.{names}" if names else tag))
    held.append(html[at:])
    close_block()
    return out


class Item(NamedTuple):
    """A slot of a wrapper.

    ``text`` is the hash of what the slot holds on every page that has it, 0 if
    that varies; ``articles`` are hashes of up to ``OPTIONAL_PAGES`` different
    longest blocks of those pages. ``chars`` and ``links`` count its characters
    over all pages, and those in links.
    """

    slot: str
    optional: bool
    repeated: bool
    text: int
    articles: tuple[int, ...]
    chars: int
    links: int

    def with_(self, other: Item) -> Item:
        return Item(self.slot, self.optional or other.optional, self.repeated or other.repeated,
                    self.text if self.text == other.text else 0,
                    self.articles if self.articles == other.articles
                    else tuple(sorted({*self.articles, *other.articles})[:OPTIONAL_PAGES]),
                    self.chars + other.chars, self.links + other.links)

    def is_template(self) -> bool:
        return self.text != 0 and len(self.articles) >= (OPTIONAL_PAGES if self.optional else TEMPLATE_PAGES)


def align(wrapper: list[Item], stream: list[Item]) -> list[Item]:
    """The wrapper that covers both; what only one side has becomes optional."""
    names, others = [w.slot for w in wrapper], [s.slot for s in stream]
    if names == others:
        return [w.with_(s) for w, s in zip(wrapper, stream)]
    out: list[Item] = []
    for kind, a, b, c, d in SequenceMatcher(None, names, others, False).get_opcodes():
        if kind == "equal":
            out += [w.with_(s) for w, s in zip(wrapper[a:b], stream[c:d])]
        else:
            out += [i._replace(optional=True) for i in wrapper[a:b] + stream[c:d]]
    return out


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _runs(blocks: list[tuple[str, str, int]]) -> Iterator[tuple[str, list[tuple[str, str, int]], int]]:
    """(slot, blocks, hash of their text) of each run of one slot."""
    for slot, run in groupby(blocks, lambda b: b[0]):
        run = list(run)
        yield slot, run, _hash("\n".join(t for _, t, _ in run))


def fold(blocks: list[tuple[str, str, int]]) -> list[Item]:
    """A page's blocks as a wrapper, with runs of one slot folded into a repeated group."""
    longest = _hash(max((t for _, t, _ in blocks), key=len, default=""))
    return [Item(slot, False, len(run) > 1, text, (longest,), sum(len(t) for _, t, _ in run), sum(n for _, _, n in run))
            for slot, run, text in _runs(blocks)]


_ITEM = ("array<struct<slot: string, optional: boolean, repeated: boolean, text: long, articles: array<long>, "
         "chars: long, links: long>>")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from pages (host, html).

    Pages of equal slots are joined where they are read. The wrappers of a host
    are then aligned in rounds of small groups, so a host with very many pages
    does not meet in one task.
    """
    def rows(known: dict[tuple, list[Item]]) -> pd.DataFrame:
        return pd.DataFrame([(h, w) for (h, _), w in known.items()], columns=["host", "wrapper"])

    def streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[tuple, list[Item]] = {}
        for b in batches:
            for host, html in zip(b["host"], b["html"]):
                page = fold(text_slots(html or ""))
                name = host, tuple(i.slot for i in page)
                known[name] = align(known[name], page) if name in known else page
                if len(known) >= HELD:
                    yield rows(known)
                    known = {}
        yield rows(known)

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        whole: list[Item] | None = None
        for w in sorted(([_item(i) for i in w] for w in group["wrapper"]), key=lambda w: (-len(w), w)):
            whole = w if whole is None else align(whole, w)
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [whole]})

    kind = f"host string, wrapper {_ITEM}"
    wrappers = pages.mapInPandas(streams, kind).checkpoint()
    while (most := wrappers.groupBy("host").count().agg(F.max("count")).head()[0] or 0) > 1:
        part = F.pmod(F.xxhash64("wrapper"), F.lit(-(-most // ALIGNED)))
        wrappers = wrappers.groupBy("host", part.alias("part")).applyInPandas(merged, kind).checkpoint()
    return wrappers


def _item(i: dict) -> Item:
    return Item(i["slot"], bool(i["optional"]), bool(i["repeated"]), int(i["text"]), tuple(int(a) for a in i["articles"]),
                int(i["chars"]), int(i["links"]))


def _template(wrapper: list[Item]) -> list[tuple[str, int]]:
    chars, links = Counter(), Counter()
    for i in wrapper:
        chars[i.slot] += i.chars
        links[i.slot] += i.links
    return sorted({(i.slot, i.text) for i in wrapper if i.is_template()} | {(s, 0) for s in chars if 2 * links[s] > chars[s]})


def template_texts(wrappers: DataFrame) -> DataFrame:
    """(_host, template): the (slot, text hash) pairs of each host's template; hash 0 marks slots made mostly of links."""
    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"_host": b["host"], "template": [_template([_item(i) for i in w]) for w in b["wrapper"]]})

    return wrappers.mapInPandas(chosen, "_host string, template array<struct<slot: string, text: long>>")


@lru_cache(100_000)
def _around(slot: str) -> tuple[bool, tuple[str, ...], tuple[str, ...]]:
    """Whether a boilerplate element holds a slot, the elements with boilerplate names that do, and its article elements."""
    parts = slot.split("/")
    tags, names = zip(*[(t, n) for t, _, n in (p.partition(".") for p in parts)])
    named = tuple("/".join(parts[:i + 1]) for i, (t, n) in enumerate(zip(tags, names))
                  if t not in _FRAME and _BOILERPLATE_NAMES.search(n))
    return any(t in _BOILERPLATE_TAGS for t in tags), named, tuple(t for t in _ARTICLE if t in tags)


def article_blocks(blocks: list[tuple[str, str, int]], template: frozenset[tuple[str, int]]) -> list[tuple[str, str, int]]:
    """The blocks of a page that hold the article.

    Blocks under boilerplate elements or names are out. A name does not count on
    an element with most of the page's text, unless prose came before it, as it
    does before long comments. If the page has an article or main element with
    text left, all that it holds is in. Otherwise the host's template texts and
    menus are out, unless the page has nothing else.
    """
    fixed = [(slot, text) in template or (slot, 0) in template for slot, run, text in _runs(blocks) for _ in run]
    total = sum(len(t) for _, t, _ in blocks)
    held = Counter()
    for slot, text, _ in blocks:
        for element in _around(slot)[1]:
            held[element] += len(text)
    out: dict[str, bool] = {}
    left, own, prose = [], [], False
    for (slot, text, links), same in zip(blocks, fixed):
        boilerplate, named, _ = _around(slot)
        for element in named:
            out.setdefault(element, prose or 2 * held[element] <= total)
        if not boilerplate and not any(out[element] for element in named):
            left.append((slot, text, links))
            if not same:
                own.append((slot, text, links))
                prose |= len(text) >= PROSE_CHARS and 2 * links <= len(text)
    for tag in _ARTICLE:
        inside = [b for b in left if tag in _around(b[0])[2]]
        if inside:
            return inside
    return own or left


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text, n_chars) of every page.

    Blocks are trimmed, have single spaces inside and are joined by one. Pages
    without a readable host share one wrapper; a null or empty page has an
    empty text. Outside article and main elements, slots that hold mostly links
    over the whole host count as menus.
    """
    checkpoint_root(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    hosted = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), host.alias("host"), F.col(html).alias("html"))
    templates = template_texts(infer_wrappers(hosted.select("host", "html"))).checkpoint()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = []
            for page, template in zip(b["html"], b["template"]):
                pairs = frozenset((i["slot"], int(i["text"])) for i in template)
                texts.append(" ".join(t for _, t, _ in article_blocks(text_slots(page or ""), pairs)))
            yield pd.DataFrame({"id": b["id"], "url": b["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    kind = hosted.schema["id"].dataType.simpleString()
    return (hosted.join(templates, F.col("host") == F.col("_host")).select("id", "url", "html", "template")
            .mapInPandas(extract, f"id {kind}, url string, text string, n_chars long").withColumnRenamed("id", key))
