"""The main text of web pages, without the furniture of their sites.

A site's template shows in its repetition: the subtrees of each page are hashed, Spark counts
on how many pages of a host each hash occurs, and subtrees that recur across a good part of
them are deleted. Pages that are copies of one another count once, so an article published
under several addresses isn't taken for a template. Inside an article repetition alone deletes
nothing: what recurs there goes only if it consists of links. Navigation, adverts and footers
are counted like anything else, so a menu that most pages mark as one is known on pages that
don't. Furniture that differs from page to page, or a host with few pages, shows in the
elements' names and classes instead.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from html import unescape

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import kept, map_batches, table

#: A subtree is a template if it is on this many different pages of a host and on this share of them.
MIN_PAGES = 10
MIN_SHARE = 0.3

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)|</?\Z",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_FURNITURE = re.compile(
    r"(?:(?!with|has|no)[a-z0-9]+[-_])*"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|navigation|nav|navbar|menu|breadcrumbs?|sidebar|footer|masthead"
    r"|comments?|disqus|cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|sharing|social|related|login)"
    r"(?:[-_][a-z0-9]+)*",
    re.I,
)
_DROPPED = frozenset("nav footer aside button select label legend dialog menu object audio video canvas map".split())
_WORD = re.compile(r"\w")
_LINK = re.compile(r"\bhref\s*=", re.I)
#: A head has no text of its own: whatever shows in it belongs to the body, also when its end tag is missing.
_VOID = frozenset("head area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dt dd td th tr tbody figcaption caption html body".split())
_CONTENT = frozenset(("article", "main"))
#: An element of the first kind ends open ones of the second.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}} | {
    cell: {"td", "th", "p"} for cell in ("td", "th")
}


@dataclass
class _Element:
    """An open element. ``named`` means dropped for its own or an ancestor's name alone, and
    ``spare`` in an article inside such an element."""

    tag: str
    dropped: bool = False
    named: bool = False
    spare: bool = False
    content: bool = False
    form: bool = False
    first: int = 0
    digest: int = 0
    has_text: bool = False
    only_links: bool = True


@dataclass
class Block:
    """A paragraph's text, the number of blocks before it, and what kind of element it is in."""

    text: str
    at: int
    content: bool
    form: bool
    spare: bool
    prose: bool


@dataclass
class Subtree:
    """The hash of a removable subtree and the first and last of its blocks."""

    hash: int
    first: int
    last: int
    only_links: bool


def _mix(digest: int, piece: str) -> int:
    return (digest * 0x100000001B3 ^ xxhash.xxh64_intdigest(piece.encode("utf-8", "surrogatepass"))) & (1 << 64) - 1


def _is_named_furniture(tag: str, attributes: str) -> bool:
    """Names tell furniture only of elements that hold others; headings are often named after their text."""
    if tag in _PROSE or tag in _CONTENT or not attributes:
        return False
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).split()
    return any(_FURNITURE.fullmatch(name) for name in names)


def _opened(tag: str, attributes: str, up: _Element, first: int) -> _Element:
    """A new element inside ``up``."""
    content, form = up.content or tag in _CONTENT, up.form or tag == "form"
    if tag == "main":  # never a part of a page's furniture, whatever is open around it
        return _Element(tag, content=content, form=form, first=first)
    gone = tag in _DROPPED or up.content and tag == "form" or not up.content and tag == "header"
    named = not gone and _is_named_furniture(tag, attributes)
    spare = not gone and not named and (up.spare or up.named and tag == "article")
    for_names = not gone and not up.spare and (up.named or named and not up.dropped)
    return _Element(tag, up.dropped or gone or named, for_names, spare, content, form, first)


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page that their elements' names don't rule out, in page order."""
    return read_page(html)[0]


def _main_blocks(made: list[Block], titled: bool) -> list[Block]:
    """The blocks of a page's article or, without one, those that aren't in a form.

    An article inside an element that is named like furniture is the page's own if it has the
    page's title, or if there is no other text; else it is a comment or a teaser. A form that
    holds all of a page's paragraphs is the frame of the page, of which only the controls go.
    """
    own = [b for b in made if b.content and not b.spare]
    spare, other = [b for b in made if b.spare], [b for b in made if not b.content]
    if own or spare and (titled or not other):
        return own or spare
    outside = [b for b in other if not b.form]
    framed = any(b.prose for b in other) and not any(b.prose for b in outside)
    return other if framed else outside


def read_page(html: str) -> tuple[list[Block], list[int], list[Subtree]]:
    """A page's ``blocks_of``, the hashes of all its removable subtrees, whatever their names,
    and where those lie that hold any of the blocks."""
    made: list[Block] = []
    hashes: set[int] = set()
    holding: list[Subtree] = []
    text: list[str] = []
    stack = [_Element("")]
    linked = unlinked = False  # inside a link; the block has words outside links
    titled = False

    def end_block() -> None:
        nonlocal unlinked, titled
        top = stack[-1]
        top.only_links &= not unlinked
        unlinked = False
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            top.has_text = True
            top.digest = _mix(top.digest, joined)
            titled |= top.spare and top.tag == "h1"
            if not top.dropped or top.spare:
                prose = top.tag in _PROSE and top.tag not in ("html", "body")
                made.append(Block(joined, len(made), top.content, top.form, top.spare, prose))

    def close() -> None:
        done = stack.pop()
        up = stack[-1]
        up.digest = _mix(up.digest, f"{done.tag}{done.digest}")
        up.only_links &= done.only_links
        up.has_text |= done.has_text
        if done.has_text and done.tag not in _PROSE and done.tag not in _CONTENT and (done.only_links or not done.content):
            hashes.add(done.digest - (1 << 63))
            if len(made) > done.first:
                holding.append(Subtree(done.digest - (1 << 63), done.first, len(made) - 1, done.only_links))

    at = 0
    for m in _MARKUP.finditer(html):
        text.append(html[at : m.start()])
        unlinked = unlinked or not linked and _WORD.search(text[-1]) is not None
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in _INLINE and not (tag == "label" and stack[-1].form):
            text.append(" " if tag == "br" else "")
            if tag == "a":
                linked = not m["end"] and _LINK.search(m["attributes"]) is not None
            continue
        end_block()
        if m["end"]:
            linked = False
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag), 0)
            while depth and len(stack) > depth:
                close()
        elif tag not in _VOID:
            while len(stack) > 1 and stack[-1].tag in _CLOSES.get(tag, {"p"}):
                close()
            stack.append(_opened(tag, m["attributes"], stack[-1], len(made)))
    text.append(html[at:])
    unlinked = unlinked or not linked and _WORD.search(text[-1]) is not None
    end_block()
    while len(stack) > 1:
        close()
    blocks = _main_blocks(made, titled)
    kept_at = [b.at for b in blocks]
    in_article = bool(blocks) and blocks[0].content
    return blocks, list(hashes), [
        s for s in holding if (s.only_links or not in_article) and bisect_left(kept_at, s.first) < bisect_right(kept_at, s.last)
    ]


def parsed_pages(pages: DataFrame, *, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """``(page_id, url, host, copy, subtrees, holding, blocks)``; pages of equal text share ``copy``."""

    def parse(batch: dict[str, list]) -> dict[str, list]:
        read = [read_page(html or "") for html in batch["html"]]
        blocks = [page for page, _, _ in read]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "host": batch["host"],
            "copy": [xxhash.xxh64_intdigest("\n".join(b.text for b in p).encode("utf-8", "surrogatepass")) >> 1 for p in blocks],
            "subtrees": [hashes for _, hashes, _ in read],
            "holding": [[{"subtree": s.hash, "first": s.first, "last": s.last} for s in holding] for _, _, holding in read],
            "blocks": [[{"text": b.text, "at": b.at} for b in p] for p in blocks],
        }

    named = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("host"),
        F.col(html_col).alias("html"),
    )
    schema = (
        "page_id long, url string, host string, copy long, subtrees array<long>, "
        "holding array<struct<subtree: long, first: int, last: int>>, blocks array<struct<text: string, at: int>>"
    )
    return map_batches(named, schema, parse)


def templates(parsed: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """``(host, subtree)``: subtrees on at least ``min_pages`` different pages of a host that
    are at least ``min_share`` of its different pages."""
    # The null beside each page's subtrees counts the pages themselves.
    subtrees = F.explode(F.array_append("subtrees", F.lit(None).cast("long")))
    counts = kept(
        parsed.select("host", "copy", subtrees.alias("subtree"))
        .distinct()
        .groupBy("host", "subtree")
        .count()
        .where(F.col("count") >= min_pages),
        "subtree-counts",
    )
    sizes = counts.where(F.col("subtree").isNull()).select("host", F.col("count").alias("pages"))
    return (
        counts.where(F.col("subtree").isNotNull())
        .join(sizes, "host")
        .where(F.col("count") >= min_share * F.col("pages"))
        .select("host", "subtree")
    )


def main_text(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = MIN_PAGES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """``(page_id, url, text)`` per page: its main text, blocks joined by an empty line.

    White space within a block becomes one space and character references are decoded. A null
    or empty page has an empty text, and so has one of furniture only. Broken markup is read
    as far as it goes. Pages without an address count as one host. Rows that repeat an id are
    each extracted; other columns are ignored.
    """
    parsed = kept(parsed_pages(pages, id_col=id_col, url_col=url_col, html_col=html_col), "parsed-pages")
    found = kept(templates(parsed, min_pages, min_share), "page-templates")
    removable = F.size("holding") > 0
    joined = lambda blocks: F.array_join(F.transform(blocks, lambda b: b["text"]), "\n\n").alias("text")
    plain = parsed.where(~removable).select("page_id", "url", joined("blocks"))
    # Only pages with removable subtrees meet the templates, through the subtrees' hashes.
    doubtful = parsed.where(removable)
    on_page = (
        doubtful.select("host", "copy", F.explode(F.array_distinct("holding.subtree")).alias("subtree"))
        .distinct()
        .join(found, ["host", "subtree"])
        .groupBy("host", "copy")
        .agg(F.collect_list("subtree").alias("gone"))
    )
    deleted = F.filter("holding", lambda s: F.array_contains(F.coalesce("gone", F.array().cast("array<bigint>")), s["subtree"]))
    left = F.filter("blocks", lambda b: ~F.exists("deleted", lambda s: b["at"].between(s["first"], s["last"])))
    cleaned = doubtful.join(on_page, ["host", "copy"], "left").withColumn("deleted", deleted).select("page_id", "url", joined(left))
    return plain.unionByName(cleaned)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    return main_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
