"""Main text of web pages, with a style tree for each site.

Each page is read into text blocks, each with its path of enclosing elements
and their presentation (tag, classes, id).  Pages of one host are merged path by
path: a path whose blocks say and look the same on most pages carries little
information and is removed from every page of the host, as is a single text that
most pages repeat at one path, unless it heads text of the page's own.  Elements whose purpose is known
(navigation, forms, advertising, comments and the like) go on any host, and
plain paragraphs of an article always stay, so copied pages keep their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowwatch.llm.tables import checkpointed

LEAST_PAGES = 8  # different pages that a path needs before it is judged
LEAST_IMPORTANCE = 0.4
CONTENT_SHARE = 0.9  # of a path's importance; the rest is that of its presentation
SENT_BYTES = 64 << 20  # of path names that every task may receive

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|math)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_PRESENTATION = re.compile(r"""\b(class|id|role|style|aria-hidden)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)|\bhidden\b""", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")

_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data dfn em font i img kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Elements, and words in classes, ids and roles, that never hold the main text.
_ASIDE_TAGS = frozenset("nav footer aside form button select option datalist dialog menu object audio video canvas head".split())
_ASIDE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar "
    "navigation menu menubar breadcrumb breadcrumbs sidebar aside footer masthead topbar toolbar cookie cookies consent "
    "gdpr notice notification alert popup modal overlay newsletter subscribe signup login share sharing social related "
    "recommended comment comments respond disqus reply replies pagination pager widget complementary contentinfo search".split()
)
_PLAIN = frozenset("html body main article p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table tbody thead tr td th figure".split())
_NEVER, _MAYBE, _ALWAYS = range(3)  # whether an element stands beside the main text; _MAYBE: unless it holds most of it
_CLOSED_BY = {"p": frozenset(["p"]), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
              "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"])}

Block = tuple[str, str, bool, bool]


def _opened(tag: str, rest: str) -> tuple[str, int]:
    """An element's presentation for its path, and whether it stands beside the main text."""
    aside = tag in _ASIDE_TAGS and tag != "form"
    names: list[str] = []
    if rest:
        for found in _PRESENTATION.finditer(rest):
            kind, value = (found[1] or "hidden").lower(), (found[2] or "").strip("\"'").lower()
            if kind in ("class", "id", "role"):
                names += _NAME.findall(value)
            elif kind == "hidden" or (kind == "aria-hidden" and value == "true") or "display:none" in value.replace(" ", ""):
                aside = True
    shown = f"{tag}.{'.'.join(names)}" if names else tag
    if tag in ("html", "body"):
        return shown, _NEVER
    named = tag == "form" or (tag not in ("main", "article") and not _ASIDE_WORDS.isdisjoint(names))
    return shown, _ALWAYS if aside else _MAYBE if named else _NEVER


def _without_asides(blocks: list[Block], asides: list[list[int]]) -> list[Block]:
    """Blocks outside ``asides``, the numbers of enclosing elements that a form or a name sets apart.

    Such an element stays when it holds most of the articles' text, or of the
    page's where articles are only a small part: it is then a frame around the page.
    """
    if not any(asides):
        return blocks
    in_articles = sum(len(b[1]) for b in blocks if b[2])
    elsewhere = sum(len(b[1]) for b, own in zip(blocks, asides, strict=True) if not b[2] and not own)
    held: dict[int, int] = {}
    total = 0
    for block, own in zip(blocks, asides, strict=True):
        if block[2] or in_articles <= elsewhere:
            total += len(block[1])
            for number in own:
                held[number] = held.get(number, 0) + len(block[1])
    return [b for b, own in zip(blocks, asides, strict=True) if all(2 * held.get(number, 0) > total for number in own)]


def page_blocks(html: str) -> list[Block]:
    """Text blocks outside elements of known other purpose: path, text, in an article, plain there."""
    blocks: list[Block] = []
    asides: list[list[int]] = []
    stack: list[tuple[str, str, int, int]] = []  # tag, presentation, stands beside the text, place in the page
    words: list[str] = []
    at = 0

    def close_block() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text and not any(x[2] == _ALWAYS for x in stack):
            tags = {x[0] for x in stack}
            article = "article" in tags or "main" in tags
            if "header" not in tags or article:
                path = "/".join(x[1] for x in stack)
                blocks.append((path, text, article, article and all(x[1] in _PLAIN for x in stack if x[0] not in ("article", "main", "body", "html"))))
                asides.append([x[3] for x in stack if x[2] == _MAYBE])

    for found in _MARKUP.finditer(html):
        words.append(html[at : found.start()])
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "br":
                words.append(" ")
            if not found["rest"] or found["end"] or tag in _EMPTY:
                if found["end"] and any(x[0] == tag for x in stack):
                    close_block()
                    while stack.pop()[0] != tag:
                        pass
                continue
            shown, aside = _opened(tag, found["rest"])
            if aside:  # an inline element that is hidden or beside the text opens a block of its own
                close_block()
                stack.append((tag, shown, aside, at))
            continue
        close_block()
        if found["end"]:
            if any(x[0] == tag for x in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in _EMPTY:
            while stack and stack[-1][0] in _CLOSED_BY.get(tag, ()):
                stack.pop()
            stack.append((tag, *_opened(tag, found["rest"]), at))
    words.append(html[at:])
    close_block()
    return _without_asides(blocks, asides)


def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Path and text of every block that only its site's pages can judge; copies of a page have one ``page``.

    Each path of a page also has one row of kind 'page' and one of kind 'look',
    the presentation of all blocks that share its enclosing element.
    """
    for batch in batches:
        rows: list[tuple] = []
        for host, html in zip(*(batch.column(c).to_pylist() for c in ("host", "html")), strict=True):
            blocks = page_blocks(html or "")
            judged = {(path, text) for path, text, _, plain in blocks if not plain}
            if judged:
                page = _number("\n".join(f"{b[0]}\n{b[1]}" for b in blocks))
                rows += [(host, page, path, "text", _number(text)) for path, text in judged]
                looks: dict[str, list[str]] = {}
                for path, *_ in blocks:
                    around, _, own = path.rpartition("/")
                    looks.setdefault(around, []).append(own)
                for path in {path for path, _ in judged}:
                    look = _number(" ".join(looks[path.rpartition("/")[0]]))
                    rows += [(host, page, path, "page", 0), (host, page, path, "look", look)]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "page", "path", "kind", "content"]
        )


_HEADING = re.compile(r"h[1-6]\b")


def _informative(blocks: list[tuple], dull: set[str]) -> list[tuple]:
    """The blocks without those that the site repeats.

    A repeated heading stays when the next block stays and lies in the element
    around the heading: it then heads text of the page's own, such as the list
    under "Ingredients".
    """
    kept: list[tuple] = []
    after = ""  # path of the next block, if that stays
    for block in reversed(blocks):
        path, text, _, plain = block
        if not plain and (path in dull or f"{path} {_number(text)}" in dull):
            around, _, own = path.rpartition("/")
            if not (_HEADING.match(own) and after.startswith(f"{around}/")):
                after = ""
                continue
        after = path
        kept.append(block)
    return kept[::-1]


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, dull in zip(batch.column("html").to_pylist(), batch.column("dull").to_pylist(), strict=True):
            blocks = page_blocks(html or "")
            if dull:
                blocks = _informative(blocks, set(dull))
            article = [b for b in blocks if b[2]]
            texts.append("\n".join(b[1] for b in article or blocks))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


def uninformative_paths(pages: DataFrame) -> DataFrame:
    """``host, dull``: paths of each host whose blocks are the same on most pages, and path and number of such texts.

    A text, or a presentation, on n of m different pages has entropy
    log n / log m; importance is one minus the mean entropy.
    """
    blocks = pages.select("host", "html").mapInArrow(_features, "host string, page long, path string, kind string, content long")
    seen = blocks.distinct().groupBy("host", "path", "kind", "content").agg(F.count("*").alias("n")).transform(checkpointed)

    def total(kind: str, value: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value))

    n = F.col("n")
    paths = seen.groupBy("host", "path").agg(
        total("page", n).alias("m"),
        *(total(kind, n * F.log("n")).alias(f"{kind}_spread") for kind in ("text", "look")),
        total("text", n).alias("texts"),
    ).where(F.col("m") >= LEAST_PAGES)
    content = 1 - F.col("text_spread") / F.col("texts") / F.log("m")
    presentation = 1 - F.col("look_spread") / F.col("m") / F.log("m")
    importance = CONTENT_SHARE * content + (1 - CONTENT_SHARE) * presentation
    repeated = seen.where((F.col("kind") == "text") & (2 * n > LEAST_PAGES)).join(paths, ["host", "path"]).where(2 * n > F.col("m"))
    dull = paths.where(importance < LEAST_IMPORTANCE).select("host", F.col("path").alias("key"))
    dull = dull.unionByName(repeated.select("host", F.concat_ws(" ", "path", "content").alias("key")))
    return dull.groupBy("host").agg(F.collect_list("key").alias("dull"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    ``text`` holds the blocks of the article (of the page, where none is marked)
    in page order, one a line, with character references decoded and white
    space made single.  A null, empty or markup-only page has an empty text.
    Pages without a host in their url are judged together.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    rows = rows.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html", "host")
    dull = uninformative_paths(rows).transform(checkpointed)
    size, = dull.agg(F.sum(F.expr("octet_length(host) + octet_length(concat_ws(' ', dull))"))).first()
    if (size or 0) <= SENT_BYTES:
        dull = F.broadcast(dull)  # pages stay where they are; beyond this size they are shuffled by host
    texts = rows.join(dull, "host", "left").mapInArrow(_texts, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
