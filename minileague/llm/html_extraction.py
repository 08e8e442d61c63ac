"""Extract the main text of web pages, using what the pages of a host have in common.

The pages of a host are merged into one tree of styles: elements with the same
names, classes and ancestors are one node. A node's importance is high if its
texts differ from page to page and low if the same texts return, which is
measured by their entropy over pages, and it falls with the share of text that
is links. Branches of low importance are removed from each page, as are
elements that say themselves that they are no content, such as menus and forms.
Only whole names count for that: a class such as ``no-sidebar`` or
``elementor-widget`` often holds the article itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Nodes below this importance are removed; nodes seen on fewer pages are not judged.
MIN_IMPORTANCE = 0.2
MIN_PAGES = 10

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<(?P<end2>/?)(?P<name2>[A-Za-z][^\s/>]*+)[^>]*+>""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe xmp template svg".split())
#: Elements that are no part of an article, and whole classes, ids and roles that say the same.
NO_CONTENT = set("head nav footer aside form button select dialog menu".split())
NO_CONTENT_NAMES = set(
    "ad ads advert adverts advertisement advertisements top-ad bottom-ad side-ad banner-ad text-ad ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper "
    "adsbygoogle breadcrumb breadcrumbs comments comments-area comment-list comment-form disqus-thread contentinfo footer site-footer page-footer masthead "
    "cookie-banner cookie-bar cookie-consent cookie-notice menubar nav navbar navigation main-menu main-nav newsletter-signup related-posts "
    "share-buttons social-links sidebar toolbar".split()
)
SITE_HEADERS = {"header", "site-header", "page-header"}
#: Elements that an opening tag of the same group ends.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = set("ul ol dl table select".split())


def page_blocks(source: str | None) -> Iterator[tuple[str, str, int]]:
    """``(node, text, characters in links)`` of each block of text that may be content, in page order."""
    source = source or ""
    stack: list[tuple[str, str, bool]] = []  # element, node, whether it is content
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def block() -> Iterator[tuple[str, str, int]]:
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if joined and (not stack or stack[-1][2]):
                yield stack[-1][1] if stack else "", joined, min(linked, len(joined))
        linked = 0

    def leave(names: set[str], stop: set[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in names:
                del stack[i:]
                return
            if stack[i][0] in stop:
                return

    while at < len(source):
        tag = _TAG.search(source, at)
        piece = source[at : tag.start() if tag else len(source)]
        if piece:
            text.append(piece)
            linked += len(piece) * in_link
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or tag["name2"] or "").lower()
        closing = bool(tag["end"] or tag["end2"])
        if not name:
            continue
        if name == "br":
            text.append(" ")
        elif name in INLINE:
            in_link = not closing if name == "a" else in_link
        elif name in RAW:
            if not closing and not (tag["attributes"] or "").endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
        else:
            yield from block()
            in_link = False
            if closing:
                leave({name})
            elif name not in VOID:
                leave(_SIBLINGS.get(name, {"p"}), _LISTS)
                named = " ".join("".join(m) for m in _NAMES.findall(tag["attributes"] or ""))
                names = set(named.lower().replace("_", "-").split())
                inside = [element for element, _, _ in stack]
                site_header = (name == "header" or not names.isdisjoint(SITE_HEADERS)) and not {"article", "main"}.intersection(inside)
                content = (not stack or stack[-1][2]) and name not in NO_CONTENT and not site_header
                content = content and (name in ("html", "body", "main") or names.isdisjoint(NO_CONTENT_NAMES))
                label = ".".join([name, *sorted(re.sub(r"\d+", "0", named).split())])
                stack.append((name, f"{stack[-1][1]}/{label}" if stack else label, content))
    yield from block()


def _host(url: str = "url"):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def style_tree(pages: DataFrame) -> DataFrame:
    """``host, node, n_pages, importance`` for every node of every host's merged tree.

    A text found on ``k`` of a node's ``n`` pages has an entropy of
    ``log k / log n`` over pages: 0 if unique to one, 1 if on all. Pages of a
    host with the same blocks count as one, so that an article is not taken
    for boilerplate because its page was stored many times.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, source in zip(batch["host"], batch["html"]):
                nodes: dict[str, dict[int, tuple[int, int]]] = {}
                content = xxhash.xxh64()
                for node, text, links in page_blocks(source):
                    nodes.setdefault(node, {})[xxhash.xxh64_intdigest(text) - (1 << 63)] = (len(text), links)
                    content.update(f"{node}\0{text}\0{links}\0".encode("utf-8", "replace"))
                same = content.intdigest() - (1 << 63)
                for node, texts in nodes.items():
                    rows += [(host, same, node, key, size, links, int(i == 0)) for i, (key, (size, links)) in enumerate(texts.items())]
            yield pd.DataFrame(rows, columns=["host", "content", "node", "text", "chars", "linked", "page"])

    schema = "host string, content bigint, node string, text bigint, chars bigint, linked bigint, page bigint"
    texts = pages.select(_host().alias("host"), "html").mapInPandas(run, schema).distinct()
    texts = texts.groupBy("host", "node", "text").agg(F.count("*").alias("k"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"), F.sum("page").alias("pages"))
    log_k = F.sum(F.col("chars") * F.log("k")) / F.sum("chars")
    nodes = texts.groupBy("host", "node").agg(log_k.alias("log_k"), (F.sum("linked") / F.sum("chars")).alias("links"), F.sum("pages").alias("n_pages"))
    entropy = F.when(F.col("n_pages") > 1, F.least(F.lit(1.0), F.col("log_k") / F.log("n_pages"))).otherwise(0.0)
    return nodes.select("host", "node", "n_pages", ((1 - entropy) * (1 - F.col("links"))).alias("importance"))


def extract_text(pages: DataFrame, min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id, url, text, n_chars`` for each page: its blocks of content, one a line.

    Character references are decoded and white space inside a block becomes
    one space. A null or empty page has an empty text; pages without a host in
    their URL share one tree. Repeated rows are extracted each.
    """
    low = style_tree(pages).where((F.col("importance") < min_importance) & (F.col("n_pages") >= min_pages))
    removed = low.groupBy("host").agg(F.collect_set("node").alias("removed"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for source, removed in zip(batch["html"], batch["removed"]):
                gone = tuple(removed) if removed is not None else ()
                below = tuple(f"{node}/" for node in gone)
                texts.append("\n".join(text for node, text, _ in page_blocks(source) if node not in gone and not node.startswith(below)))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    kind = pages.schema["page_id"].dataType.simpleString()
    known = pages.select("page_id", "url", "html", _host().alias("host")).join(removed, "host", "left")
    return known.select("page_id", "url", "html", "removed").mapInPandas(run, f"page_id {kind}, url string, text string, n_chars bigint")
