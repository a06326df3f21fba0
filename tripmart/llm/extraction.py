"""Main text of web pages by consensus among the pages of a host.

Each page's containers are scored by how much running text they hold outside links, and the page votes for the
path of the best. A path is the chain of container tags with their classes, digits generalised, so pages made
from one template agree on it. Votes are counted per host in Spark; each page is then extracted anew from the
host's most voted path that it has, or else from its own best container. The path only finds the article: the text is
that of the whole article or main element around it, or of the widest container that adds nothing but text.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out by element or by
class, also inside the article. Character references are decoded, white space within a block becomes one space,
and blocks are joined by line breaks in page order.

Null and empty pages, and pages without text, give the empty text. Null and unreadable URLs vote as one host.
Repeated rows vote each and get equal texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.broadcast import bounded_broadcast

PATHS_PER_HOST = 16  # templates of a host that are tried in order of votes; a page with another uses its own best
HOSTS_TO_BROADCAST = 500_000
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|textarea|select|object|title)\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
CONTAINERS = frozenset("html body main article section div td th table tbody thead tr ul ol dl figure center blockquote nav header footer aside form dialog".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption caption".split())
NOT_TEXT = frozenset("nav footer aside form dialog button menu".split())
# Words in class, id or role that mark what is no article text.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|header|masthead|footer|sidebar|aside|ads?|advert|advertisement|advertising|sponsor|sponsored|promo|promotion|banner|cookies?|consent|notice|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|search|share|sharing|social|related|recommended|recommendations|comments?|commentlist|replies|reply|respond|discussion|disqus|breadcrumbs?|pagination|pager|widget|toolbar|complementary|contentinfo)(?:$|[\s_\d-])",
    re.I,
)


# A header of this kind, or any header inside an article, is the article's own.
OWN_HEADER = re.compile(r"(?:post|article|entry|story|page|content|section)[_-]?header", re.I)


def _is_aside(labels: Iterable[str], own: bool) -> bool:
    """Whether class, id or role mark an element as no article text; ``own`` for elements that can't head the site."""
    return any(ASIDE.search(label.lower().replace("header", "") if own else OWN_HEADER.sub("", label)) for label in labels)


def blocks(page: str) -> list[tuple[str, bool, str, int]]:
    """(container path, left out, text, characters in links) of each block in page order."""
    found: list[tuple[str, bool, str, int]] = []
    stack: list[tuple[str, str, bool]] = [("", "", False)]
    words: list[str] = []
    links = in_link = at = 0
    apart = False  # within a paragraph, heading or the like that is itself marked as no article text

    def close() -> None:
        nonlocal links
        if words:
            text = " ".join(unescape("".join(words)).split())
            if text:
                found.append((stack[-1][1], stack[-1][2] or apart, text, min(links, len(text))))
            words.clear()
        links = 0

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            words.append(page[at : mark.start()])
            links += in_link and mark.start() - at
        at = mark.end()
        tag = mark[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            close()
            apart = False
            named = {name.lower(): a or b or c for name, a, b, c in NAMED.findall(mark[4])} if mark[4] and not mark[2] else {}
            if tag not in CONTAINERS and tag not in NOT_TEXT:
                apart = _is_aside(named.values(), True)
                continue
            if mark[2]:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == tag:
                        del stack[depth:]
                        break
            elif not mark[4].endswith("/"):
                label = re.sub(r"\d+", "0", ".".join(sorted(named.get("class", "").split())))
                inside = any(entry[0] == "article" for entry in stack)
                aside = stack[-1][2] or tag in NOT_TEXT or tag == "header" and not inside
                aside = aside or tag not in ("html", "body", "main", "article") and _is_aside(named.values(), inside)
                stack.append((tag, f"{stack[-1][1]}/{tag}.{label}" if label else f"{stack[-1][1]}/{tag}", aside))
        elif tag == "a":
            in_link = not mark[2]
        elif tag == "br" or tag == "img":
            words.append(" ")
        elif tag == "button" and not mark[2]:
            close()
    words.append(page[at:] if at < len(page) else "")
    close()
    return found


def best_path(found: list[tuple[str, bool, str, int]]) -> str | None:
    """The container with the most running text; among nested ones, the narrowest that holds nearly all of it."""
    scores: dict[str, float] = defaultdict(float)
    for path, aside, text, links in found:
        if not aside:
            worth = len(text) - 2 * links
            while path:
                scores[path] += worth
                path = path.rpartition("/")[0]
    if not scores:
        return None
    top = max(scores.values())
    return max((path for path, score in scores.items() if score >= 0.9 * top), key=lambda path: ("/article" in path or "/main" in path, path.count("/"), scores[path], path))


def whole_article(found: list[tuple[str, bool, str, int]], path: str) -> str:
    """The container that holds all of the article that ``path`` lies in."""
    for element in ("article", "main"):
        around = re.match(rf".*/{element}(?![^./])[^/]*", path)
        if around:
            return around[0]
    while parent := path.rpartition("/")[0]:
        added = [block for block in found if f"{block[0]}/".startswith(f"{parent}/") and not f"{block[0]}/".startswith(f"{path}/")]
        if any(aside or 2 * links > len(text) for _, aside, text, links in added):
            break
        path = parent
    return path


def text_at(found: list[tuple[str, bool, str, int]], paths: list[str] | None) -> str:
    """Text of the first of the paths that the page has text in, or else of its own best container."""
    for path in [*(paths or []), best_path(found)]:
        if path and any(not aside and f"{own}/".startswith(f"{path}/") for own, aside, _, _ in found):
            path = whole_article(found, path)
            return "\n".join(text for own, aside, text, _ in found if not aside and f"{own}/".startswith(f"{path}/"))
    return "\n".join(text for path, aside, text, _ in found if not aside)


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id, url, text, n_chars, host) of every page."""
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    rows = rows.withColumn("host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)))

    @F.arrow_udf("string")
    def vote(html: pa.Array) -> pa.Array:
        return pa.array([best_path(blocks(page.as_py())) for page in html], pa.string())

    @F.arrow_udf("string")
    def text(html: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([text_at(blocks(page.as_py()), own.as_py()) for page, own in zip(html, paths)], pa.string())

    votes = rows.select("host", vote("html").alias("path")).where("path IS NOT NULL").groupBy("host", "path").agg(F.count("*").alias("votes"))
    order = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    ranked = votes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PATHS_PER_HOST)
    winners = ranked.groupBy("host").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "path"))), lambda entry: entry["path"]).alias("paths")).checkpoint()
    extracted = rows.join(bounded_broadcast(winners, HOSTS_TO_BROADCAST), "host", "left").select("page", "url", text("html", "paths").alias("text"), "host")
    return extracted.select(F.col("page").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars"), "host")
