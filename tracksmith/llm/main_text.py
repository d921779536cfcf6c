"""Main text of web pages, with container paths agreed on per host.

Pages of a host share a template. Each page scores its containers (``article``,
``div.post`` and the like) by how much running text stands in them outside
links. The scores are votes for the container's path of tags and classes, added
up per host in Spark. Every page is then read again, and the text under its
host's winning path is taken, or under its own best path if it lacks that one.
As titles and leads often stand beside the container of the running text, the path
is widened to the article around it, or to what holds all running text of the page.
Menus, forms, notices, adverts, comments and other side matter are left out by
tag, role and class in both passes. Only classes of whole blocks count: headings,
inline elements and code are never judged by theirs. A class does not count as a sign of side
matter where the page would have next to no text without it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tracksmith.llm.scratch import Scratch

# A comment or declaration, or a tag with its attributes; quotes hide > only after an equals sign.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)"""
    r"""(?P<attributes>(?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>""",
    re.DOTALL,
)
NAMED = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not text of the page.
RAW = {"script", "style", "template", "noscript", "iframe", "svg", "math", "textarea", "title", "object", "canvas", "video", "audio"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
# Parts of class names and ids that mark side matter.
SIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pagination", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
BLOCKS = {
    "address", "article", "blockquote", "body", "br", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Elements whose class says nothing about side matter: outer ones, headings, and those inside a line of text.
UNJUDGED = {
    "html", "body", "main", "article", "header", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "a", "abbr", "b", "bdi", "bdo", "cite",
    "code", "del", "dfn", "em", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time",
    "u", "var",
}
# Beside "header" in a class these name the head of an article, which holds its title.
ARTICLE_NAMES = {"article", "blog", "content", "entry", "post", "section", "story", "title"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "header"}
# Text counts in full for the container that holds it and less for each one further out.
OUTWARD = 0.7
# With less than this share of its running text outside side matter, a page has next to no text.
LEAST_LEFT = 0.1


def _path_part(tag: str, named: dict[str, str]) -> str:
    """A tag with its first class, without digits, so numbered classes of a template agree."""
    classes = re.sub(r"\d+", "", named.get("class", "")).split()
    return f"{tag}.{classes[0].lower()}" if classes else tag


def _is_side(tag: str, named: dict[str, str], inside: list[str]) -> bool:
    if tag in SIDE or named.get("role", "").lower() in SIDE_ROLES or "hidden" in named or named.get("aria-hidden") == "true":
        return True
    if tag == "header":
        return not any(t in ("article", "main") for t in inside)
    return tag not in BLOCKS and _side_class(tag, named, inside) is not None


def _side_class(tag: str, named: dict[str, str], inside: list[str]) -> str | None:
    """The class and id of an element if they are those of side matter."""
    if tag in UNJUDGED or not named or "pre" in inside:
        return None
    name = f"{named.get('class', '')} {named.get('id', '')}"
    for word in name.split():
        parts = {p.lower() for p in NAME_PART.findall(word)}
        side = SIDE_NAMES & parts
        if side and not (side == {"header"} and (parts & ARTICLE_NAMES or "article" in inside)):
            return name
    return None


def _running(text: str, linked: int) -> float:
    """How much running text a block holds: its characters, less those of links."""
    return max(len(text) - 2.0 * linked, 0.0)


def text_blocks(html: str) -> list[tuple[str, str, int]]:
    """(container path, text, characters in links) of each block outside side matter, in page order."""
    blocks = list(_all_blocks(html))
    total = sum(_running(text, linked) for _, text, linked, _ in blocks)
    plain: set[str] = set()  # classes that name side matter but hold the page's own text
    while True:
        held: dict[str, float] = defaultdict(float)
        for _, text, linked, classes in blocks:
            held[next((c for c in classes if c not in plain), "")] += _running(text, linked)
        left = held.pop("", 0.0)
        most = max(held, key=lambda c: held[c], default="")
        if left >= LEAST_LEFT * total or not most or 2 * held[most] <= total:
            return [(path, text, linked) for path, text, linked, classes in blocks if plain.issuperset(classes)]
        plain.add(most)


def _all_blocks(html: str) -> Iterator[tuple[str, str, int, tuple[str, ...]]]:
    """Blocks as in ``text_blocks``, also those in elements that only their class marks as side matter, with these classes from the outside in."""
    tags: list[str] = []
    paths: list[str] = []
    marks: list[tuple[str, ...]] = []
    side = 0  # the depth of the outermost open element of side matter
    links = 0
    held: list[str] = []
    linked = at = 0
    while at < len(html):
        m = MARKUP.search(html, at)
        if not side and (text := html[at : m.start() if m else None]):
            held.append(text)
            linked += len(text) if links else 0
        if not m:
            break
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        depth = len(tags) - 1 - tags[::-1].index(tag) if m["end"] and tag in tags else len(tags)
        if tag in BLOCKS or tag in SIDE or depth < len(tags) and marks[-1] != (marks[depth - 1] if depth else ()):
            if text := " ".join(unescape("".join(held)).split()):
                yield (paths[-1] if paths else ""), text, linked, (marks[-1] if marks else ())
            held, linked = [], 0
        if m["end"]:
            if depth < len(tags):
                links -= tags[depth:].count("a")
                del tags[depth:], paths[depth:], marks[depth:]
                side = 0 if depth < side else side
        elif tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
        elif tag not in VOID and not m["attributes"].endswith("/"):
            if tag in ("p", "li", "a", "td", "tr") and tags and tags[-1] == tag:
                tags.pop(), paths.pop(), marks.pop()
                links -= tag == "a"
            named = {k.lower(): a or b or c for k, a, b, c in NAMED.findall(m["attributes"])} if m["attributes"] else {}
            if not side and _is_side(tag, named, tags):
                side = len(tags) + 1
            outer, around = (paths[-1], marks[-1]) if paths else ("", ())
            side_class = _side_class(tag, named, tags) if not side else None
            tags.append(tag)
            marks.append(around if side_class is None else (*around, side_class))
            paths.append(f"{outer}/{_path_part(tag, named)}" if tag in CONTAINERS else outer)
            links += tag == "a"
    if text := " ".join(unescape("".join(held)).split()):
        yield (paths[-1] if paths else ""), text, linked, (marks[-1] if marks else ())


def path_scores(blocks: list[tuple[str, str, int]]) -> dict[str, float]:
    """How much running text each container path of a page holds."""
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in blocks:
        worth = _running(text, linked)
        while path:
            scores[path] += worth
            worth *= OUTWARD
            path = path.rpartition("/")[0]
    return scores


def widened(path: str, blocks: list[tuple[str, str, int]]) -> str:
    """The article or main element around ``path``; without one, the container of all running text if most of it is under ``path``."""
    steps = path.split("/")
    for i in range(len(steps), 0, -1):
        if steps[i - 1].partition(".")[0] in ("article", "main"):
            return "/".join(steps[:i])
    inside = lambda p, top: p == top or p.startswith(f"{top}/")
    running = [(p, worth) for p, text, linked in blocks if (worth := _running(text, linked))]
    if 2 * sum(worth for p, worth in running if inside(p, path)) <= sum(worth for _, worth in running):
        return path
    top = path
    while top and not all(inside(p, top) for p, _ in running):
        top = top.rpartition("/")[0]
    return top or path


def extract(html: str, path: str | None) -> str:
    """The text under ``path``, widened, or under the page's own best container if it has no text there."""
    blocks = text_blocks(html)

    def under(path: str) -> str:
        if not any(p == path or p.startswith(f"{path}/") for p, _, _ in blocks):
            return ""
        top = widened(path, blocks)
        return " ".join(t for p, t, _ in blocks if p == top or p.startswith(f"{top}/"))

    found = under(path) if path else ""
    if not found and (scores := path_scores(blocks)):
        found = under(max(scores, key=lambda p: (scores[p], p)))
    return found or ("" if path else " ".join(t for p, t, _ in blocks if not p))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], float] = defaultdict(float)
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            scores = path_scores(text_blocks(html.as_py() or ""))
            best = max(scores.values(), default=0) or 1
            for path, score in scores.items():
                votes[host, path] += score / best
        hosts, paths = zip(*votes, strict=True) if votes else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.float64())], ["host", "path", "votes"])


def host(url: Column) -> Column:
    """The lower-case host of a URL, or null."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


@F.arrow_udf(StringType())
def _extract(htmls: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([extract(h.as_py() or "", p.as_py()) for h, p in zip(htmls, paths, strict=True)], pa.string())


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", to: str = "main_text") -> DataFrame:
    """``pages`` plus the column ``to``: each page's main text, empty if it has none.

    Blocks are joined by one space, and white space inside them is one space. A
    null page has no text. Pages without a host go by their own best container.
    A column of ``pages`` named like the new one is replaced; others may have any name.
    """
    scratch = Scratch(pages.sparkSession, "main-text")
    votes = pages.select(host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).where("host IS NOT NULL").mapInArrow(
        _votes, "host string, path string, votes double"
    )
    ranked = votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    winners = ranked.groupBy("host").agg(F.max(F.struct("votes", "path")).alias("top")).select("host", F.col("top.path").alias("path"))
    paths = scratch.keep(winners, "paths")
    # As one struct the given columns cannot clash with those added here.
    whole = pages.select(F.struct("*").alias("page"), F.col(html_col).alias("html"), host(F.col(url_col)).alias("host"))
    texts = whole.join(paths, "host", "left").select("page", _extract("html", "path").alias("text"))
    return texts.select(*[F.col("page")[c].alias(c) for c in pages.columns if c != to], F.col("text").alias(to))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    texts = main_text(spark.read.parquet(f"{root}/pages.parquet"), to="text")
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
