"""Main text of web pages, with the place of the article agreed per host.

Each page scores its containers and votes for one path of generalised tags and classes. Spark
counts the votes per host; paths with a fair share of them win. Pages are then extracted from the
container on a winning path, so that a page whose own structure misleads follows its siblings. A
page whose own choice is on a winning path, or that has no fitting container there, keeps its own choice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapidary.llm.batches import slices
from lapidary.llm.joins import if_small
from lapidary.session import ensure_checkpoint_dir

#: Elements whose text is never shown, elements that set no block apart, and elements without an end tag.
UNSEEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "math"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and words in classes, ids and roles that mark what surrounds an article.
AROUND = {"nav", "aside", "footer", "menu", "dialog", "button", "select", "textarea", "fieldset"}
AROUND_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored banner promo cookie cookies consent gdpr notice notices alert popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar widget widgets header masthead footer toolbar topbar "
    "comment comments discussion disqus replies reply respond share sharing social related recommended newsletter subscribe subscription signup login search".split()
)
#: Words that only name a part. In an article, and for headings and paragraphs, a class or id marks surroundings if
#: all its other words are among these: ``share-tools`` does, ``market-share`` doesn't.
PART_WORDS = set(
    "tools tool links link buttons button bar box boxes list lists item items form forms wrap wrapper container content inner outer area block section "
    "panel row column text title heading icons icon post posts article articles story stories news media site page main top bottom left right slot unit label this".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A paragraph or list item ends where the next one starts; cells and rows likewise.
ENDS_BEFORE = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
               "tr": {"tr", "td", "th", "p"}, "option": {"option"}}
#: Share of a page's text that a container without a telling tag must hold, and share of a host's votes that a path needs.
MOST_TEXT, FAIR_SHARE = 0.95, 0.1
#: Text that a wrapped element needs to be shown after all, as a share of the text outside wrappers.
SHOWN_FROM = {"main": 0, "article": 0.25}
#: Text that an ``article`` beside the fullest one needs, as a share of that one's, to be a further part of the text.
FURTHER_PART = 0.25
#: Hosts up to which their winning paths are sent to all executors instead of being joined by a shuffle.
BROADCAST_HOSTS = 100_000

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.S)
NAMED = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def around(tag: str, named: dict[str, str], in_story: bool) -> set[str]:
    """Words of the class, id and role of an element that mark it as surroundings.

    The id of a heading or paragraph repeats its text, so it tells nothing.
    """
    found, strict = set(), in_story or tag in HEADINGS or tag == "p"
    for name, value in named.items():
        if name == "id" and (tag in HEADINGS or tag == "p"):
            continue
        for token in value.split():
            words = {w.lower() for w in WORD.findall(token)}
            if not strict or words <= AROUND_WORDS | PART_WORDS:
                found |= words & AROUND_WORDS
    return found - {"header"} if strict else found


class Element:
    """``wrap`` is the nearest element, itself included, that a class word, a form or a header marks as surroundings.

    ``in_story`` tells whether an ``article`` or ``main`` is around it, ``headline`` whether it holds a heading.
    """

    __slots__ = ("tag", "parent", "path", "hidden", "wrap", "chars", "in_story", "marks", "headline")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMED.finditer(attributes)} if "=" in attributes else {}
        classes = sorted({re.sub(r"\d+", "", c) for c in named.get("class", "").split()} - {""})
        self.tag, self.parent, self.chars, self.headline = "main" if named.get("role") == "main" else tag, parent, 0, False
        self.path = f"{parent.path if parent else ''}/{'.'.join([tag, *classes])}"
        self.in_story = bool(parent and (parent.in_story or parent.tag in SHOWN_FROM))
        self.marks = around(tag, named, self.in_story) if named else set()
        if tag == "header":
            self.marks = set() if self.in_story else {"header"}
        self.hidden = bool(parent and parent.hidden or tag in UNSEEN or tag in AROUND)
        self.wrap = self if tag == "form" or self.marks and self.tag not in {"html", "body", "article", "main"} else parent and parent.wrap
        if tag in HEADINGS:
            while parent and not parent.headline:
                parent.headline, parent = True, parent.parent


def blocks(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """Containers of a page in order, and its visible blocks of text with the element that holds each."""
    root = at = Element("", "", None)
    elements, found, pieces = [root], [], []

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            found.append((at, text))
            holder = at
            while holder and holder.wrap is at.wrap:
                holder.chars += len(text)
                holder = holder.parent

    position, end = 0, len(html)
    while position < end:
        mark = MARKUP.search(html, position)
        start = mark.start() if mark else end
        if start > position and not at.hidden:
            text = html[position:start]
            pieces.append(unescape(text) if "&" in text else text)
        if not mark:
            break
        position = mark.end()
        if mark[2] is None:
            continue
        tag = mark[2].lower()
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if mark[1]:
            holder = at
            while holder and holder.tag != tag and not (holder.tag == "main" and tag != "main" and holder.path.rpartition("/")[2].split(".")[0] == tag):
                holder = holder.parent
            if holder and holder.parent:
                at = holder.parent
            continue
        while at.tag == "p" or at.tag in ENDS_BEFORE.get(tag, ()):  # no block stands in a paragraph
            at = at.parent
        if tag in VOID:
            continue
        at = Element(tag, mark[3], at)
        elements.append(at)
        if tag in ("script", "style", "textarea", "title", "iframe", "noscript"):  # no markup inside
            close = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, position)
            position, at = close.end() if close else end, at.parent
    end_block()
    show(elements, wraps_to_show(elements))
    return elements, found


def show(elements: list[Element], wraps: list[Element]) -> None:
    """Counts the text of ``wraps`` as visible, and that of all other wrappers as none; elements shown have no ``wrap`` then."""
    shown = {None, *wraps}
    for wrap, chars in [(w, w.chars) for w in wraps]:
        holder = wrap.parent
        while holder:
            holder.chars += chars
            holder = holder.parent
    for e in elements:
        if e.wrap in shown:
            e.wrap = None
        else:
            e.chars = 0


def wraps_to_show(elements: list[Element]) -> list[Element]:
    """Wrappers that hold the article itself, like a page-wide form or ``<div class="no-sidebar">``.

    They are those around the fullest wrapped element that has more text than all that stands outside
    wrappers; a ``main`` or ``article`` needs less, but more than any that is visible already.
    """
    outside = elements[0].chars
    told = max((e.chars for e in elements if e.tag in SHOWN_FROM and not e.wrap), default=0)
    wrapped = [e for e in elements if e.wrap and e.wrap.tag != "header" and e.chars and (e.chars > outside or e.tag in SHOWN_FROM and e.chars > max(told, SHOWN_FROM[e.tag] * outside))]
    wraps, at = [], max(wrapped, key=lambda e: (e.tag == "main", e.chars), default=None)
    while at and at.wrap:
        wraps.append(at.wrap)
        at = at.wrap.parent
    return wraps


def article_of(elements: list[Element]) -> Element:
    """The container of the article: the fullest ``article``, else ``main``, else the deepest one with nearly all text."""
    for tag in ("article", "main"):
        told = [e for e in elements if e.tag == tag and e.chars]
        if told:
            return max(told, key=lambda e: e.chars)
    containers = [e for e in elements if e.chars >= MOST_TEXT * elements[0].chars and e.tag not in ENDS_BEFORE and not re.fullmatch(r"h\d|pre|blockquote|ul|ol|dl|table|tbody", e.tag)]
    return containers[-1] if elements[0].chars else elements[0]


def agreed(elements: list[Element], own: Element, paths: list[str]) -> Element:
    """The page's own choice if it lies on one of ``paths``, else the fullest container on the first path that fits the page.

    Pages of another template can have a date or byline on such a path. So a container must hold as much
    text as an ``article`` or ``main`` chosen by the page itself, and without classes half of the page's text.
    """
    if own.path in paths:
        return own
    for path in paths:
        best = max((e for e in elements if e.path == path and e.chars), key=lambda e: e.chars, default=None)
        if best:
            least = own.chars if own.tag in SHOWN_FROM else 0 if "." in path.rpartition("/")[2] else elements[0].chars / 2
            if best.chars >= least:
                return best
    return own


def main_text(html: str, paths: list[str] = ()) -> str:
    """Text of the article, a line for each block; ``paths`` are those on which the host's pages have it, best first.

    Further parts of the article in sibling ``article`` elements belong to it, and so does a header with the headline
    inside a container narrower than the page.
    """
    elements, found = blocks(html)
    chosen = agreed(elements, article_of(elements), paths)
    parts = {chosen}
    if chosen.tag == "article":
        parts |= {e for e in elements if e.tag == "article" and e.parent is chosen.parent and not e.marks and e.chars >= FURTHER_PART * chosen.chars}
    narrow = elements[0].chars and chosen.tag not in {"", "html", "body"} and "." in chosen.path.rpartition("/")[2]

    def inside(e: Element | None) -> bool:
        while e and e not in parts:
            if e.wrap is e and not (narrow and e.marks == {"header"} and e.headline):
                return False
            e = e.parent
        return e is not None

    return "\n".join(text for holder, text in found if inside(holder))


def host_paths(pages: DataFrame, html: str = "html") -> DataFrame:
    """``host`` and its winning ``paths``, most votes first. ``pages`` has the columns ``host`` and ``html``."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            chosen = [article_of(blocks(t.as_py() or "")[0]) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([e.path if e.chars else None for e in chosen], pa.string())], names=["host", "path"])

    votes = pages.where("host is not null").select("host", html).mapInArrow(vote, "host string, path string").where("path is not null").groupBy("host", "path").count()
    fair = votes.withColumn("_all", F.sum("count").over(Window.partitionBy("host"))).where(F.col("count") >= FAIR_SHARE * F.col("_all"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("votes"), "path")))  # ten at most, by their share
    return fair.groupBy("host").agg(F.transform(ranked, lambda x: x["path"]).alias("paths"))


def extract_text(df: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """``df`` without ``html``, with ``text``: the main text of each whole page, empty if it has none.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are left
    out. Character references are decoded, white space inside a block is one space, and blocks are
    joined in page order by a line feed. Null pages give an empty text, pages with no host in their URL
    rely on themselves, and repeated rows stay.
    """
    ensure_checkpoint_dir(df.sparkSession)
    host = F.lower(F.regexp_extract(F.col(url), r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    kept = [c for c in df.columns if c not in {html, text}]
    pages = df.select(*kept, F.col(html).alias("_html"), F.when(host != "", host).alias("_host"))
    paths = host_paths(pages.select(F.col("_host").alias("host"), F.col("_html").alias("html"))).withColumnsRenamed({"host": "_host", "paths": "_paths"}).checkpoint()
    rows = pages.join(if_small(paths, BROADCAST_HOSTS), "_host", "left").select(*kept, "_html", "_paths")
    names = [*kept, text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, winners = batch.column("_html").to_pylist(), batch.column("_paths")
            for start, end in slices(pages):
                texts = [main_text(pages[i] or "", winners[i].as_py() or ()) for i in range(start, end)]
                columns = [batch.column(i).slice(start, end - start) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=names)

    return rows.mapInArrow(run, df.select(*kept, F.lit("").alias(text)).schema)


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
