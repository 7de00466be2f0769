"""Main text of web pages by removing site templates.

The parts of a page that its site repeats - menus, notices, footers - are found
by hashing every element with all that is in it and counting, per host, on how
many different pages each hash occurs. Elements found on a good share of them are
deleted, unless they are inside a marked article. Elements that name their role (``nav``, class ``ad``) go in any case,
which also serves hosts with few pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.store import saved

#: An element is part of the template if so many pages of its host with different main texts have it, and such a share of all those.
MANY_PAGES = 5
TEMPLATE_SHARE = 0.2
#: Up to so many template elements of all hosts, every task gets them all.
MOST_SENT = 4_000_000
#: Elements without closing tags, elements that never hold main text, and parts of a page by role.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style noscript template iframe svg form button select textarea object canvas dialog".split())
ASIDE = frozenset("nav aside footer menu".split())
#: Whole names in an element's class, id or role that mark menus, adverts, notices, comments and the like.
ROLES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus footer "
    "masthead menu nav navbar navigation newsletter notice popup promo promoted related reply replies search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle comment-list comment-respond comments-area cookie-banner cookie-consent cookie-notice "
    "disqus-thread main-menu main-nav main-navigation nav-menu navbar-nav newsletter-signup page-footer post-comments related-articles related-posts "
    "search-form share-buttons sidebar-left sidebar-right site-footer site-header site-nav site-navigation social-links social-share widget-area".split()
)
#: Elements that run on within a block of text, elements that hold other blocks, and those that hold the article.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
CONTAINERS = frozenset("div section ul ol dl table tbody nav aside header footer details figure center menu form".split())
MAIN = frozenset(("article", "main"))
MAIN_NAMES = frozenset(("main", "main-content"))
#: Elements that no name hides.
PLAIN = MAIN | frozenset("html body h1 h2 h3 h4 h5 h6".split())
#: Elements nested deeper stay empty, and their text goes to the one around them.
DEPTH = 250
#: What the start of an element closes if it is still open.
CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}


class Element:
    """An open or closed element: its tag, whether its role hides it (``named``: only by a name), and its content so far."""

    __slots__ = ("content", "hidden", "main", "named", "tag")

    def __init__(self, tag: str, hidden: bool = False, main: bool = False, named: bool = False):
        self.tag, self.hidden, self.main, self.named = tag, hidden or named, main, named
        self.content: list[Element | str] = []

    def digest(self) -> int:
        """Signed 64-bit hash of the element with all that is in it."""
        h = xxhash.xxh3_64(self.tag)
        for x in self.content:
            h.update(x.encode("utf-8", "replace") if isinstance(x, str) else x.digest().to_bytes(8, "little", signed=True))
        return h.intdigest() - (1 << 63)


class Page(HTMLParser):
    """Builds the elements of a page; unclosed and misnested tags are closed as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        #: For each marked article, the elements around it that a name hides.
        self.around: list[list[Element]] = []
        self.feed(html)
        self.close()
        # The article is what lies in the fewest of them (comments and teasers are marked up as articles too).
        fewest = min(map(len, self.around), default=0)
        for element in (e for elements in self.around if len(elements) == fewest for e in elements):
            element.hidden = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.open[-1].content.append(Element(tag))
            return
        ends = CLOSED_BY.get(tag, () if tag in INLINE else ("p",))
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in ends:
                del self.open[at:]
                break
            if self.open[at].tag in CONTAINERS or self.open[at].tag in MAIN:
                break
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().replace("_", "-").split()}
        concealed = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        in_main = any(e.main for e in self.open)
        hidden = tag in HIDDEN or tag in ASIDE or concealed or (tag == "header" and not in_main)
        main = tag in MAIN or not MAIN_NAMES.isdisjoint(names)
        element = Element(tag, hidden, main, not (hidden or main or tag in PLAIN or ROLES.isdisjoint(names)))
        if main and not hidden and all(e.named or not e.hidden for e in self.open):
            self.around.append([e for e in self.open if e.named])
        self.open[-1].content.append(element)
        if len(self.open) < DEPTH:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].content.append(data)


def read_page(html: str) -> tuple[list[int], list[tuple[str, list[int]]]]:
    """The container elements of a page outside its marked article by hash, and its blocks of text with those that each lies in."""
    root = Page(html).root
    hashes: list[int] = []
    blocks: list[tuple[str, list[int]]] = []
    text: list[str] = []

    def end_block(inside: list[int]) -> None:
        if words := "".join(text).split():
            blocks.append((" ".join(words), inside))
        text.clear()

    def has_main(element: Element) -> bool:
        return any(not isinstance(x, str) and not x.hidden and (x.main or has_main(x)) for x in element.content)

    def walk(element: Element, inside: list[int], article: bool) -> None:
        for x in element.content:
            if isinstance(x, str):
                if article or unmarked:
                    text.append(x)
            elif x.tag in INLINE and not x.hidden:
                walk(x, inside, article)
            else:
                end_block(inside)
                within = inside
                if x.tag in CONTAINERS and not (article or x.main):
                    within = [*inside, len(hashes)]
                    hashes.append(x.digest())
                if not x.hidden:
                    walk(x, within, article or x.main)
                    end_block(within)

    unmarked = not has_main(root)
    walk(root, [], False)
    end_block([])
    return hashes, blocks


def main_text(pages: DataFrame, many: int = MANY_PAGES, share: float = TEMPLATE_SHARE) -> DataFrame:
    """The article of every page as plain text.

    ``pages`` has ``page_id``, ``url`` and ``html``; one row comes back for each,
    with ``text`` (empty if there is none, as for null html) and ``n_chars``.
    Where a page marks its article, only text in it counts. Character references
    are decoded; white space within a block, and between blocks, becomes one space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                read = [read_page(html or "") for html in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[:2],
                        pa.array([xxhash.xxh3_64("\n".join(t for t, _ in blocks).encode("utf-8", "replace")).intdigest() - (1 << 63) for _, blocks in read]),
                        pa.array([hashes for hashes, _ in read], pa.list_(pa.int64())),
                        pa.array([[{"text": t, "inside": i} for t, i in blocks] for _, blocks in read], pa.list_(block)),
                    ],
                    ["page_id", "url", "main", "elements", "blocks"],
                )

    block = pa.struct([("text", pa.string()), ("inside", pa.list_(pa.int32()))])
    schema = "page_id long, url string, main long, elements array<long>, blocks array<struct<text:string,inside:array<int>>>"
    columns = F.col("page_id").cast("long"), "url", "html"
    read = saved(pages.select(*columns).mapInArrow(run, schema), "page-blocks")

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    found = read.select(host.alias("host"), "main", F.explode(F.array_distinct("elements")).alias("element"))
    # Copies of one article are one page here, so a repeated article is no template.
    often = found.select("host", "element", "main").distinct().groupBy("host", "element").count().where(F.col("count") >= many)
    hosts = read.select(host.alias("host"), "main").distinct().groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= many)
    template = saved(often.join(hosts, "host").where(F.col("count") >= share * F.col("pages")).select("host", "element"), "page-templates")
    # Sent to the pages, so that their texts need no shuffle.
    templates = template.groupBy("host").agg(F.collect_list("element").alias("template"))
    if template.count() <= MOST_SENT:
        templates = F.broadcast(templates)
    cleaned = read.withColumn("host", host).join(templates, "host", "left").withColumn("deleted", F.array_intersect("elements", "template"))
    kept = F.filter(
        "blocks", lambda b: ~F.exists(b["inside"], lambda i: F.array_contains(F.coalesce("deleted", F.array().cast("array<long>")), F.get("elements", i)))
    )
    text = F.array_join(F.transform(kept, lambda b: b["text"]), " ")
    return cleaned.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all ``pages`` (see :func:`main_text`)."""
    return main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
