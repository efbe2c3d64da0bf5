"""Main text of web pages by differencing pages of nearest URL.

A page becomes its text lines, one for each block.  What pages declare not to be
content (navigation, headers, footers, sidebars, forms, scripts, adverts,
notices, comments) never becomes a line.  The pages of each host are put in order of
their URL path.  Each is paired with its nearest neighbour, their lines are aligned by
longest common subsequence, and the lines they share are deleted: they are the host's
template.  A declared main text (``article``, ``main``) that has a line of its own stays
whole, with what it shares, such as a heading; one that is all template does not count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.llm.common import slices, staged, table

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never main text.
SKIPPED = frozenset(
    "aside audio button canvas dialog embed footer form head iframe input label map menu nav noscript object script select style svg template textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id and role that name a part which is not main text.
PARTS = frozenset(
    "ad ads advert advertisement advertising adverts aside alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification pagination pager popup promo promoted related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
SPACES = re.compile(r"\s+")
_WORDS = re.compile(r"[a-z]+")


#: Elements that an element ends if they are open, and where the search for them stops.
ENDS = {
    **{tag: ({"p"}, {"button", "table", "td", "th", "object"}) for tag in BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "html", "body"}},
    **{tag: ({"p"}, {"button", "table", "td", "th", "object"}) for tag in ("aside", "footer", "form", "header", "menu", "nav")},
    "li": ({"li", "p"}, {"ul", "ol", "menu", "table"}),
    **{tag: ({"dt", "dd", "p"}, {"dl", "table"}) for tag in ("dt", "dd")},
    **{tag: ({"td", "th", "caption"}, {"table"}) for tag in ("td", "th")},
    "tr": ({"tr", "caption"}, {"table"}),
    **{tag: ({"tbody", "thead", "tfoot", "caption"}, {"table"}) for tag in ("tbody", "thead", "tfoot")},
    "option": ({"option"}, {"select"}),
}
#: Elements that no word in their class or id makes unwanted.
TRUSTED = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())


class _Lines(HTMLParser):
    """Collects text lines, and whether each lies in a declared main text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.parts: list[str] = []
        #: Open elements, and whether each is unwanted or declares the main text.
        self.open: list[tuple[str, str]] = []
        self.unwanted, self.main = 0, 0

    def end_block(self) -> None:
        line = SPACES.sub(" ", "".join(self.parts)).strip()
        if line:
            self.lines.append((line, self.main > 0))
        self.parts = []

    def leave(self, size: int) -> None:
        """Close all elements beyond the first ``size``."""
        for tag, kind in self.open[size:]:
            if not self.unwanted and (tag in BLOCKS or tag == "header"):
                self.end_block()
            self.unwanted -= kind == "unwanted"
            self.main -= kind == "main"
        del self.open[size:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden")}
        words = {w for name in ("class", "id", "role") for w in _WORDS.findall(named.get(name, ""))}
        ended, stops = ENDS.get(tag, ((), ()))
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in stops:
                break
            if self.open[at][0] in ended:
                self.leave(at)
        declares = tag in ("article", "main") or named.get("role") == "main"
        if declares and self.unwanted and not words & PARTS:
            # a part left open ends where the main text begins
            self.leave(next(i for i, (_, kind) in enumerate(self.open) if kind == "unwanted"))
        if not self.unwanted and (tag in BLOCKS or tag in SKIPPED or tag == "header"):
            self.end_block()
        if tag in VOID:
            if tag == "br" and not self.unwanted:
                self.parts.append(" ")
            return
        unwanted = tag in SKIPPED or "hidden" in named or (tag == "header" and not self.main) or (tag not in TRUSTED and words & PARTS)
        kind = "unwanted" if unwanted and tag not in ("html", "body") else "main" if declares else ""
        self.open.append((tag, kind))
        self.unwanted += kind == "unwanted"
        self.main += kind == "main"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # "<div/>" opens an element in HTML
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.leave(at)
                return

    def handle_data(self, data: str) -> None:
        if not self.unwanted:
            self.parts.append(data)


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """The page's lines, and the places of those in a declared main text."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return [line for line, _ in parser.lines], [i for i, (_, inside) in enumerate(parser.lines) if inside]


def common_lines(one: list, two: list) -> set[int]:
    """Places in ``one`` of a longest common subsequence with ``two``."""
    start, end = 0, 0
    while start < min(len(one), len(two)) and one[start] == two[start]:
        start += 1
    while end < min(len(one), len(two)) - start and one[-1 - end] == two[-1 - end]:
        end += 1
    where = defaultdict(list)
    for j in range(len(two) - end - 1, start - 1, -1):
        where[two[j]].append(j)
    # the last place in ``two`` of the best subsequence of each length, with its links
    lasts: list[int] = []
    links: list[tuple] = []
    for i in range(start, len(one) - end):
        for j in where.get(one[i], ()):
            at = bisect_left(lasts, j)
            link = (i, links[at - 1] if at else None)
            if at == len(lasts):
                lasts.append(j)
                links.append(link)
            else:
                lasts[at], links[at] = j, link
    shared = {*range(start), *range(len(one) - end, len(one))}
    link = links[-1] if links else None
    while link:
        shared.add(link[0])
        link = link[1]
    return shared


def without_template(lines: list, sizes: list[int], declared: list[int], neighbour: list) -> list[int] | None:
    """Places of the lines that are not shared with the neighbour, None if the
    declared main text (or else the whole page) stays.  Pages that share most of
    their text are copies, which say nothing about a template."""
    shared = common_lines(lines, neighbour)
    if not shared or 2 * sum(sizes[i] for i in shared) > sum(sizes) or not shared.issuperset(declared or shared):
        return None
    return [i for i in range(len(lines)) if i not in shared]


def url_order(url: str | None) -> tuple[str, str]:
    """Host and path, by which near pages are neighbours."""
    try:
        parts = urlsplit(url or "")
        return parts.netloc.lower(), parts.path
    except ValueError:
        return "", url or ""


def _line_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hosts, paths = zip(*map(url_order, batch.column("url").to_pylist()), strict=True) if batch.num_rows else ((), ())
        lines, declared = zip(*map(page_lines, batch.column("html").to_pylist()), strict=True) if batch.num_rows else ((), ())
        yield pa.record_batch(
            [
                batch.column("page_id"), batch.column("url"), pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                pa.array(declared, pa.list_(pa.int32())), pa.array(lines, pa.list_(pa.string())),
            ],
            ["page_id", "url", "host", "path", "declared", "lines"],
        )


def _shared_start(one: str, two: str) -> int:
    return next((i for i, (a, b) in enumerate(zip(one, two, strict=False)) if a != b), min(len(one), len(two)))


_RESULT = pa.schema([("edge", pa.bool_()), ("asked", pa.bool_()), ("own", pa.list_(pa.int32()))])


def _differenced(borders: bool):
    """Places of the lines that are main text (``own``), for the pages where the template
    decides.  Pages come in order of host and path.  The first and the last page of a
    task have a neighbour in another one, so with ``borders`` they are passed on
    (``edge``), each with the page next to it."""

    def own_lines(page: dict, before: dict | None, after: dict | None) -> list[int] | None:
        near = [p for p in (before, after) if p and p["host"] == page["host"]]
        if not near:
            return None
        nearest = max(near, key=lambda p: _shared_start(p["path"], page["path"]))
        return without_template(page["lines"], page["sizes"], page["declared"], nearest["lines"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, page, seen = None, None, 0

        def rows(after: dict | None) -> Iterator[dict]:
            first, last = seen == 1, after is None
            if borders and (seen <= 2 or last):
                yield page | {"edge": True, "asked": first or last}
            if borders and last and seen > 3:
                yield before | {"edge": True, "asked": False}
            if not borders and page["asked"] or borders and not (first or last):
                own = own_lines(page, before, after)
                if own is not None:
                    yield page | {"lines": None, "sizes": None, "declared": None, "edge": False, "own": own}

        schema = None
        for batch in slices(batches):
            own = pa.schema([*(f for f in batch.schema if f.name not in _RESULT.names), *_RESULT])
            schema, found = own, []
            for after in batch.to_pylist():
                if page:
                    found += rows(after)
                before, page, seen = page, after, seen + 1
            yield pa.RecordBatch.from_pylist(found, schema)
        if page:
            yield pa.RecordBatch.from_pylist(list(rows(None)), schema)

    return run


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page: page_id, url, text and n_chars.

    Blocks are joined by an empty line in page order.  A null or empty page has
    an empty text; repeated pages are copies and keep theirs; pages without a
    URL count as one host.  A page alone on its host keeps all its lines.
    """
    page_id = pages.schema["page_id"].dataType
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    own = [T.StructField("page_id", page_id)]
    lines = T.StructType(own + T._parse_datatype_string("url string, host string, path string, declared array<int>, lines array<string>").fields)
    order = ["host", "path", "page_id"]
    rows = staged(pages.mapInArrow(_line_rows, lines).withColumn("row", F.monotonically_increasing_id()), "page-lines")
    # lines are compared by their digests, so that no text is moved
    digests = rows.select("row", *order, "declared", F.transform("lines", lambda line: F.xxhash64(line)).alias("lines"), F.transform("lines", F.length).alias("sizes"))
    found = T.StructType(digests.schema.fields + T._parse_datatype_string("edge boolean, asked boolean, own array<int>").fields)
    ordered = digests.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = staged(ordered.mapInArrow(_differenced(borders=True), found), "page-templates")
    # up to four pages of each task
    edges = ordered.where("edge").coalesce(1).sortWithinPartitions(*order).mapInArrow(_differenced(borders=False), found)
    decided = staged(ordered.where("not edge").select("row", "own").unionByName(edges.select("row", "own")), "page-own-lines")
    places = F.coalesce("own", F.when(F.size("declared") > 0, F.col("declared")))
    kept = F.when(places.isNull(), F.col("lines")).otherwise(F.transform(places, lambda i: F.get("lines", i)))
    texts = rows.join(decided, "row", "left").select("page_id", "url", F.array_join(kept, "\n\n").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return main_texts(table(spark, folder, "pages"))
