"""Extract the main text of web pages by comparing each page with its nearest neighbour.

Pages of one host share their template. Each page is paired with the page next
to it in URL order, their text lines are aligned by a longest common
subsequence, and lines that both have are template text. A page's markup then
settles what this can't tell: menus, adverts and the like differ from page to
page, so what is left in elements for such parts goes as well, and articles quote
each other or are reposted, so shared headings and paragraphs of an article stay.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import with_batch_columns

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content isn't text of the page.
HIDDEN = {"script", "style", "title", "noscript", "template", "textarea", "select", "option", "button", "iframe", "svg", "object"}
# Elements that belong to a page's frame.
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
# Words in a class, id or role that mark a part of the frame.
FRAME_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe"}
MAIN = {"article", "main"}
# Elements whose names describe the page or the kind of article, such as "no-sidebar", and don't mark a part of the frame.
UNJUDGED = MAIN | {"html", "body"}
# Elements that start a line of their own.
BLOCKS = FRAME | MAIN | {
    "address", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "html", "li", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"hr"}
# Elements for running text: in an article, lines directly in them are the author's, whoever else has them.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dd", "dt", "td", "th", "figcaption", "caption"}
# Elements whose end tag may be left out: the next of their kind, or a block after a paragraph, ends them.
UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th"}

# A line of an article is main text if it is directly in an element for running text.
FRAME_LINE, OTHER_LINE, ARTICLE_LINE, MAIN_LINE = 0, 1, 2, 3
# The kind of an article's text while a page is read, plus the number of elements around it that are named like frame.
_ARTICLE = 4

# The most ranges into which large hosts are split.
MOST_RANGES = 20_000


def text_lines(html: str) -> list[tuple[str, int]]:
    """The text of each block in page order with its kind: frame, other, in an article or main.

    Character references are decoded and white space in a line is one blank.
    An article within elements that only their names mark as frame is main text,
    unless others are within fewer: a layout can be called "with-sidebar", but
    comments and teasers beside the article can be articles too.
    """
    lines: list[tuple[str, int, bool]] = []
    run: list[str] = []
    # Open blocks, the kind of their text and how many blocks named like frame they are in; None within an element for frame.
    opened: list[tuple[str, int, int | None]] = []
    at = 0

    def end_line() -> None:
        line = " ".join(unescape("".join(run)).split())
        run.clear()
        if line:
            lines.append((line, opened[-1][1] if opened else OTHER_LINE, bool(opened) and opened[-1][0] in PROSE))

    while found := _MARKUP.search(html, at):
        run.append(html[at:found.start()])
        at = found.end()
        closing, name, attributes = found.groups()
        name = (name or "").lower()
        if name in HIDDEN and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "br":
            run.append(" ")
        elif name in BLOCKS:
            end_line()
            if closing:
                at_name = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), None)
                if at_name is not None:
                    del opened[at_name:]
            elif name not in VOID:
                if opened and opened[-1][0] in UNCLOSED and (opened[-1][0] in ("p", name)):
                    opened.pop()
                _, kind, named = opened[-1] if opened else ("", OTHER_LINE, 0)
                if named is not None:
                    if name in MAIN:
                        kind = _ARTICLE + named if name == "article" or named else max(kind, MAIN_LINE)
                    elif name in FRAME and not (name == "header" and kind >= MAIN_LINE):
                        kind, named = FRAME_LINE, None
                    elif attributes and name not in UNJUDGED and not FRAME_NAMES.isdisjoint(
                            re.findall(r"[a-z0-9]+", " ".join("".join(x) for x in _NAMES.findall(attributes)).lower())):
                        kind, named = FRAME_LINE, named + 1
                opened.append((name, kind, named))
    run.append(html[at:])
    end_line()
    article = min((kind for _, kind, _ in lines if kind >= _ARTICLE), default=_ARTICLE)

    def settled(kind: int, prose: bool) -> int:
        if kind in (MAIN_LINE, article):
            return MAIN_LINE if prose else ARTICLE_LINE
        return kind if kind < MAIN_LINE else FRAME_LINE

    return [(line, settled(kind, prose)) for line, kind, prose in lines]


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` that a longest common subsequence of both pairs with lines of ``b``.

    Equal beginnings and ends are paired first. The rest is aligned with one
    long bit row per line, of which both pages have some.
    """
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    shared = {*range(start), *range(len(a) - end, len(a))}
    both = set(a[start:len(a) - end]) & set(b[start:len(b) - end])
    left = [i for i in range(start, len(a) - end) if a[i] in both]
    right = [x for x in b[start:len(b) - end] if x in both]
    where: dict[str, int] = {}
    for j, x in enumerate(right):
        where[x] = where.get(x, 0) | 1 << j
    everything = (1 << len(right)) - 1
    row, rows = everything, []
    for i in left:
        matched = row & where[a[i]]
        row = (row + matched | row - matched) & everything
        rows.append(row)
    i, j = len(left), len(right)
    while i and j:
        if rows[i - 1] >> j - 1 & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> j - 1 & 1:
            shared.add(left[i])
            j -= 1
    return shared


def main_text(lines: list[dict], neighbour: list[dict] | None) -> str:
    """The lines that the neighbour lacks and an article's running text, without lines that the markup sets apart."""
    shared = common_lines([x["line"] for x in lines], [x["line"] for x in neighbour]) if neighbour else set()
    least = ARTICLE_LINE if any(x["kind"] >= ARTICLE_LINE for x in lines) else OTHER_LINE
    return "\n".join(x["line"] for i, x in enumerate(lines) if x["kind"] >= least and (i not in shared or x["kind"] == MAIN_LINE))


def _borders(pages: DataFrame, hosts: list[str], group_rows: int, sampled: int = 16) -> dict[str, list[str]]:
    """For each host the keys of pages that end a range of about ``group_rows`` pages, from a sample chosen by hash."""
    one_in = max(1, group_rows // sampled)
    rows = (pages.join(F.broadcast(pages.sparkSession.createDataFrame([(x,) for x in hosts], "host string")), "host")
            .filter(F.pmod(F.xxhash64("key"), F.lit(one_in)) == 0).select("host", "key").distinct().collect())
    keys = defaultdict(list)
    for row in rows:
        keys[row.host].append(row.key)
    step = max(2, group_rows // one_in)
    # No range has fewer than two pages, the last neither.
    return {host: sorted(found)[step - 1:-2:step] for host, found in keys.items()}


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                      group_rows: int = 1000) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each page; an empty text if it has none.

    Pages are compared with the one before them in the order of URL paths within
    their host, the first with the second. A host with more than ``group_rows``
    pages is split into ranges of that order; the last page of each range is also
    read with the next, so that every page meets the one before it. A null html is
    empty; null URLs are one host. Repeated rows and
    other copies beside each other are compared with the nearest page that differs.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))
    path = F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"),
                         host.alias("host"), path.alias("path"),
                         F.concat_ws("\0", path, F.coalesce(url, F.lit("")), F.col(page_id).cast("string")).alias("key"))
    # The borders go to every task, so there are never more than ``MOST_RANGES``; rows of a range are read one by one.
    group_rows = max(group_rows, pages.count() // MOST_RANGES)
    large = [r.host for r in pages.groupBy("host").agg(F.count("*").alias("n")).filter(F.col("n") > group_rows).collect()]
    borders = _borders(pages, large, group_rows) if large else {}
    hosts_at, keys_at, html_at = map(pages.columns.index, ("host", "key", "html"))

    def read():
        def each(batch: pa.RecordBatch) -> list:
            lines = [[{"line": x, "kind": k} for x, k in text_lines(html.as_py() or "")] for html in batch.column(html_at)]
            parts = []
            for host, key in zip(batch.column(hosts_at).to_pylist(), batch.column(keys_at).to_pylist(), strict=True):
                ends = borders.get(host, ())
                part = bisect_left(ends, key)
                parts.append([part, part + 1] if part < len(ends) and ends[part] == key else [part])
            return [lines, parts]

        return each

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group and path; the first page of a group waits for one that differs.

        A copy of the page before has its text. A page borrowed from the range
        before comes first and is only compared with.
        """
        previous, text, waiting = None, None, []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                done = []
                for row in batch.slice(at, 500).to_pylist():
                    page = row["page_id"], row["url"]
                    if previous is None or (row["host"], row["part"]) != (previous["host"], previous["part"]):
                        if waiting:
                            alone = main_text(previous["lines"], None)
                            done += [(x, alone) for x in waiting]
                        text, waiting = None, [] if row["borrowed"] else [page]
                    elif row["lines"] != previous["lines"]:
                        if waiting:
                            first = main_text(previous["lines"], row["lines"])
                            done += [(x, first) for x in waiting]
                            waiting = []
                        text = main_text(row["lines"], previous["lines"])
                        done.append((page, text))
                    elif text is not None:
                        done.append((page, text))
                    elif not row["borrowed"]:
                        waiting.append(page)
                    previous = row
                yield result(done)
        if waiting:
            alone = main_text(previous["lines"], None)
            yield result([(x, alone) for x in waiting])

    id_type = pages.schema["page_id"].dataType

    def result(done: list[tuple[tuple, str]]) -> pa.RecordBatch:
        from pyspark.sql.pandas.types import to_arrow_type
        return pa.RecordBatch.from_arrays(
            [pa.array([page for (page, _), _ in done], to_arrow_type(id_type)), pa.array([url for (_, url), _ in done], pa.string()),
             pa.array([t for _, t in done], pa.string())], names=["page_id", "url", "text"])

    lined = with_batch_columns(pages, "lines array<struct<line:string,kind:int>>, parts array<int>", read)
    grouped = (lined.select("page_id", "url", "host", "path", "lines", F.posexplode("parts").alias("borrowed", "part"))
               .withColumn("borrowed", F.col("borrowed") > 0))
    return (grouped.repartition("host", "part").sortWithinPartitions("host", "part", F.desc("borrowed"), "path", "url", "page_id")
            .mapInArrow(compare, f"page_id {id_type.simpleString()}, url string, text string"))
