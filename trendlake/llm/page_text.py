"""Extract the main text of web pages by deducing the template that pages of one host share.

A section's place in a page is its path of sections; a text's is the section
around it. Across a host's pages, what occurs equally often in every page forms
an equivalence class. The class of places that occur exactly once in each page is
the host's template, and what its sections hold are the slots. The slot with the
article is the one that most of the running text falls into. Classes are nested
in it: a text that occurs in every section of its place, on every page, belongs to
the template too, such as a notice among the paragraphs. A heading or label that
introduces a page's own text stays with it, however many pages have it. Each page's
text is read from the slot without the template's texts and without the menus,
adverts or comments inside.

Occurrence vectors aren't collected, as sums tell which ones are equal: a text is
counted once at most for each section of its place, so equal sums mean equal
vectors. So a host may have any number of pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import repeat

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.text_batches import as_texts, in_small_batches, slices
from trendlake.session import work_dir

#: A comment, a tag with its name and attributes, or a declaration; the last one may be cut off by the page's end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)(?:>|\Z)|<[!?/a-zA-Z][^>]*+(?:>|\Z)""", re.DOTALL
)
#: Elements whose content isn't markup or isn't shown.
UNSEEN = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "object"}
#: Elements that divide a page into places.
SECTIONS = {"html", "body", "main", "article", "section", "div", "header", "footer", "nav", "aside", "form", "ul", "ol", "table", "dialog", "menu"}
#: Elements that begin and end a block of text.
BLOCKS = SECTIONS | {
    "address", "blockquote", "center", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4",
    "h5", "h6", "hr", "legend", "li", "p", "pre", "summary", "caption", "tbody", "td", "tfoot", "th", "thead", "tr", "head",
}
#: Elements whose text introduces what follows.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "dt", "th", "caption", "legend", "summary"}
#: Sections deeper than this share the place of the one around them.
DEEPEST = 64
#: Sections that never belong to an article, and the words that name such sections in class, id and role.
APART = {"nav", "footer", "aside", "form", "dialog", "menu"}
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notices?|banner|sidebar|menu|nav|navbar|navigation|breadcrumbs?|"
    r"footer|comments?|replies|disqus|shar(?:e|ing)|social|related|recommended|newsletter|subscri\w+|popup|modal|pagination|alert)(?=$|[\s_-])"
)
#: Whole names that leave no doubt, inside an article as well. Other sections named like parts around an article are left out there only if most of their text are links.
CERTAIN_NAMES = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|sponsor(?:ed|s)?|promo|cookie\S*|consent\S*|sidebar|breadcrumbs?|pagination|navbar|newsletter\S*|popup|modal|disqus\S*|"
    r"(?:ad|advert|share|sharing|social)[_-](?:\d+|bar|box|buttons?|links?|slot|unit)|share|comments?(?:[_-](?:area|box|form|list|section|thread))?)(?=$|\s)"
)
#: Such sections outside of the article only; inside, they hold its title.
APART_OUTSIDE = re.compile(r"(?:^|[\s_-])(?:header|masthead|topbar)(?=$|[\s_-])")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Sections that never stand around an article without an article or main element.
NEVER_AROUND = {"nav", "footer", "aside", "dialog", "menu"}
#: The part of a page's running text from which a section must hold the article, whatever its name, or shared texts must be the article's own.
NEARLY_ALL = 0.75
#: A text belongs to the template if it is on so many pages at least, and on this part of all: some pages are cut off.
LEAST_PAGES, EVERY = 3, 0.9
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


@dataclass(frozen=True)
class Label:
    """What a section's tag and names say: its label (tag and first class) and whether that sets it apart from an article.

    ``apart`` holds outside of an article, ``certain`` inside of one, and ``likely`` there if the section consists of links.
    """

    name: str
    tag: str
    apart: bool
    certain: bool
    likely: bool


@lru_cache(maxsize=20_000)
def section(tag: str, attributes: str) -> Label:
    names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower() if attributes else ""
    name = tag + "." + re.sub(r"\d+", "", names.split()[0]) if names.split() else tag
    named = tag not in ("html", "body", "article", "main")
    likely = tag in APART or named and bool(APART_NAMES.search(names))
    certain = tag in APART or named and bool(CERTAIN_NAMES.search(names))
    return Label(name, tag, likely or certain or tag == "header" or named and bool(APART_OUTSIDE.search(names)), certain, likely)


class Page:
    """A page's sections and its blocks of text, in order.

    ``texts`` holds (section, text, length outside of links, whether it introduces what follows). Of each section,
    ``places`` has the place, ``parents`` the section around it, ``labels`` its label and ``in_article`` whether it is in an article or main element.
    """

    def __init__(self, html: str) -> None:
        self.places, self.parents, self.labels, self.in_article = [""], [0], [section("html", "")], [False]
        self.texts: list[tuple[int, str, int, bool]] = []
        stack: list[tuple[str, int]] = [("", 0)]
        opened: Counter[str] = Counter()
        known: dict[str, str] = {}
        parts: list[str] = []
        at, linked, in_link, block = 0, 0, False, ""
        end = len(html)

        def flush() -> None:
            nonlocal linked
            text = " ".join("".join(parts).split())
            if text:
                self.texts.append((stack[-1][1], text, max(0, len(text) - linked), block in HEADINGS or text.endswith(":")))
            parts.clear()
            linked = 0

        while at < end:
            found = MARKUP.search(html, at)
            piece = html[at : found.start() if found else end]
            if piece:
                text = unescape(piece)
                parts.append(text)
                linked += len(text) * in_link
            if not found:
                break
            at = max(found.end(), found.start() + 1)
            closing, tag, attributes = found.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            elif tag in UNSEEN and not closing:
                if not attributes.endswith("/"):
                    close = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(html, at)
                    at = close.start() if close else end
            elif tag in BLOCKS:
                flush()
                block = "" if closing else tag
                if tag not in SECTIONS:
                    continue
                if not closing:
                    self.open(section(tag, attributes), stack[-1][1], len(stack), known)
                    stack.append((tag, len(self.places) - 1))
                    opened[tag] += 1
                while closing and opened[tag]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
        flush()

    def open(self, label: Label, parent: int, depth: int, known: dict[str, str]) -> None:
        """Add a section. Equal places share one string, so they take little room however many there are."""
        place = f"{self.places[parent]}/{label.name}" if depth <= DEEPEST else self.places[parent]
        self.places.append(known.setdefault(place, place))
        self.parents.append(parent)
        self.labels.append(label)
        self.in_article.append(self.in_article[parent] or label.tag in ("article", "main"))

    def sums(self, values: list[int]) -> list[int]:
        """For each section, the sum over itself and all sections in it."""
        for i in range(len(values) - 1, 0, -1):
            values[self.parents[i]] += values[i]
        return values

    def within(self, slot: str | None) -> list[bool]:
        """Whether each section is the slot or in it."""
        inside = [slot == ""]
        for i in range(1, len(self.places)):
            inside.append(inside[self.parents[i]] or self.places[i] == slot)
        return inside

    def shown(self, slot: str | None = None) -> list[bool]:
        """Whether each section may hold parts of an article.

        A section set apart by its name hides what is in it, unless the article is in there: the host's ``slot``, the
        longest article or main element or, if no such element stands outside of sections set apart, nearly all running text.
        """
        if not any(x.apart or x.likely for x in self.labels):
            return [True] * len(self.places)
        running, length = [0] * len(self.places), [0] * len(self.places)
        for i, text, own, _ in self.texts:
            running[i] += own
            length[i] += len(text)
        held, length = self.sums(running), self.sums(length)
        in_slot = self.within(slot)
        inside = [a or b for a, b in zip(self.in_article, in_slot)]
        linked = lambda i: 2 * held[i] < length[i]
        apart = [x.certain or x.likely and linked(i) if inside[self.parents[i]] else x.apart for i, x in enumerate(self.labels)]
        articles = [i for i in range(1, len(held)) if self.in_article[i] and not self.in_article[self.parents[i]]]
        longest = max(articles, key=held.__getitem__, default=0)
        holds = [0] * len(held)
        hidden = not held[longest] or not longest
        if not hidden:
            i = longest
            while i:
                holds[i], hidden, i = 1, hidden or apart[i], self.parents[i]
        if hidden:
            around = lambda i: held[i] > NEARLY_ALL * held[0] and not self.in_article[self.parents[i]] and self.labels[i].tag not in NEVER_AROUND
            holds = [int(x or around(i)) for i, x in enumerate(holds)]
        slots = self.sums([int(x == slot) for x in self.places])
        shown = [True]
        for i in range(1, len(held)):
            shown.append(shown[self.parents[i]] and bool(not apart[i] or holds[i] or slots[i] and not in_slot[self.parents[i]]))
        return shown

    def tokens(self) -> Iterator[int]:
        """A number for each text, the same for the same words in the same place; repeats within a section are told apart."""
        seen = Counter()
        for i, text, *_ in self.texts:
            seen[i, text] += 1
            yield (xxhash.xxh64_intdigest(f"{self.places[i]}\n{seen[i, text]}\n{text}") >> 1) or 1


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(host, slot, fixed): for each host of ``pages`` (host, html), the place in its template that holds the article, and the template's texts in it."""
    spark = pages.sparkSession

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Pages with it, occurrences, running text. Token 0 is the section itself.
            sums: dict[tuple[str, str, int], list[int]] = defaultdict(lambda: [0, 0, 0])
            for part in slices(batch, "html"):
                for host, html in zip(part.column("host").to_pylist(), as_texts(part.column("html"))):
                    page = Page(html)
                    shown = page.shown()
                    for place, n in Counter(page.places).items():
                        entry = sums[host, place, 0]
                        entry[0] += 1
                        entry[1] += n
                    found = Counter()
                    for (i, _, length, _), token in zip(page.texts, page.tokens()):
                        length *= shown[i]
                        found[page.places[i], token] += 1
                        sums[host, page.places[i], token][2] += length
                        if length:
                            steps = page.places[i].split("/")
                            for n in range(1, len(steps) + 1):
                                sums[host, "/".join(steps[:n]), 0][2] += length
                    for (place, token), n in found.items():
                        entry = sums[host, place, token]
                        entry[0] += 1
                        entry[1] += n
            keys = [list(x) for x in zip(*sums)] or [[], [], []]
            values = [list(x) for x in zip(*sums.values())] or [[], [], []]
            kinds = [pa.string(), pa.string(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip([*keys, *values], kinds)], ["host", "place", "token", "pages", "n", "held"])

    found = pages.select("host", "html").mapInArrow(summarize, "host string, place string, token long, pages long, n long, held long")
    path = work_dir(spark, "page-tokens")
    sums = found.groupBy("host", "place", "token").agg(*(F.sum(c).alias(c) for c in ("pages", "n", "held")))
    sums.where((F.col("token") == 0) | (F.col("pages") >= LEAST_PAGES)).write.parquet(path)
    sums = spark.read.parquet(path)
    places, texts = sums.where("token = 0").drop("token"), sums.where("token <> 0")

    # The place "" is the page itself. What is on as many pages, and as often, occurs exactly once in every page.
    every = places.where("place = ''").select("host", F.col("n").alias("every"), F.col("held").alias("all"))
    slots = places.where("pages = n").join(every, "host").where("pages = every").drop("every")
    whole = F.col("place").rlike(r"/(article|main)(\.[^/]*)?$")
    depth = F.size(F.split("place", "/"))
    best = (
        slots.where((F.col("held") > 0) & (F.col("held") * 2 > F.col("all")))
        .groupBy("host")
        .agg(F.max_by(F.struct("place", "held", "pages"), F.struct(whole, F.when(whole, -depth).otherwise(depth), "place")).alias("best"))
        .select("host", F.col("best.place").alias("slot"), F.col("best.held").alias("slot_held"), F.col("best.pages").alias("slot_pages"))
    )
    sections = places.select("host", "place", F.col("n").alias("sections"))
    fixed = (
        texts.join(sections, ["host", "place"])
        .where(F.col("n") >= F.col("sections") * EVERY)
        .join(best, "host")
        .where((F.col("pages") >= F.col("slot_pages") * EVERY) & F.concat("place", F.lit("/")).startswith(F.concat("slot", F.lit("/"))))
        .groupBy("host")
        .agg(F.collect_list("token").alias("fixed"), F.sum("held").alias("fixed_held"))
    )
    # Pages that share nearly all of their text are versions of one article.
    few = F.col("fixed_held") < F.col("slot_held") * NEARLY_ALL
    return best.join(fixed, "host", "left").select("host", "slot", F.when(few, F.col("fixed")).alias("fixed"))


def main_text(html: str, slot: str | None, fixed: Collection[int] = ()) -> str:
    """The text blocks in ``slot``, one a line, without the template's ``fixed`` texts; for a page without it, those in its article or main element, or else in the page."""
    page = Page(html)
    shown, in_slot = page.shown(slot), page.within(slot)
    found = [(i, text, token in fixed, leads) for (i, text, _, leads), token in zip(page.texts, page.tokens() if fixed else repeat(0)) if shown[i]]
    inside = [x for x in found if in_slot[x[0]]] or [x for x in found if page.in_article[x[0]]] or found
    kept, own_follows = [], False
    for _, text, of_template, leads in reversed(inside):
        own_follows = not of_template or leads and own_follows
        if own_follows:
            kept.append(text)
    return "\n".join(reversed(kept))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text): every page's article without the parts around it.

    White space within a block becomes one space; blocks are joined by line
    feeds. Null or empty pages have an empty text. Pages without a readable host
    share a template; a host's single page is its own template; repeated pages
    are extracted alike.
    """
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), HOST, 1))
    rows = in_small_batches(pages).select(F.col(page_id).alias("page"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    path = work_dir(spark, "page-templates")
    deduce_templates(rows.where(F.length("html") > 0)).write.parquet(path)
    # One short row per host, stored so that Spark sees its size: it is sent to all workers unless it is large.
    templates = spark.read.parquet(path)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                template = zip(part.column("slot").to_pylist(), part.column("fixed").to_pylist())
                texts = [main_text(h, slot, frozenset(fixed or ())) for h, (slot, fixed) in zip(as_texts(part.column("html")), template)]
                yield pa.RecordBatch.from_arrays([part.column("page"), part.column("url"), pa.array(texts, pa.string())], ["page", "url", "text"])

    kind = rows.schema["page"].dataType.simpleString()
    read = rows.join(templates, "host", "left").select("page", "url", "html", "slot", "fixed").mapInArrow(extract, f"page {kind}, url string, text string")
    return read.select(F.col("page").alias(page_id), F.col("url").alias(url), "text")


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
