"""Main text of web pages, with wrappers inferred from pages of the same host.

A page is read as a stream of text slots, each named by the block elements around it
(``body article p``). Streams of one host are aligned one after the other into a wrapper, a
regular expression without unions: a slot that follows itself becomes a repeated group,
a mismatch becomes an optional group. What a page marks as its article is taken from there. On other
pages the wrapper tells the article from the template: text that every page has and that never changes
belongs to the template, unless what stands beside it changes, and repeated groups of links are menus.

Tasks fold the pages they read into one wrapper per host, and wrappers merge in two
steps, so no task ever holds the pages of a host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from html import unescape
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import materialize

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|select)\b(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-zA-Z][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)
#: Elements that do not end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that an element of the same set ends when its own end tag is missing.
SIBLINGS = ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"})
BLOCKS_END_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

ARTICLE = frozenset({"article", "main"})
SIDE_ELEMENTS = frozenset("head title nav footer aside form button menu dialog object".split())
#: What class names, ids and roles call things that are not the article, such as ``cookie-notice`` or ``comments-area``.
SIDE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer disqus footer form header hidden legal login masthead menu modal nav navbar
    navigation newsletter notice notification pager pagination popup promo promotion recommended related replies reply search share
    sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split()
)
#: These name the head of a page outside an article, and the headline within one.
HEADS = frozenset({"header", "banner", "masthead"})
#: Last parts of such names that say nothing by themselves, and parts that make a name tell of something else (``no-sidebar``).
GENERIC = frozenset("area bar block body box buttons container content group inner item items links list outer panel row section slot unit wrap wrapper".split())
DENIALS = frozenset("no not has with without is".split())
#: The header of one of these is a headline.
HEADLINES = frozenset({"article", "entry", "post", "story"})
#: Elements whose names describe the whole page or the article itself.
WHOLE = frozenset({"html", "body", "article", "main"})


@dataclass(frozen=True)
class Slot:
    """One text slot of a wrapper. ``least`` and ``most`` are hashes of its texts: equal if the text never changes."""

    path: str
    pages: int = 1
    repeated: bool = False
    optional: bool = False
    characters: int = 0
    link_characters: int = 0
    least: int = 0
    most: int = 0

    def joined(self, other: Slot) -> Slot:
        """Both occurrences as one slot."""
        return Slot(self.path, self.pages + other.pages, self.repeated or other.repeated, self.optional or other.optional, self.characters + other.characters, self.link_characters + other.link_characters, min(self.least, other.least), max(self.most, other.most))


def side_name(name: str) -> str | None:
    """What a class name, id or role says an element is, if that is not the article."""
    parts = [part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    while len(parts) > 1 and parts[-1] in GENERIC:
        parts.pop()
    if not parts or parts[-1] not in SIDE_NAMES or DENIALS & {*parts} or (parts[-1] in HEADS and HEADLINES & {*parts}):
        return None
    return parts[-1]


def element_name(tag: str, attributes: str) -> str:
    """The tag, with a mark for each thing its attributes say it is (``div.comments``)."""
    marks = set()
    for name, *values in ATTRIBUTE.findall(attributes):
        value, name = next((v for v in values if v), ""), name.lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            marks.add("hidden")
        elif name in ("class", "id", "role") and tag not in WHOLE:
            marks |= {side_name(word) for word in value.split()} - {None}
    return ".".join([tag, *sorted(marks)])


def text_slots(html: str) -> Iterator[tuple[str, str, int]]:
    """(path, text, characters within links) of each block of text, in page order."""
    path: list[str] = []
    parts: list[str] = []
    linked, in_link, position = 0, False, 0

    def block() -> Iterator[tuple[str, str, int]]:
        text = " ".join("".join(parts).split())
        if text:
            yield " ".join(path), text, min(linked, len(text))

    for found in [*MARKUP.finditer(html), None]:
        end = found.start() if found else len(html)
        if end > position:
            parts.append(unescape(html[position:end]))
            linked += len(parts[-1]) if in_link else 0
        position = found.end() if found else end
        tag = found[3].lower() if found and found[3] else None
        if tag == "a":
            in_link = not found[2]
        if tag == "br":
            parts.append(" ")
        if found and (tag is None or tag in INLINE):
            continue
        yield from block()
        parts, linked = [], 0
        if not found or tag in VOID:
            continue
        names = [name.partition(".")[0] for name in path]
        if found[2]:
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag) :]
            continue
        for group in SIBLINGS:
            if names and names[-1] in group and (tag in group or (names[-1] == "p" and tag in BLOCKS_END_P)):
                path.pop()
                break
        path.append(element_name(tag, found[4]))


def page_wrapper(html: str) -> list[Slot]:
    """The wrapper of one page: its slots, with neighbours of the same path as one repeated slot."""
    wrapper: list[Slot] = []
    for path, text, linked in text_slots(html):
        mark = crc32(text.encode("utf-8", "replace"))
        slot = Slot(path, 1, False, False, len(text), linked, mark, mark)
        if wrapper and wrapper[-1].path == path:
            wrapper[-1] = replace(wrapper[-1].joined(slot), pages=1, repeated=True)
        else:
            wrapper.append(slot)
    return wrapper


def align(wrapper: list[Slot], other: list[Slot]) -> list[Slot]:
    """The wrapper that both match: slots in common stay, all others become optional."""
    ours, theirs = [s.path for s in wrapper], [s.path for s in other]
    if ours == theirs:
        return [a.joined(b) for a, b in zip(wrapper, other, strict=True)]
    merged: list[Slot] = []
    for kind, a, b, c, d in SequenceMatcher(None, ours, theirs, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [x.joined(y) for x, y in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            known = {slot.path: i for i, slot in enumerate(merged)}
            for slot in [*wrapper[a:b], *other[c:d]]:
                # A group that already occurs becomes a repeated one, which keeps wrappers as short as the template.
                if slot.path in known:
                    merged[known[slot.path]] = replace(merged[known[slot.path]].joined(slot), repeated=True)
                else:
                    known[slot.path] = len(merged)
                    merged.append(replace(slot, optional=True))
    return merged


def content_paths(wrapper: list[Slot]) -> tuple[list[str], list[str]]:
    """The paths of the slots within a marked article, and of those that hold the article of pages that mark none."""
    marked: dict[str, None] = {}
    unmarked: dict[str, None] = {}
    lively = {slot.path.rpartition(" ")[0] for slot in wrapper if slot.least != slot.most}
    for slot in wrapper:
        within, side = False, False
        for name in slot.path.split():
            tag, *marks = name.split(".")
            within = within or tag in ARTICLE
            side = side or tag in SIDE_ELEMENTS or bool(set(marks) - HEADS) or (not within and (tag in HEADS or bool(marks)))
        template = bool(lively) and slot.pages > 1 and not slot.optional and slot.least == slot.most and slot.path.rpartition(" ")[0] not in lively
        menu = slot.repeated and 2 * slot.link_characters > slot.characters
        # What an article holds is its own, also a heading that all articles share or a list of links.
        if not side and within:
            marked[slot.path] = None
        elif not side and not template and not menu:
            unmarked[slot.path] = None
    return list(marked), list(unmarked)


SLOTS = "array<struct<path:string,pages:long,repeated:boolean,optional:boolean,characters:long,link_characters:long,least:long,most:long>>"


def host_of(url: str) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, slots) for every host of ``pages`` (host, html)."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list[Slot]] = {}
        task = TaskContext.get().partitionId()

        def folded() -> pa.RecordBatch:
            slots = pa.array([[vars(slot) for slot in wrapper] for wrapper in wrappers.values()], _slots_type())
            return pa.RecordBatch.from_arrays([pa.array(wrappers, pa.string()), pa.array([task] * len(wrappers), pa.int64()), slots], names=["host", "task", "slots"])

        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                wrapper = page_wrapper(html.as_py() or "")
                wrappers[host] = align(wrappers[host], wrapper) if host in wrappers else wrapper
            if len(wrappers) > 20_000:
                yield folded()
                wrappers.clear()
        yield folded()

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[Slot] = []
        for i, slots in enumerate(rows.sort_values("task")["slots"]):
            part = [Slot(**slot) for slot in slots]
            wrapper = align(wrapper, part) if i else part
        return pd.DataFrame({"host": rows["host"].iloc[:1], "task": rows["task"].iloc[:1], "slots": [[vars(slot) for slot in wrapper]]})

    schema = f"host string, task long, slots {SLOTS}"
    parts = pages.select("host", "html").mapInArrow(fold, schema)
    parts = parts.groupBy("host", F.col("task") % 64).applyInPandas(lambda key, rows: merge(rows), schema)
    return parts.groupBy("host").applyInPandas(merge, schema).select("host", "slots")


def _slots_type() -> pa.DataType:
    kinds = {"path": pa.string(), "repeated": pa.bool_(), "optional": pa.bool_()}
    return pa.list_(pa.struct([(name, kinds.get(name, pa.int64())) for name in Slot.__dataclass_fields__]))


def extract_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for each row of ``pages`` (page_id, url, html); other columns are not read.

    Blocks are joined by a line feed, with character references decoded and white space as single spaces. Null or
    empty html, and pages without an article, give an empty text. Pages without a host share one wrapper.
    """
    hosted = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of("url").alias("host"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [content_paths([Slot(**slot) for slot in slots]) for slots in batch.column("slots").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), *(pa.array([pair[i] for pair in paths], pa.list_(pa.string())) for i in (0, 1))], names=["host", "marked", "unmarked"])

    chosen = materialize(spark, infer_wrappers(hosted).mapInArrow(choose, "host string, marked array<string>, unmarked array<string>"), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, marked, unmarked in zip(*(batch.column(name) for name in ("html", "marked", "unmarked")), strict=True):
                slots = list(text_slots(html.as_py()))
                # Each page decides by itself whether it marks its article.
                wanted = {path for path, _, _ in slots} & {*marked.as_py()} or {*unmarked.as_py()}
                texts.append("\n".join(text for path, text, _ in slots if path in wanted))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    joined = hosted.join(chosen, "host", "left").select("page_id", "url", "html", "marked", "unmarked")
    return joined.mapInArrow(extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages``, with its length in code points."""
    texts = extract_text(spark, spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
