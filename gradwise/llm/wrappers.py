"""Main text of web pages by wrappers inferred for each site.

A page is a stream of text slots, named by the elements around them. The streams of one
host are aligned one after the other into a union-free regular expression: slots that
follow each other again become repeated groups, slots that some pages lack become optional.
Where all pages have the same text at one place of that wrapper, the text belongs to the
template. On each page the article is then looked for in the text that does not.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradwise.llm.storage import saved

_INVISIBLE = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.S | re.I)
_TOKEN = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|([^<]+|<)")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_BLOCKS = frozenset("address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag that ends an open element of these names.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_LISTS = frozenset("ul ol dl table menu article section div body".split())
#: Elements, and words in classes, ids and roles, that never hold the article.
_OTHER = frozenset("head nav aside footer form button menu dialog".split())
_OTHER_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|contentinfo|complementary|search)(?=$|[\s_-])", re.I)
_SEPARATOR = "/"
#: Marks of a slot in a wrapper, by (optional, repeated).
_MARKS = {(False, False): "", (False, True): "+", (True, False): "?", (True, True): "*"}
_OPTIONAL = {mark: key[0] for key, mark in _MARKS.items()}
_REPEATED = {mark: key[1] for key, mark in _MARKS.items()}


def _label(tag: str, attributes: str) -> str:
    """Element name, with a mark for elements whose names say that they are no article text."""
    if tag in _OTHER:
        return f"{tag}!"
    names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(attributes)) if attributes else ""
    return f"{tag}!" if names and tag not in ("html", "body") and _OTHER_NAMES.search(names) else tag


def slots(html: str) -> list[tuple[str, str]]:
    """(slot, text) of every block of text in page order; a slot is the path of block elements.

    Character references are decoded, white space becomes one space. Elements left open end
    where their parent or the next element of their kind does.
    """
    stack: list[tuple[str, str]] = []
    out: list[tuple[str, str]] = []
    parts: list[str] = []

    def flush() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                out.append((_SEPARATOR.join(label for _, label in stack), text))
            parts.clear()

    for close, tag, attributes, text in _TOKEN.findall(_INVISIBLE.sub("", html)):
        if text:
            parts.append(text)
            continue
        tag = tag.lower()
        if tag not in _BLOCKS:
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        if close:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in _VOID:
            ends = _ENDS.get(tag, {"p"})
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ends:
                    del stack[i:]
                elif stack[i][0] in _LISTS:
                    break
            label = _label(tag, attributes)
            if tag == "header" and not any(t in ("article", "main") for t, _ in stack):
                label = "header!"
            stack.append((tag, label))
    flush()
    return out


def fold(stream: list[str]) -> list[tuple[str, bool, list[int]]]:
    """(slot, repeated, places in the stream) with groups of up to four slots that follow themselves written once."""
    out = [(s, False, [i]) for i, s in enumerate(stream)]
    for size in (1, 2, 3, 4):
        kept: list[tuple[str, bool, list[int]]] = []
        i = 0
        while i < len(out):
            group = out[i : i + size]
            if len(kept) >= size and [x[0] for x in kept[-size:]] == [x[0] for x in group]:
                for k, (slot, _, places) in enumerate(group, len(kept) - size):
                    kept[k][2].extend(places)
                    kept[k] = (slot, True, kept[k][2])
                i += size
            else:
                kept.append(out[i])
                i += 1
        out = kept
    return out


@dataclass(frozen=True)
class Field:
    """A place of a wrapper: its slot, its mark and its texts.

    `texts` has the least and greatest hash and the number of pages of the first text here (0),
    the second (1) and so on, and counted from behind of the last (-1) and those before it.
    """

    slot: str
    mark: str
    texts: dict[int, tuple[int, int, int]]


def _both(x: dict, y: dict) -> dict:
    """The texts of two aligned fields as one."""
    out = x | y
    for k in x.keys() & y.keys():
        out[k] = (min(x[k][0], y[k][0]), max(x[k][1], y[k][1]), x[k][2] + y[k][2])
    return out


def merge(wrapper: list[Field], stream: list[Field]) -> list[Field]:
    """Aligns two expressions; what only one side has becomes optional."""
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, [x.slot for x in wrapper], [x.slot for x in stream], autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(wrapper[a:b], stream[c:d], strict=True):
                mark = _MARKS[_OPTIONAL[x.mark] | _OPTIONAL[y.mark], _REPEATED[x.mark] | _REPEATED[y.mark]]
                out.append(Field(x.slot, mark, _both(x.texts, y.texts)))
        else:
            out += [replace(x, mark=_MARKS[True, _REPEATED[x.mark]]) for x in wrapper[a:b] + stream[c:d]]
    return out


def _hash(*parts: str) -> int:
    return int.from_bytes(blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def article_places(found: list[tuple[str, str]], template: set[int]) -> list[int]:
    """Places of the article in a page's (slot, text): what lies in article elements, else in main, else in the element with most text.

    Each must hold text besides the template's, unless the whole page is template. Outside
    article and main elements, template text is left out.
    """
    fixed = {i for i, block in enumerate(found) if _hash(*block) in template} if template else set()
    open_ = [i for i, (slot, _) in enumerate(found) if "!" not in slot]
    own = [i for i in open_ if i not in fixed] or open_
    for root in ("article", "main"):
        if any(root in found[i][0].split(_SEPARATOR) for i in own):
            return [i for i in open_ if root in found[i][0].split(_SEPARATOR)]
    held: dict[str, int] = defaultdict(int)
    for i in own:
        held[found[i][0].rpartition(_SEPARATOR)[0]] += len(found[i][1])
    if not held:
        return []
    best = max(sorted(held), key=held.get)
    return [i for i in own if not best or found[i][0] == best or found[i][0].startswith(best + _SEPARATOR)]


_STREAMS = "host string, stream long, place int, slot string, mark string, nth int, low long, high long, pages long"


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct folded streams of a batch with the least and greatest hash of each text."""
    for batch in batches:
        seen: dict[tuple, tuple[int, int, int]] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            found = slots(html or "")
            items = fold([s for s, _ in found])
            stream = _hash(*(slot + "+" * again for slot, again, _ in items))
            texts = [_hash(*block) for block in found]
            for place, (slot, again, members) in enumerate(items):
                for k, i in [*enumerate(members), *enumerate(members, -len(members))]:
                    low, high, n = seen.get(key := (host, stream, place, slot, "+" * again, k), (texts[i], texts[i], 0))
                    seen[key] = min(low, texts[i]), max(high, texts[i]), n + 1
        rows = [(*key, *value) for key, value in seen.items()]
        kinds = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["host", "stream", "place", "slot", "mark", "nth", "low", "high", "pages"])


def _infer(table: pa.Table) -> pa.Table:
    streams: dict[int, list[Field]] = defaultdict(list)
    columns = (table.column(name).to_pylist() for name in ("stream", "place", "slot", "mark", "nth", "low", "high", "pages"))
    for stream, place, slot, mark, nth, *text in sorted(zip(*columns, strict=True)):
        if place == len(streams[stream]):
            streams[stream].append(Field(slot, mark, {}))
        streams[stream][place].texts[nth] = tuple(text)
    wrapper: list[Field] = []
    for i, (_, stream) in enumerate(sorted(streams.items(), key=lambda x: (-len(x[1]), x[0]))):
        wrapper = merge(wrapper, stream) if i else stream
    template = sorted({low for x in wrapper for low, high, pages in x.texts.values() if low == high and pages > 1})
    return pa.table({"host": table.column("host")[:1], "wrapper": [" ".join(x.slot + x.mark for x in wrapper)], "template": pa.array([template], pa.list_(pa.int64()))})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, template): the regular expression of text slots of each host, from all its pages, and hashes of its fixed texts.

    pages needs host and html. Pages are reduced to their distinct streams before they meet,
    so a host's share of the pages does not matter, only how many layouts it has.
    """
    streams = pages.select("host", "html").mapInArrow(_streams, _STREAMS).groupBy("host", "stream", "place", "slot", "mark", "nth")
    streams = streams.agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("pages").alias("pages"))
    return streams.groupBy("host").applyInArrow(_infer, "host string, wrapper string, template array<long>")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True):
            found = slots(html or "")
            texts.append("\n\n".join(found[i][1] for i in article_places(found, set(template or ()))))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: its blocks of text in page order, with an empty line between them.

    pages needs page_id, url and html. Menus, headers, footers, sidebars, notices, adverts,
    forms and comments are left out. A null or empty html gives an empty text; pages without
    a url share one wrapper. Returns page_id, url and text for each input row.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"))
    found = saved(infer_wrappers(pages).select("host", "template"), "wrappers")
    return pages.join(found, "host", "left").select("page_id", "url", "html", "template").mapInArrow(_read, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    out = main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return out.withColumn("n_chars", F.length("text").cast("long"))
