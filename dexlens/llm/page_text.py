"""Main text of web pages, by deducing the template that a host's pages share.

Every element of a page is a token, named by its path of tags and classes.  Tokens that occur equally
often on each page of a host form an equivalence class; a class of several tokens on several pages was
written by the host's template, not by an author.  A class is valid if its pages tell different
stories, as copies of one page agree in everything, and an element counts only where all elements around
it are in valid classes too.  The order of a class's elements does not matter: an element's own tags bound
its slot.  Slots that hold the same words on every page are part of the template, except inside articles, where
stories share headings and sentences.

What remains are the slots that authors fill.  Of those, elements that say what they are (menus, forms,
adverts, reader comments and so on) are left out; a class name or id says so only where the element recurs
on the host.  If a single ``article`` or ``main`` element has as much text as any slot beside it, it is the
article; otherwise all slots stay.

A page's occurrence vector entries are summed up as one exclusive-or of hashes per token, so classes
are found by grouping small rows and a host with a third of all pages is no single task's load.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dexlens.llm.hash_arrays import HashArrays, shard_of, write_array
from dexlens.llm.storage import mounted_folder, shard_count
from dexlens.llm.words import slabs

#: Elements whose content is never shown as text, or is not prose.
UNREAD = "script style noscript template svg math iframe object canvas select textarea title head"
ASIDE = "nav footer aside form menu dialog button"
VOID = "area base br col embed hr img input link meta param source track wbr"
INLINE = (
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr"
)
#: Elements that are never judged by what they are called.
TEXT = "html body main article h1 h2 h3 h4 h5 h6"
#: Whole class names, ids and roles that say an element is not part of the article.
NAMES = (
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup "
    "promo promoted related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle comment-body comment-form comment-list comment-respond "
    "comments-area cookie-banner cookie-consent cookie-notice main-menu main-navigation nav-links nav-menu newsletter-signup "
    "page-footer post-navigation related-articles related-posts share-buttons sharedaddy sidebar-widget site-footer "
    "site-navigation skip-link social-links social-share widget-area"
)

_UNREAD, _ASIDE, _VOID, _INLINE, _TEXT, _NAMES = (frozenset(x.split()) for x in (UNREAD, ASIDE, VOID, INLINE, TEXT, NAMES))
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+>",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"']++)))?+""")
#: What is known of an element path on a host: found with different stories, in a valid class, always the same text.
RECURS, TEMPLATE, FIXED = 1, 2, 4
_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*([a-z-]+)")
_ENDS_PARAGRAPH = frozenset("p div ul ol dl table section article aside header footer nav form h1 h2 h3 h4 h5 h6 pre blockquote main".split())


@dataclass(slots=True)
class _Open:
    tag: str
    path: str
    skipped: bool
    by_name: bool
    inside: int
    written: bool
    fixed: bool


def _attributes(rest: str) -> dict[str, str]:
    """The attributes in a start tag, names and values in lower case; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(rest):
        found.setdefault(name.lower(), "".join(values).lower())
    return found


def _hidden(attributes: dict[str, str]) -> bool:
    """Whether an element is not shown.  What is hidden only until a search finds it counts as shown."""
    display = _DISPLAY.findall(attributes.get("style", ""))
    return (
        attributes.get("hidden", "until-found") != "until-found"
        or attributes.get("aria-hidden") == "true"
        or bool(display) and display[-1] == "none"
    )


def blocks(page: str, known: Callable[[str], int] = lambda path: 0) -> Iterator[tuple[str, str, int, bool, bool]]:
    """The page's text in order as (path, text, number of the marked element around it or 0, whether to
    be read, whether the template's).

    ``known`` tells what the host's template says of a path.  An element start gives an entry without
    text.  A block ends in white space.
    """
    host = known("")
    stack = [_Open("", "", False, False, 0, bool(host & TEMPLATE), host & (TEMPLATE | FIXED) == TEMPLATE | FIXED)]
    marks = 0
    at = 0
    for token in _TOKEN.finditer(page):
        top = stack[-1]
        if token.start() > at:
            yield top.path, page[at : token.start()], top.inside, not top.skipped, top.fixed
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            yield top.path, " ", top.inside, not top.skipped, top.fixed
        if token["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        if tag in _VOID:
            continue
        # A paragraph or list item that was never closed ends where the next one begins.
        ends = "p" if tag in _ENDS_PARAGRAPH else "li" if tag == "li" else None
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == ends:
                del stack[i:]
                break
            if stack[i].tag not in _INLINE:
                break
        top = stack[-1]
        attributes = _attributes(token["rest"]) if token["rest"] else {}
        labels = " ".join(attributes[a] for a in ("class", "id", "role") if attributes.get(a))
        path = f"{top.path}/{tag}.{re.sub(r'[0-9]+', '0', labels)}" if labels else f"{top.path}/{tag}"
        called = bool(labels) and not _NAMES.isdisjoint(labels.split())
        here = known(path)
        named = called and tag not in _TEXT and (here & RECURS > 0 or not host & TEMPLATE)
        article = tag in ("article", "main")
        skipped = tag in _UNREAD or tag in _ASIDE or tag == "header" and not top.inside or _hidden(attributes)
        # A wrapper called after its sidebar still holds the article; an article among comments is a comment.
        kept_out = top.skipped and not (article and top.by_name and not called)
        marks += article and not top.inside
        inside = top.inside or (marks if article else 0)
        written = top.written and here & TEMPLATE > 0
        by_name = (named or top.by_name) and not skipped
        stack.append(_Open(tag, path, skipped or named or kept_out, by_name, inside, written, written and here & FIXED > 0 and not inside))
        yield path, "", inside, not stack[-1].skipped, stack[-1].fixed
    if at < len(page):
        top = stack[-1]
        yield top.path, page[at:], top.inside, not top.skipped, top.fixed


def host_of(url: str | None) -> str:
    """The lower-case host of a URL; empty if there is none."""
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def _slot(host: str, path: str) -> int:
    return xxhash.xxh64_intdigest(f"{host}\0{path}")


def _story(words: dict[str, str], read: set[str]) -> int:
    """A hash of the page's long texts, which copies of a page share whatever stands around them."""
    longest = max((len(words[path]) for path in read), default=0)
    return xxhash.xxh64_intdigest("\0".join(words[path] for path in words if path in read and 2 * len(words[path]) >= longest))


def deduce_templates(df: DataFrame, url: str = "url", html: str = "html", pages: int = 3) -> HashArrays:
    """What is known of the element paths of each host: ``RECURS`` on pages of two stories or more,
    ``TEMPLATE`` in a class that at least two tokens share on pages of at least ``pages`` stories, and
    ``FIXED`` with the same text on all of them.  Pages without a host have no template."""
    spark = df.sparkSession
    shards = shard_count(df)
    folder = mounted_folder(spark, "templates")
    enough = max(pages, 2)
    signed = lambda values: pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    def flushed(seen: dict[tuple[str, str], tuple[int, int, int, set[int]]]) -> pa.RecordBatch:
        slots = [_slot(*k) for k in seen]
        hosts = [xxhash.xxh64_intdigest(host) for host, _ in seen]
        vector, low, high, stories = zip(*seen.values())
        told = pa.ListArray.from_arrays(np.cumsum([0, *map(len, stories)]).astype(np.int32), signed([x for own in stories for x in own]))
        columns = [signed(hosts), signed(slots), signed(vector), signed(low), signed(high), told]
        return pa.RecordBatch.from_arrays(columns, names=["host", "slot", "vector", "low", "high", "stories"])

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], tuple[int, int, int, set[int]]] = {}
        for slab in slabs(batches, "html"):
            for key, link, page in zip(*(slab.column(c).to_pylist() for c in ("page", "url", "html"))):
                if not page or not (host := host_of(link)):
                    continue
                count = {"": 1}
                texts: dict[str, list[str]] = {}
                read: set[str] = set()
                for path, text, _, wanted, _ in blocks(page):
                    if text:
                        texts.setdefault(path, []).append(text)
                        if wanted:
                            read.add(path)
                    else:
                        count[path] = count.get(path, 0) + 1
                words = {path: " ".join("".join(parts).split()) for path, parts in texts.items()}
                story = _story(words, read)
                for path, n in count.items():
                    entry = xxhash.xxh64_intdigest(f"{key} {n}")
                    text = xxhash.xxh64_intdigest(words.get(path, ""))
                    vector, low, high, stories = seen.get((host, path)) or (0, text, text, set())
                    if len(stories) < enough:
                        stories.add(story)
                    seen[host, path] = vector ^ entry, min(low, text), max(high, text), stories
            if len(seen) > 100_000:
                yield flushed(seen)
                seen = {}
        if seen:
            yield flushed(seen)

    def store(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        slots = group["slot"].to_numpy().view(np.uint64)
        order = np.argsort(slots)
        write_array(folder, "slot", shard, slots[order])
        write_array(folder, "known", shard, group["known"].to_numpy()[order])
        return pa.table({"n": pa.array([group.num_rows], pa.int64())})

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = shard_of(batch.column("slot").to_numpy().view(np.uint64), shards)
            yield pa.RecordBatch.from_arrays([pa.array(shard), *batch.columns], names=["shard", "slot", "known"])

    rows = df.select(F.monotonically_increasing_id().alias("page"), F.col(url).alias("url"), F.col(html).alias("html"))
    seen = rows.mapInArrow(tokens, "host long, slot long, vector long, low long, high long, stories array<long>")
    seen = seen.groupBy("host", "slot").agg(
        F.bit_xor("vector").alias("vector"), (F.min("low") == F.max("high")).alias("same"),
        F.size(F.array_distinct(F.flatten(F.collect_list("stories")))).alias("stories"),
    )
    classes = seen.where("stories > 1").groupBy("host", "vector").agg(F.collect_list(F.struct("slot", "same", "stories")).alias("tokens"))
    valid = (F.size("tokens") > 1) & (F.col("token.stories") >= pages)
    known = F.lit(RECURS) + F.when(valid, TEMPLATE + F.when(F.col("token.same"), FIXED).otherwise(0)).otherwise(0)
    slots = classes.select("tokens", F.explode("tokens").alias("token")).select("token.slot", known.alias("known"))
    slots.mapInArrow(placed, "shard int, slot long, known int").groupBy("shard").applyInArrow(store, "n long").agg(F.sum("n")).collect()
    return HashArrays(folder, shards, "slot", ("known",))


class _HostTemplate(dict[str, int]):
    """What is known of each path of a host, looked up once."""

    def __init__(self, templates: HashArrays, host: str):
        self.templates, self.host = templates, host

    def __missing__(self, path: str) -> int:
        slot = np.array([_slot(self.host, path)], dtype=np.uint64)
        self[path] = known = int(self.templates.get(slot)[0][0])
        return known


def _joined(parts: Iterable[str]) -> str:
    return " ".join(entities.unescape("".join(parts)).split())


def main_text(page: str | None, known: Callable[[str], int] = lambda path: 0) -> str:
    """The text of the slots that authors fill, or of the page's one marked article among them.

    ``known`` tells what the host's template says of a path.  Several marked elements may be cards that
    lead to other pages, so they do not put the text beside them aside, nor does one with less text than
    a slot beside it.
    """
    shown = [(path, " " if fixed else text, inside) for path, text, inside, wanted, fixed in blocks(page or "", known) if text and wanted]
    marked: dict[int, int] = {}
    beside: dict[str, int] = {}
    for path, text, inside in shown:
        if n := len(text.strip()):
            if inside:
                marked[inside] = marked.get(inside, 0) + n
            else:
                beside[path] = beside.get(path, 0) + n
    only = len(marked) == 1 and max(marked.values()) >= max(beside.values(), default=0)
    return _joined(text for _, text, inside in shown if inside or not only)


def extract_text(
    df: DataFrame, templates: HashArrays, url: str = "url", html: str = "html", name: str = "text"
) -> DataFrame:
    """``df`` without its ``html`` column and with the page's main text as last column ``name``.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by one.  A null or empty page has an empty text.  A column called ``name`` is replaced.
    """
    rest = [c for c in df.columns if c not in (html, name)]
    rows = df.select(*rest, html) if url in rest else df.select(*rest, html, F.lit(None).cast("string").alias(url))
    schema = StructType([*df.select(*rest).schema.fields, StructField(name, StringType())])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, html):
            hosts = [host_of(link) for link in slab.column(url).to_pylist()]
            known = {host: _HostTemplate(templates, host) for host in set(hosts)}
            texts = [main_text(page, known[host].__getitem__) for host, page in zip(hosts, slab.column(html).to_pylist())]
            yield pa.RecordBatch.from_arrays([*(slab.column(c) for c in rest), pa.array(texts, pa.string())], names=[*rest, name])

    return rows.mapInArrow(extract, schema)
