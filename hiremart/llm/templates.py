"""Main text of web pages, found through the template of their host.

Pages of one host share a template: the elements that occur alike on them.
Each element is known by its path.  Its occurrence vector (how often it is on
which page) is summed up as one number; elements with equal numbers form an
equivalence class, and classes that cover most of the host's pages nest, by
path, into the template.  Of the slots between template elements, the one that
holds the article is extracted.  Boxes in it that say the same on the host's
pages belong to the template and go, whatever their names.  Tags and names mark
side elements whose text changes, but one that holds the article, such as a
form around the page, only wraps it.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.operators.storage import stage
from hiremart.session import new_run_dir
from hiremart.sources.tables import read_table

#: Elements whose content is never part of the article.
SIDE_TAGS = frozenset("nav aside form button select menu dialog iframe object svg canvas audio video template noscript footer head".split())
#: Elements whose content is not markup.
RAW_TAGS = frozenset("script style textarea title xmp".split())
#: Elements that can frame a slot; all others stand for text within one.
FRAME_TAGS = frozenset("html body div section article main header table tbody tr td ul ol dl".split()) | SIDE_TAGS
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Words in a class, id or role that mark menus, notices, adverts and reader comments.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login masthead menu"
    " modal nav navbar navigation newsletter notice notices notification popup promo related replies reply respond search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them. With any other word a name tells what a part of the article is about, such as "share-price".
PLAIN_WORDS = frozenset(
    "area article articles bar block body bottom box btn button buttons center col column container content entry fixed form global google group"
    " header horizontal icons inline inner item items js label leaderboard left link links list main mobile module outer page panel post posts"
    " primary reader right row secondary section site slot social sticky text thread top unit user vertical wrap wrapper".split()
)
#: Of the side words, those for text that can outgrow the article.
LONG_SIDE_WORDS = frozenset("comment comments disqus related replies reply respond".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Za-z]+")
_SPACE = re.compile(r"\s+")
_HEADLINE = re.compile(r"<(h1)\b|</header\b", re.I)


@dataclass
class Frame:
    """An open framing element.

    ``side`` is 0 for none, 1 for a form or a name that marks side elements, 2
    for a name that marks long ones and 3 for a tag.  A ``box`` has a name or is
    a header, so it can be told from the text around it.
    """

    tag: str
    path: int
    side: int
    article: bool
    box: bool = False


class Element(NamedTuple):
    """What pages have at one path.

    ``chars`` counts the text with no other side element around it within this
    one.  ``single`` elements occur once a page; the text of ``repeated`` ones
    is the same on all pages.  A ``fixed`` one is a box with the same text on
    three pages or more, which are most of the host's.
    """

    path: int
    parent: int
    depth: int
    article: bool
    side: int
    chars: int
    single: bool
    repeated: bool
    fixed: bool = False


def _side(tag: str, attributes: str, in_article: bool) -> int:
    if tag == "form":
        return 1
    if tag in SIDE_TAGS or (tag == "header" and not in_article):
        return 3
    if tag in ("html", "body", "article", "main") or not attributes:
        return 0
    names = [set(_WORD.findall(name.lower())) for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]
    words = set().union(*(n for n in names if n <= SIDE_WORDS | PLAIN_WORDS))
    return 2 if words & LONG_SIDE_WORDS else int(bool(words & SIDE_WORDS))


def text_blocks(page: str) -> Iterator[tuple[tuple[Frame, ...], str | None]]:
    """Framing elements as they open (with no text), and blocks of text.

    Each comes with the open frames around it.  References are decoded and
    white space runs become one space.
    """
    frames: tuple[Frame, ...] = ()
    held: list[str] = []
    at = 0

    def block() -> str:
        text = _SPACE.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        return text

    while True:
        m = _MARKUP.search(page, at)
        held.append(page[at : m.start() if m else len(page)])
        if m is None:
            break
        at = m.end()
        if m[2] is None:
            continue
        closing, tag, attributes = m[1], m[2].lower(), m[3]
        if tag in INLINE_TAGS:
            if tag == "br":
                held.append(" ")
            continue
        if text := block():
            yield frames, text
        if tag in RAW_TAGS and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in FRAME_TAGS and closing:
            for i in range(len(frames) - 1, -1, -1):
                if frames[i].tag == tag:
                    frames = frames[:i]
                    break
        elif tag in FRAME_TAGS:
            above = frames[-1] if frames else Frame("", 0, 0, False)
            names = " ".join(sorted(m[0] or m[1] or m[2] for m in _NAMES.findall(attributes)))
            path = zlib.crc32(f"{tag} {re.sub(r'[0-9]+', '#', names)}".encode(), above.path)
            # The article's own header, which has its headline.
            headed = tag == "header" and any(f.tag == "main" for f in frames) and (m := _HEADLINE.search(page, at)) and m[1]
            side = _side(tag, attributes, above.article or bool(headed))
            frames = (*frames, Frame(tag, path, side, above.article or tag == "article", bool(names) or tag == "header"))
            yield frames, None
    if text := block():
        yield frames, text


def outline(blocks: Iterable[tuple[tuple[Frame, ...], str | None]]) -> dict[int, list[int]]:
    """For each path: parent, depth, is an article, side, occurrences, characters, a digest of the text and is a box.

    Path 0 is the whole page.
    """
    found: dict[int, list[int]] = {0: [0, 0, False, 0, 1, 0, 0, False]}
    for frames, text in blocks:
        if text is None:
            last = frames[-1]
            parent = frames[-2].path if len(frames) > 1 else 0
            found.setdefault(last.path, [parent, len(frames), last.tag in ("article", "main"), last.side, 0, 0, 0, last.box])[4] += 1
            continue
        digest = zlib.crc32(text.encode("utf-8", "replace"))
        for frame in (*reversed(frames), None):
            entry = found[frame.path if frame else 0]
            entry[5] += len(text)
            entry[6] = (31 * entry[6] + digest) & 0xFFFFFFFF
            if frame and frame.side:
                break
    return found


def _wrapper(elements: dict[int, Element], chains: dict[int, list[Element]]) -> Element | None:
    """The side element that holds the article, if one does.

    With an article element outside all side elements, only those within it
    can.  The others must hold more than all text outside side elements.
    """
    shown = [e for e in elements.values() if e.article and not any(x.side for x in chains[e.path])]
    sides = [e for e in elements.values() if e.side and e.chars and (not shown or any(x in shown for x in chains[e.path]))]
    outside = max((e.chars for e in shown), default=elements[0].chars)
    holders = {next(x.path for x in chains[e.path] if x.side) for e in elements.values() if e.article and e.chars and e not in shown}
    alike = all(e.repeated for e in elements.values() if e.chars)

    def fits(e: Element) -> bool:
        if e.chars <= outside * (10 if e.side > 1 else 1):
            return False
        # Menus and footers are the same on all pages; on a single page their tag must do.
        return e.path in holders or not (e.side == 3 if alike else e.repeated)

    return max(filter(fits, sides), key=lambda e: (e.path in holders, e.chars), default=None)


def article_slot(found: Iterable[Element]) -> tuple[int, list[int], list[int]]:
    """The path of the element that holds the article, the side elements that only wrap it, innermost first, and the fixed boxes in it.

    Article elements with a fair part of the text win; otherwise it is the
    deepest element around all text that isn't the same on every page.  0
    stands for the whole page.
    """
    elements = {e.path: e for e in found}
    chains: dict[int, list[Element]] = {}
    for e in sorted(elements.values(), key=lambda e: e.depth):
        chains[e.path] = [e, *(chains[e.parent] if e.path else [])]
    wrapper = _wrapper(elements, chains)
    wrappers = [e.path for e in chains[wrapper.path] if e.side] if wrapper else []
    chars = {e.path: e.chars for e in elements.values()}
    for path in wrappers:
        for e in chains[path][1:]:
            chars[e.path] += chars[path]
            if e.side:
                break
    shown = [e for e in elements.values() if chars[e.path] and not any(x.side and x.path not in wrappers for x in chains[e.path])]
    articles = [e for e in shown if e.article and chars[e.path] >= 0.2 * chars[0]]
    if articles:
        around = set.intersection(*({x.path for x in chains[e.path]} for e in articles))
    else:
        fresh = dict(chars)
        for e in (x for x in shown if x.repeated):
            # The elements around it whose text includes its own.
            outer = [] if e.side else chains[e.path][1:]
            outer = outer[: next((i + 1 for i, x in enumerate(outer) if x.side), len(outer))]
            if not any(x.repeated for x in outer):
                for x in chains[e.path]:
                    fresh[x.path] -= e.chars
        fresh = fresh if fresh[0] else chars
        around = {e.path for e in shown if fresh[e.path] == fresh[0]}
    best = max((e for e in shown if e.single and e.path in around), key=lambda e: e.depth, default=elements[0])
    # Where the slot itself never changes, its boxes tell nothing.
    boxes = [e.path for e in shown if e.fixed and e.path not in wrappers and best in chains[e.path][1:]] if not best.repeated else []
    return best.path, wrappers, boxes


def extract_text(page: str, slot: int | None, wrappers: Sequence[int] = (), boxes: Sequence[int] = ()) -> str:
    """Text of the slot without side elements and fixed boxes, one line for each block.

    A page without that slot, or without text in it, is its own template.
    """
    blocks = list(text_blocks(page))

    def text_of(slot: int, wrappers: Sequence[int], boxes: Sequence[int]) -> str:
        # Other elements with the path of an outer wrapper stay side elements,
        # and of several forms only the one with the most text is around the article.
        inner = wrappers[0] if wrappers else None
        held = Counter()
        for frames, text in blocks if wrappers else ():
            held.update({id(f): len(text or "") for f in frames if f.path == inner})
        most = max(held, key=held.__getitem__, default=None)
        around = (x for x, text in blocks if text is None and x[-1].path == inner and (x[-1].tag != "form" or id(x[-1]) == most))
        opened = {id(f) for frames in around for f in frames}
        return "\n".join(
            text
            for frames, text in blocks
            if text and not any(f.path in boxes or (f.side and id(f) not in opened) for f in frames) and (not slot or any(f.path == slot for f in frames))
        )

    if slot is not None and (text := text_of(slot, wrappers, boxes)):
        return text
    own = outline(blocks).items()
    return text_of(*article_slot(Element(path, *x[:4], x[5], x[4] == 1, True) for path, x in own))


def host_templates(pages: DataFrame, support: float = 0.5) -> DataFrame:
    """Of each host with a template: ``slot`` (path of the article's element), ``wrappers`` (side elements around it) and ``boxes`` (fixed ones in it)."""

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, host, page in zip(*(batch.column(i) for i in range(3))):
                key, host = key.as_py(), host.as_py()
                rows += ((host, key, path, *entry) for path, entry in outline(text_blocks(page.as_py())).items())
            columns = list(zip(*rows)) or [[]] * 11
            kinds = (pa.string(), *[pa.int64()] * 3, pa.int32(), pa.bool_(), pa.int32(), *[pa.int64()] * 3, pa.bool_())
            names = ["host", "page", "path", "parent", "depth", "article", "side", "n", "chars", "digest", "box"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    found = pages.select("page", "host", "html").mapInArrow(
        outlines,
        "host string, page long, path long, parent long, depth int, article boolean, side int, n long, chars long, digest long, box boolean",
    )
    elements = found.groupBy("host", "path").agg(
        *(F.min(c).alias(c) for c in ("parent", "depth", "article", "side", "box")),
        F.count(F.lit(1)).alias("pages"),
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"),
        F.max("n").alias("most"),
        F.sum("chars").alias("chars"),
        (F.min("digest") == F.max("digest")).alias("alike"),
    )
    host, alike = Window.partitionBy("host"), Window.partitionBy("host", "vector")
    template = (
        elements.withColumn("all", F.max("pages").over(host))
        .withColumn("single", (F.col("most") == 1) & (F.count(F.lit(1)).over(alike) > 1))
        .withColumn("repeated", F.col("alike") & (F.col("pages") == F.col("all")))
        .withColumn("fixed", F.col("box") & F.col("alike") & (F.col("pages") >= 3))
        .filter((F.col("pages") >= support * F.col("all")) & (F.col("all") > 1))
    )
    hosts = template.groupBy("host").agg(F.collect_list(F.struct(*Element._fields)).alias("elements"))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [article_slot(Element(**e) for e in elements) for elements in batch.column(1).to_pylist()]
            slot, lists = pa.array([x[0] for x in found], pa.int64()), ([x[i] for x in found] for i in (1, 2))
            yield pa.record_batch([batch.column(0), slot, *(pa.array(x, pa.list_(pa.int64())) for x in lists)], ["host", "slot", "wrappers", "boxes"])

    return hosts.mapInArrow(slots, "host string, slot long, wrappers array<long>, boxes array<long>")


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``.

    A null html is an empty page, whose text is empty.  Pages without a url
    share the empty host; repeated rows are extracted alike.
    """
    address = F.coalesce("url", F.lit(""))
    pages = pages.select(
        "page_id",
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        F.lower(F.regexp_extract(address, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)).alias("host"),
    )
    keyed = pages.withColumn("page", F.monotonically_increasing_id())
    # Written first, so that Spark knows its size when it plans the join.
    templates = stage(host_templates(keyed), new_run_dir(pages.sparkSession, "templates"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*batch.columns[2:])
            texts = [extract_text(page.as_py(), slot.as_py(), *(x.as_py() or () for x in lists)) for page, slot, *lists in rows]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    joined = pages.join(templates, "host", "left").select("page_id", "url", "html", "slot", "wrappers", "boxes")
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string")


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_pages(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
