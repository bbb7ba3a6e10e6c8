"""Extract the main text of web pages with wrappers learned per host.

Pages of one host come from few templates. A page is read as a stream of text blocks, each
named by the elements around it. The streams of a host are aligned one after another into
one union-free expression (a wrapper): blocks that follow each other again and again become
a repeated group, blocks that some pages lack become optional, and texts that differ become
slots, while texts that stay the same belong to the template. The wrapper then says which
slots hold the article, and the text of every page is read from those.

Each task aligns the pages it reads; a host's partial wrappers, at most one a task, are
aligned with each other afterwards. So a host with a third of all pages needs no large task.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from procnet.llm.storage import stored

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|select|svg|iframe|title|object)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

# Elements that hold blocks, and elements that are a block of text each.
CONTAINERS = set("article aside body details dialog div dl fieldset figure footer form header main menu nav ol section table tbody tr ul".split())
BLOCKS = set("address blockquote button caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr label legend li p pre summary td th".split())
# Elements and words in class, id or role that mark what is not the article.
ASIDE_TAGS = set("aside button dialog footer form label menu nav".split())
ASIDE_WORDS = set("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo
cookie cookies disclaimer disqus footer form header login menu modal nav navbar navigation newsletter notice notification pagination
pager popup promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored sponsors subscribe
subscription toolbar widget widgets""".split())

# Pages that must agree on a text outside any article before it counts as part of the template.
TEMPLATE_PAGES = 3


def blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """(name, text) of each block of text in page order; ``-`` starts the name of an aside."""
    stack: list[tuple[str, str, bool]] = []
    block, parts, at, page = "", [], 0, page or ""

    def text() -> Iterator[tuple[str, str]]:
        found = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if found:
            aside = any(s[2] for s in stack) or block in ASIDE_TAGS
            yield "-" * aside + ">".join([s[1] for s in stack] + [block]), found

    for token in _TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in CONTAINERS and tag not in BLOCKS:
            continue
        yield from text()
        if tag in BLOCKS:
            block = "" if token[2] else tag
        elif token[2]:
            block = ""
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        else:
            names = re.sub(r"\d+", "", " ".join("".join(n) for n in _NAMES.findall(token[4]))).lower()
            words = {*re.split(r"[^a-z]+", names)}
            in_article = any(s[0] in ("article", "main") for s in stack)
            aside = tag in ASIDE_TAGS or (tag == "header" and not in_article) or (
                bool(words & ASIDE_WORDS) and tag not in ("body", "article", "main"))
            stack.append((tag, f"{tag}.{names}" if names else tag, aside))
            block = ""
    parts.append(page[at:])
    yield from text()


# A wrapper is a list of parts: [name or names, optional, repeated, mark of the text or None for a slot,
# pages that agreed on the text, characters seen].
Wrapper = list[list]


def _mark(text: str) -> str:
    """Stands for the whole of ``text`` in wrappers: a hash if it is long."""
    return text if len(text) <= 200 else hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def _fold(parts: Wrapper) -> Wrapper:
    """Turn parts that follow each other again and again into repeated groups."""
    for width in (1, 2, 3):
        out: Wrapper = []
        for part in parts:
            out.append(part)
            a, b = out[-2 * width:-width], out[-width:]
            if len(a) == width and [p[0] for p in a] == [p[0] for p in b]:
                del out[-width:]
                for x, y in zip(a, b, strict=True):
                    x[1:] = x[1] or y[1], True, x[3] if x[3] == y[3] else None, x[4], x[5] + y[5]
        parts = out
    return parts


def align(a: Wrapper, b: Wrapper) -> Wrapper:
    """The wrapper of all pages that ``a`` or ``b`` is a wrapper of."""
    out: Wrapper = []
    match = SequenceMatcher(None, [p[0] for p in a], [p[0] for p in b], autojunk=False)
    for kind, a1, a2, b1, b2 in match.get_opcodes():
        if kind == "equal":
            for x, y in zip(a[a1:a2], b[b1:b2], strict=True):
                same = x[3] is not None and x[3] == y[3]
                out.append([x[0], x[1] or y[1], x[2] or y[2], x[3] if same else None, x[4] + y[4], x[5] + y[5]])
        else:
            out += [[p[0], True, *p[2:]] for p in (*a[a1:a2], *b[b1:b2])]
    return _fold(out)


def wrapper(pages: Iterable[str | None]) -> Wrapper:
    """Align ``pages`` one after another."""
    found: Wrapper | None = None
    for page in pages:
        own = _fold([[name, False, False, _mark(text), 1, len(text)] for name, text in blocks(page)])
        found = own if found is None else align(found, own)
    return found or []


def article_slots(parts: Wrapper) -> tuple[list[str], list[str]]:
    """Names of the blocks that hold the article, and marks of the template texts to leave out.

    Slots in an article or main element if there are any outside asides; else all slots
    that are not asides, without the texts that all pages share.
    """
    own = [p for p in parts if not p[0].startswith("-")]
    marked = [p for p in own if re.search(r"(?:^|>)(?:article|main)\b", p[0])]
    constant = {p[3] for p in own if p[3] is not None and p[4] >= TEMPLATE_PAGES and not p[2]}
    if marked or all(p[3] is not None for p in own):
        constant = set()
    return sorted({p[0] for p in marked or own}), sorted(constant)


def main_text(page: str | None, names: set[str], template: set[str]) -> str:
    """The article of a page, a blank line between blocks."""
    found = [*blocks(page)]
    # A page of a kind that the wrapper has no article for is read by its own structure.
    if not any(name in names for name, _ in found):
        names = {*article_slots([[n, False, False, None, 1, len(t)] for n, t in found])[0]}
    return "\n\n".join(text for name, text in found if name in names and _mark(text) not in template)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text. Pages without a host in their url are taken
    as one host. Rows that repeat are each extracted.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^\w+://([^/?#:]+)", 1), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of: dict[str, Wrapper] = {}
        for batch in batches:
            for name, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = wrapper([page.as_py()])
                if own:
                    of[name] = align(of[name], own) if name in of else own
        yield pa.RecordBatch.from_arrays([pa.array([*of], pa.string()), pa.array([json.dumps(w) for w in of.values()], pa.string())],
                                         ["host", "wrapper"])

    def join(partial: pa.Table) -> pa.Table:
        own: Wrapper | None = None
        for found in sorted(partial["wrapper"].to_pylist()):
            own = json.loads(found) if own is None else align(own, json.loads(found))
        return pa.table({"host": partial["host"][:1], "slots": [json.dumps(article_slots(own or []))]})

    # One row per host: small enough to broadcast or not, as Spark finds from its files.
    slots = stored(rows.select("host", "html").mapInArrow(learn, "host string, wrapper string")
                   .groupBy("host").applyInArrow(join, "host string, slots string"), "page-wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read: dict[str | None, tuple[set[str], set[str]]] = {None: (set(), set())}
        for batch in batches:
            texts = []
            for page, own in zip(batch.column("html"), batch.column("slots").to_pylist(), strict=True):
                if own not in read:
                    read[own] = tuple({*x} for x in json.loads(own))
                texts.append(main_text(page.as_py(), *read[own]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    schema = StructType([rows.schema["page_id"], rows.schema["url"], StructField("text", StringType())])
    return rows.join(slots, "host", "left").select("page_id", "url", "html", "slots").mapInArrow(extract, schema)


def page_report(pages: DataFrame) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
