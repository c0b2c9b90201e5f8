"""Main text of web pages through wrappers inferred per host.

A page is read as a stream of opening and closing tags and text slots.  Adjacent
repetitions of the same group are folded into one repeated group, so pages that
differ only in the number of paragraphs give the same stream.  The distinct
streams of a host are then aligned one after the other: tokens that all pages
share stay, those that some pages lack become optional groups.  The result is a
union-free expression, the host's wrapper, and its largest repeated text region
outside menus, notices and the like says where the host keeps its articles.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlecast.llm.storage import landed

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|$)"
                   r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.I | re.S)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub "
             "sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE_TAGS = set("head title nav footer aside form button dialog menu".split())
ASIDE_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "disclaimer footer header menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
                  "promotion related respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar "
                  "widget".split())
LAYOUT_WORDS = set("has no with without".split())  # class="with-sidebar" says what stands next to the element
MAIN_NAMES = ("article", "main")
MAIN_WORDS = set("article content entry main post story".split())
CLOSED_BY = {"p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                      "pre section table ul".split()), "li": {"li"}, "td": {"td", "th", "tr"}, "tr": {"tr"}, "dd": {"dd", "dt"}}
SLOT = "#text"
LONGEST_GROUP = 6


def words_of(attributes: str) -> list[str]:
    return [w for m in MARKS.finditer(attributes) for w in re.split(r"[^a-z0-9]+", "".join(filter(None, m.groups())).lower()) if w]


def named_aside(attributes: str) -> bool:
    """Whether a class, id or role names a menu, notice or the like."""
    names = " ".join("".join(filter(None, m.groups())).lower() for m in MARKS.finditer(attributes)).split()
    parts = [[w for w in re.split(r"[^a-z0-9]+", name) if w] for name in names]
    return any(ASIDE_WORDS & set(words) and words[0] not in LAYOUT_WORDS for words in parts)


@dataclass(eq=False)
class Element:
    tag: str
    name: str
    aside: bool  # by its tag
    named: bool  # by its class, id or role; undone where it holds the article


def parsed(page: str) -> Iterator[tuple[tuple[tuple[str, bool], ...], str]]:
    """Blocks of the page in order: the open elements as (name, is aside), and the decoded text.

    A name is the tag, with its first class or id for generic containers.  White space is folded and
    empty blocks are left out.  Unclosed paragraphs and list items end where the next one starts.
    Whatever its class says, an element is no aside if it holds the page's first article or headline, or,
    on a page with neither and no other text, the longest block.
    """
    stack: list[Element] = []
    blocks: list[tuple[tuple[Element, ...], str]] = []
    seen: set[str] = set()
    held: list[str] = []
    at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((tuple(stack), text))

    def holds_article(elements: Iterable[Element]) -> None:
        for element in elements:
            element.named = False

    for token in TOKEN.finditer(page):
        held.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag in VOID:
            held.append(" ")
            continue
        end_block()
        if token[2]:
            opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if opened is not None:
                del stack[opened:]
            continue
        if stack and tag in CLOSED_BY.get(stack[-1].tag, ()):
            stack.pop()
        marks = words_of(token[4])
        in_main = any(e.tag in MAIN_NAMES for e in stack)
        aside = tag in ASIDE_TAGS or tag == "header" and not in_main
        named = tag not in ("html", "body", *MAIN_NAMES) and named_aside(token[4])
        stack.append(Element(tag, f"{tag}.{marks[0]}" if marks and tag in ("div", "section", "td") else tag, aside, named))
        if tag in (*MAIN_NAMES, "h1") and tag not in seen and not any(e.aside for e in stack):
            seen.add(tag)
            holds_article(stack)
    held.append(page[at:])
    end_block()
    open_blocks = [(path, text) for path, text in blocks if not any(e.aside for e in path)]
    if open_blocks and not seen and all(any(e.named for e in path) for path, _ in open_blocks):
        holds_article(max(open_blocks, key=lambda b: len(b[1]))[0])
    for path, text in blocks:
        yield tuple((e.name, e.aside or e.named) for e in path), text


def folded(stream: list[str]) -> list[str]:
    """The stream with every run of the same group, up to ``LONGEST_GROUP`` tokens long, written once."""
    out: list[str] = []
    for token in stream:
        out.append(token)
        for size in range(1, min(LONGEST_GROUP, len(out) // 2) + 1):
            if out[-size:] == out[-2 * size:-size]:
                del out[-size:]
                if out[-size] != "+":
                    out[-size] = out[-size].removesuffix("+") + "+"
                break
    return out


def page_stream(page: str) -> str:
    """The folded stream of a page: one token per text block, naming the container outside paragraphs and lists."""
    stream = []
    for path, _ in parsed(page):
        if not any(aside for _, aside in path):
            stream.append(">".join(name for name, _ in path) + SLOT)
    return "\n".join(folded(stream))


def aligned(wrapper: list[tuple[str, bool]], stream: list[str]) -> list[tuple[str, bool]]:
    """The wrapper, a list of (token, is optional), after it has taken in one more stream."""
    merged, names = [], [t.rstrip("+") for t, _ in wrapper]
    for what, a, b, c, d in SequenceMatcher(None, names, [t.rstrip("+") for t in stream], autojunk=False).get_opcodes():
        if what == "equal":
            merged += [(max(t, s, key=len), optional) for (t, optional), s in zip(wrapper[a:b], stream[c:d])]
        else:
            merged += [(t, True) for t, _ in wrapper[a:b]] + [(t, True) for t in stream[c:d]]
    return [node for i, node in enumerate(merged) if not i or merged[i - 1][0] != node[0]]


def text_region(wrapper: list[tuple[str, bool]]) -> str:
    """Name of the element that holds the articles: a semantic one if there is any, else the fullest container."""
    filled: Counter[str] = Counter()
    for token, optional in wrapper:
        names = token.split(SLOT)[0].split(">")
        weight = (3 if token.endswith("+") else 1) * (1 if optional else 2)
        for name in names:
            if name in MAIN_NAMES or name.partition(".")[2] in MAIN_WORDS:
                filled[name] += 1000 * weight * (3 if name == "article" else 2 if name == "main" else 1)
        holders = [n for n in names if n.split(".")[0] in ("div", "section", "td", "body")]
        if holders:
            filled[holders[-1]] += weight
    return filled.most_common(1)[0][0] if filled else ""


def host_regions(pages: DataFrame) -> DataFrame:
    """One row ``(host, region)`` per host.  Pages are reduced to distinct streams before they meet."""
    @F.arrow_udf("string")
    def stream(texts: pa.Array) -> pa.Array:
        return pa.array([page_stream(t or "") for t in texts.to_pylist()], pa.string())

    def infer(key: tuple, streams: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[tuple[str, bool]] = []
        for own in streams.sort_values(["n", "stream"], ascending=False)["stream"]:
            tokens = own.split("\n") if own else []
            wrapper = aligned(wrapper, tokens) if wrapper else [(t, False) for t in tokens]
        return pd.DataFrame({"host": [key[0]], "region": [text_region(wrapper)]})

    streams = pages.select(host_of(F.col("url")).alias("host"), stream("html").alias("stream"))
    return (streams.groupBy("host", "stream").agg(F.count("*").alias("n"))
                   .groupBy("host").applyInPandas(infer, "host string, region string"))


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def main_text(page: str, region: str | None) -> str:
    """Text of the page's blocks inside ``region``, without asides; the whole body where the page lacks the region."""
    blocks = [(path, text) for path, text in parsed(page) if not any(aside for _, aside in path)]
    inside = [text for path, text in blocks if any(name == region for name, _ in path)]
    return " ".join(inside or [text for _, text in blocks])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Pages as page_id, url and ``text``, the article without menus, notices, forms, comments and markup.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined
    in page order by one space.  Null and empty pages have an empty text; pages without a host share one wrapper.
    """
    @F.arrow_udf("string")
    def extract(texts: pa.Array, regions: pa.Array) -> pa.Array:
        return pa.array([main_text(t or "", r) for t, r in zip(texts.to_pylist(), regions.to_pylist())], pa.string())

    regions = host_regions(pages)
    return (pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(regions, "host", "left")
                 .select("page_id", "url", extract("html", "region").alias("text")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every landed page."""
    return extract_main_text(landed(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
