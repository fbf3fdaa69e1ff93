"""Main text of web pages by wrappers inferred from the pages of a host.

A page is a stream of block elements and text slots. Equal neighbours fold into a repeated group, which leaves
a short outline; pages of one template share it. The outlines of a host are aligned one after another:
what only some have becomes optional, what any repeats becomes repeated, and texts become slots. The
result is a union-free regular expression, the host's wrapper. Each slot is main text or not by the elements
around it in the wrapper, and every page is read by the slots of its outline. Where a page names no article or main
element, texts are compared between the host's pages too: a text that most of them share belongs to the template,
such as a menu or notice in a plain block, and only texts that differ are main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from html import unescape
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.files import saved

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select|button)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""", re.IGNORECASE)
#: Elements inside a line of text and those without content; they do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr area base col embed link meta param source track".split()
)
#: Blocks that hold text but no other structure.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote caption figcaption summary br hr".split())
#: Headings belong to the text below them; their ids often name its subject, such as "search" or "related-work".
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements, and words of class, id and role names, that mark what is not main text.
ASIDE = frozenset("head nav header footer aside form menu dialog".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo banner cookie cookies consent notice alert popup modal "
    "menu nav navigation navbar breadcrumb breadcrumbs header footer sidebar widget comment comments reply replies disqus "
    "related share sharing social subscribe newsletter login signup search pagination pager hidden".split()
)
#: Text blocks with their place in the page.
Blocks = list[tuple[int, str]]
MAIN = frozenset(["article", "main"])
#: Outlines that one task aligns at a time.
GROUP = 200
#: Pages that must share a text before it can belong to their host's template.
REPEATS = 3
#: Tasks over which the pages of one outline are dealt, and pages that a task turns into blocks at a time.
DEALS, PAGES_AT_ONCE = 32, 200


def outline(html: str) -> tuple[list[str], list[Blocks]]:
    """The folded elements of a page and the numbered text blocks in each.

    ``<name`` opens an element, ``>name`` closes it and ``name#`` holds text.
    """
    keys, blocks, text, leaf, count = [], [], [], "", 0
    # The open leaf that is an aside, and how many elements are open inside it.
    aside, inner = "", 0

    def end_block() -> None:
        nonlocal count
        own = " ".join(unescape("".join(text)).split())
        text.clear()
        if own:
            if not keys or keys[-1] != f"{leaf}#":
                keys.append(f"{leaf}#")
                blocks.append([])
            blocks[-1].append((count, own))
            count += 1

    at = 0
    for m in _MARKUP.finditer(html):
        text.append(html[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name or name in INLINE:
            continue
        if name == "br":
            text.append(" ")
            continue
        end_block()
        if aside and name in LEAVES and not inner:
            # A leaf that is an aside ends at its own end or where the next leaf begins.
            keys.append(f">{aside}")
            blocks.append([])
            ended, aside = aside, ""
            if m[2] and name == ended:
                continue
        if name in LEAVES and (m[2] and not inner or name in HEADINGS or not _aside(_named(name, m[4]))):
            leaf = "" if m[2] else name
            continue
        if aside:
            inner += -1 if m[2] else 1
            aside = aside if inner >= 0 else ""
        elif name in LEAVES and not m[2]:
            aside, inner = name, 0
        leaf = ""
        keys.append(f">{name}" if m[2] else f"<{_named(name, m[4])}")
        blocks.append([])
    text.append(html[at:])
    end_block()
    return _folded(keys, blocks)


def _named(name: str, attributes: str) -> str:
    """An element's name with the words of its class, id and role."""
    words = {w for m in _NAMES.finditer(attributes or "") for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if w}
    return ".".join([name, *sorted(words & ASIDE_NAMES)])


def _aside(named: str) -> bool:
    name, *words = named.split(".")
    return name in ASIDE or bool(words)


def _folded(keys: list[str], blocks: list[Blocks]) -> tuple[list[str], list[Blocks]]:
    """Equal neighbouring groups of up to eight elements become one group that holds the texts of all."""
    for width in range(2, 9):
        i, out, texts = 0, [], []
        while i < len(keys):
            if len(out) >= width and out[-width:] == keys[i : i + width] and _closed(out[-width:]):
                for k in range(width):
                    texts[k - width] = texts[k - width] + blocks[i + k]
                i += width
            else:
                out.append(keys[i])
                texts.append(blocks[i])
                i += 1
        keys, blocks = out, texts
    return keys, blocks


def _closed(group: list[str]) -> bool:
    """Whether a group closes exactly what it opens, so that it can repeat."""
    depth = 0
    for key in group:
        depth += (key[0] == "<") - (key[0] == ">")
        if depth < 0:
            return False
    return depth == 0


def infer(outlines: Iterable[list[str]]) -> list[str]:
    """The wrapper of several outlines: the elements of all of them in order, each once where they agree."""
    wrapper: list[str] = []
    for own in outlines:
        new = []
        for kind, a, b, c, d in SequenceMatcher(None, wrapper, own, autojunk=False).get_opcodes():
            new += wrapper[a:b] if kind == "equal" else wrapper[a:b] + own[c:d]
        wrapper = new
    return wrapper


def _around_main(keys: list[str]) -> set[int]:
    """Places of the page's first article and first main element outside an aside element, and of all elements around them."""
    stack, seen, out = [], set(), set()
    for i, key in enumerate(keys):
        name = key[1:].split(".")[0]
        if key[0] == "<":
            stack.append((i, name))
            if name in MAIN - seen and not any(n in ASIDE for _, n in stack):
                seen.add(name)
                out.update(k for k, _ in stack)
        elif key[0] == ">":
            at = max((k for k, (_, n) in enumerate(stack) if n == name), default=None)
            del stack[len(stack) if at is None else at :]
    return out


def main_slots(keys: list[str]) -> list[bool]:
    """Which elements hold main text: inside an article or main element if there is one, and not in an aside.

    Names like ``has-sidebar`` on the main element or around it tell of the page's layout and mark no aside.
    """
    around, stack, out = _around_main(keys), [], []
    for i, key in enumerate(keys):
        if key[0] == "<":
            stack.append(key[1:].split(".")[0] if i in around else key[1:])
        elif key[0] == ">":
            at = max((i for i, s in enumerate(stack) if s.split(".")[0] == key[1:]), default=None)
            del stack[len(stack) if at is None else at :]
        main = [i for i, s in enumerate(stack) if s.split(".")[0] in MAIN]
        # A header inside the article is its title; the site's own header stands outside.
        aside = any(_aside(s) and not (_header(s) and main and i > main[0]) for i, s in enumerate(stack))
        out.append(not aside and (bool(main) or not around))
    return out


def _header(named: str) -> bool:
    """Whether an element is marked as a header, by its own name or its class, and as nothing else."""
    name, *words = named.split(".")
    return set(words) <= {"header"} and (name == "header" or name not in ASIDE)


def slots(wrapper: list[str], own: list[str]) -> list[bool]:
    """Which elements of an outline are main text by its host's wrapper."""
    role, kept = main_slots(wrapper), main_slots(own)
    for a, b, n in SequenceMatcher(None, wrapper, own, autojunk=False).get_matching_blocks():
        kept[b : b + n] = role[a : a + n]
    return kept


def _wrappers(outlines: DataFrame) -> DataFrame:
    """The wrapper of each host. Outlines are aligned in groups of about ``GROUP``, then the groups' wrappers."""

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        wrapper = infer(_keys(o) for o in sorted(part["outline"]))
        return pd.DataFrame({"host": part["host"].iloc[:1], "outline": ["\n".join(wrapper)]})

    groups = outlines.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
    dealt = outlines.join(groups, "host").withColumn("part", F.pmod(F.xxhash64("outline"), "groups"))
    kind = "host string, outline string"
    return dealt.groupBy("host", "part").applyInPandas(merge, kind).groupBy("host").applyInPandas(merge, kind)


def _keys(outline: str) -> list[str]:
    return outline.split("\n") if outline else []


def _repeated_texts(pages: DataFrame) -> DataFrame:
    """Hashes of the texts that at least ``REPEATS`` pages and half of a host's pages without a main element share.

    Pages with the same texts count as one, so copies of an article don't make it a part of the template. A host has
    at most twice as many such texts as an average page of it has blocks.
    """
    own = pages.where("plain").select("host", "texts").distinct()
    total = own.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = own.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count(F.lit(1)).alias("n"))
    common = counts.where(F.col("n") >= REPEATS).join(total, "host").where("2 * n >= pages")
    return common.groupBy("host").agg(F.collect_list("text").alias("template"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text``, the main text of each whole page: its blocks joined by line feeds.

    White space inside a block becomes one space and character references are decoded. A page without main
    text, null and empty ones included, has an empty text; pages without an address share one wrapper. Repeated keys
    and rows each keep their own row. Outlines and hashes of texts are stored in the shared folder, the texts are not:
    pages are parsed again to read them.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z]+://([^/?#]*)", 1)
    # Only A-Z matter in host names; lower() would first load case tables of all scripts on every executor.
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    pages = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), F.coalesce(html, F.lit("")).alias("html"))
    block = pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.string())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, PAGES_AT_ONCE) for i in range(0, len(whole), PAGES_AT_ONCE)):
                outlines, plain, blocks = [], [], []
                for text in batch.column(3).to_pylist():
                    keys, own = outline(text)
                    outlines.append("\n".join(keys))
                    plain.append(not _around_main(keys))
                    ordered = sorted((place, slot, t) for slot, texts in enumerate(own) for place, t in texts)
                    blocks.append([{"slot": slot, "text": t} for _, slot, t in ordered])
                columns = [*batch.columns[:3], pa.array(outlines, pa.string()), pa.array(plain, pa.bool_()), pa.array(blocks, block)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "url", "host", "outline", "plain", "blocks"])

    def rule(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            main = ["".join("01"[k] for k in slots(_keys(w), _keys(o))) for w, o in zip(part["wrapper"], part["outline"], strict=True)]
            yield part[["host", "outline"]].assign(main=main)

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("key", "url"))
    parsed = pages.mapInArrow(parse, f"{kinds}, host string, outline string, plain boolean, blocks array<struct<slot: int, text: string>>")
    hashes = F.array_sort(F.array_distinct(F.transform("blocks", lambda b: F.xxhash64(b["text"]))))
    seen = saved(parsed.select("host", "outline", "plain", F.when(F.col("plain"), hashes).alias("texts")), "outlines")
    outlines = seen.select("host", "outline").distinct()
    rules = outlines.join(_wrappers(outlines).withColumnRenamed("outline", "wrapper"), "host").mapInPandas(rule, "host string, outline string, main string")
    rules = rules.join(_repeated_texts(seen), "host", "left")
    # Pages of one outline are dealt over several tasks, each with its own copy of the outline's rule.
    rules = rules.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    dealt = parsed.withColumn("deal", F.pmod(F.xxhash64("key", "url", "blocks"), F.lit(DEALS)).cast("int"))

    def is_main(b: Column) -> Column:
        repeated = F.col("plain") & F.coalesce(F.array_contains("template", F.xxhash64(b["text"])), F.lit(False))
        return (F.substring("main", b["slot"] + 1, F.lit(1)) == "1") & ~repeated

    text = F.array_join(F.transform(F.filter("blocks", is_main), lambda b: b["text"]), "\n")
    return dealt.join(rules, ["host", "outline", "deal"]).select(F.col("key").alias(key), F.col("url").alias(url), text.alias("text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text and its length in characters of every page."""
    return main_text(spark.read.parquet(f"{source_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
