"""Main text of web pages, from a template deduced per host.

Pages of one host come from one template. A token of the template, a tag or a text at a certain
place, occurs equally often as its neighbours on every page, whatever the article says. Tokens that
share their counts over all pages of a host form a class; classes that are large and frequent make
up the template. On each page, those take part that keep their order and nest in one another. What
they leave open are the slots. The text in the slots is returned, but for slots inside menus,
headers, footers and the like.

The counts of a token over all pages are held as one number, a sum of hashes, so that classes are
found by grouping. Pages with the same text, such as mirrors and print views, count as one page, or
else an article with many addresses would pass for a part of the template. For the same reason a text
is only taken from an element that holds it on nearly every page: where the element stands on many
pages without the text, it is a slot, and the text an article that several pages carry.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from itertools import zip_longest

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.tables import join_lookup, limit_batches, store
from wattsight.sources.tables import read_table

LEAST_PAGES = 10
LEAST_TOKENS = 3
LEAST_SHARE = 0.25
# Share of the pages with an element on which a text must stand in it to belong to the template.
FIXED_SHARE = 0.8
PRIME = 2 ** 61 - 1
NOT_CONTENT = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|[0-9]+"

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][\w:-]*)([^>]*)>|[^<]+|<", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = set("head title nav header footer aside button select menu dialog".split())
NEVER_NAMED = set("html body article main h1 h2 h3 h4 h5 h6".split())
OUTSIDE_NAMES = re.compile(
    r"(?!(?:page|main|post|article|entry)[_-]?header)"
    r"(?:(?:site|page|main|top|bottom|left|right|primary|secondary|user|post|article|entry|social|global|cookie)[_-]?)?"
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|header|menu|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|replies|respond|share|sidebar|social|sponsored|subscribe|toolbar|widget)"
    r"(?:[_-]?(?:area|bar|block|box|buttons?|container|form|icons?|inner|items?|links|list|menu|notice|posts|section|widget|wrap|wrapper|\d+))?", re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def blocks(page: str) -> Iterator[tuple[str, str, tuple[int, ...] | None]]:
    """Place, text and doubtful elements around it, for every tag (text empty) and block of text in order.

    A place is the chain of open block elements. Elements left open are closed by the next that cannot stand in them.
    Doubtful are forms and elements with a name such as "sidebar"; they are numbered. Inside elements that never
    hold main text there is None in place of the numbers.
    """
    open_tags: list[tuple[str, str, tuple[int, ...] | None]] = [("", "", ())]
    doubtful = 0
    held: list[str] = []

    def flushed() -> Iterator[tuple[str, str, tuple[int, ...] | None]]:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            yield open_tags[-1][1], text, open_tags[-1][2]

    for token in TOKEN.finditer(page):
        name = (token[3] or "").lower()
        if token[0][0] != "<" or token[0] == "<":
            held.append(token[0])
        elif name == "br":
            held.append(" ")
        elif not name or name in INLINE or name in EMPTY - {"hr"}:
            continue
        else:
            yield from flushed()
            if token[2]:
                depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == name), 0)
                if depth:
                    del open_tags[depth:]
                continue
            if open_tags[-1][0] == "p" or name == "li" == open_tags[-1][0]:
                open_tags.pop()
            above = open_tags[-1]
            inner = above[0] in ("article", "main") or "/article" in above[1] or "/main" in above[1]
            around = above[2]
            if name in OUTSIDE and not (name == "header" and inner):
                around = None
            elif around is not None and name not in NEVER_NAMED:
                names = " ".join(a.strip("\"'") for a in ATTRIBUTE.findall(token[4] or "")).split()
                if name == "form" or any(OUTSIDE_NAMES.fullmatch(n) for n in names):
                    doubtful += 1
                    around = (*around, doubtful)
            place = f"{above[1]}/{name}"
            yield place, "", above[2]
            if name != "hr":
                open_tags.append((name, place, around))
    yield from flushed()


def token_hash(place: str, text: str) -> int:
    """Hash of a token; even for a tag, odd for a text."""
    return (xxhash.xxh64_intdigest(f"{place}\n{text}") - 2 ** 63) // 2 * 2 + bool(text)


def page_host() -> Column:
    """The host in ``url`` in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#\s@]*@)?([^/?#\s]*)", 1))


def page_copies(pages: DataFrame) -> DataFrame:
    """Pages that don't count as one page each: ``host``, ``exact`` (hash of the page) and ``copies``.

    Of the pages of a host that differ in markup and figures only, one counts. It has the number of
    its exact ``copies``; the others have 0, as have pages without text.
    """
    content = F.xxhash64(F.regexp_replace("html", NOT_CONTENT, ""))
    hashes = pages.where("html is not null").select("host", content.alias("content"), F.xxhash64("html").alias("exact"))
    hashes = store(hashes.groupBy("host", "content", "exact").agg(F.count("*").alias("copies")), "page-hashes")
    chosen = hashes.groupBy("host", "content").agg(F.min("exact").alias("chosen"), F.count("*").alias("variants"), F.max("copies").alias("most"))
    empty = F.col("content") == F.xxhash64(F.lit(""))
    chosen = chosen.where((F.col("variants") > 1) | (F.col("most") > 1) | empty)
    counts = F.when((F.col("exact") == F.col("chosen")) & ~empty, F.col("copies")).otherwise(0)
    return hashes.join(chosen, ["host", "content"]).select("host", "exact", counts.alias("copies"))


def host_templates(pages: DataFrame) -> DataFrame:
    """Template of each host: ``host``, ``template``, an array of classes, which are arrays of hashes, and ``uses``, their pages.

    A class is on ``LEAST_SHARE`` of the different pages of its host at least, so that a host can have several
    layouts and odd pages. The most frequent comes first. Hosts with fewer than ``LEAST_PAGES`` different pages
    have no template, as there any text may repeat by chance.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tokens: dict[tuple[str, int], list[int]] = {}
            for host, exact, copies, page in zip(frame["host"], frame["exact"], frame["copies"], frame["html"]):
                # Exact copies count by equal parts, which add up to 1 modulo PRIME.
                part = pow(int(copies), -1, PRIME)
                uses = Counter(token_hash(place, text) for place, text, _ in blocks(page))
                for token, times in [(0, 1), *uses.items()]:
                    seen = tokens.setdefault((host, token), [0, 0])
                    seen[0] += part
                    seen[1] += (xxhash.xxh64_intdigest(f"{exact} {times}") >> 16) * part
            yield pd.DataFrame({"host": [h for h, _ in tokens], "token": [t for _, t in tokens],
                                "pages": [n % PRIME for n, _ in tokens.values()], "counts": [c % PRIME for _, c in tokens.values()]})

    schema = "host string, token long, pages long, counts long"
    pages = pages.where("html is not null").select(page_host().alias("host"), F.xxhash64("html").alias("exact"), "html")
    pages = join_lookup(pages, store(page_copies(pages), "page-copies"), ["host", "exact"], "left")
    pages = pages.withColumn("copies", F.coalesce("copies", F.lit(1))).where("copies > 0")
    tokens = pages.select("host", "exact", "copies", "html").mapInPandas(counted, schema)
    tokens = tokens.groupBy("host", "token").agg(*[
        (F.sum(F.col(c).cast("decimal(20,0)")) % PRIME).cast("long").alias(c) for c in ("pages", "counts")])
    tokens = store(tokens.where(F.col("pages") >= LEAST_PAGES), "page-tokens")
    sizes = tokens.where("token = 0").select("host", F.col("pages").alias("of"))
    frequent = join_lookup(tokens.where("token != 0"), store(sizes, "host-sizes"), ["host"]).where(F.col("pages") >= LEAST_SHARE * F.col("of"))
    classes = frequent.groupBy("host", "pages", "counts").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    # Frequent elements hold the template together; texts belong to it in a large class only.
    tags = F.filter("tokens", lambda t: t.bitwiseAND(F.lit(1)) == 0)
    classes = classes.withColumn("tokens", F.when(F.size("tokens") >= LEAST_TOKENS, F.col("tokens")).otherwise(tags)).where(F.size("tokens") > 0)
    ranked = F.sort_array(F.collect_list(F.struct("pages", F.size("tokens").alias("size"), "tokens")), asc=False)
    return classes.groupBy("host").agg(ranked["tokens"].alias("template"), ranked["pages"].alias("uses"))


def nested_tokens(tokens: list[int], template: list[list[int]]) -> set[int]:
    """Tokens of ``template`` that hold on a page with these ``tokens``.

    The texts of a class hold if its tokens come in the same order each time, and if the class lies between two
    neighbours of every class before it or the other way round. Elements always hold.
    """
    number = {token: i for i, members in enumerate(template) if len(members) >= LEAST_TOKENS for token in members}
    found: dict[int, list[int]] = {}
    for at, token in enumerate(tokens):
        if token in number:
            found.setdefault(number[token], []).append(at)
    known = {token for members in template for token in members if token % 2 == 0}
    nested: list[tuple[list[int], list[tuple[int, int]]]] = []
    for i, places in sorted(found.items()):
        size, order = len(template[i]), [tokens[at] for at in places]
        spans = list(zip(places[::size], places[size - 1::size]))
        if len(places) % size or len(set(order[:size])) < size or order[size:] != order[:-size]:
            continue
        if all(between(spans, others) or between(other_spans, places) for others, other_spans in nested):
            nested.append((places, spans))
            known.update(template[i])
    return known


def between(spans: list[tuple[int, int]], places: list[int]) -> bool:
    """Whether none of the ascending ``places`` lies in one of the ``spans``."""
    return all(bisect(places, first) == bisect(places, last) for first, last in spans)


def main_slots(slots: list[tuple[str, str, tuple[int, ...] | None]]) -> list[str]:
    """Those texts of the open ``slots`` that are main text; tags are among the slots with an empty text.

    A doubtful element is left out, unless the page's article or most of the text is in it. If the page has a main
    element, or articles that hold most of the text, only what is in them is main text.
    """
    slots = [(f"{place}/", text, around) for place, text, around in slots if around is not None]
    in_article = [("/article/" in place or "/main/" in place) for place, _, _ in slots]
    if not any(inside and not around for inside, (_, _, around) in zip(in_article, slots)):
        sizes, holds_article = Counter(), set()
        for inside, (_, text, around) in zip(in_article, slots):
            sizes.update(dict.fromkeys(around or (0,), len(text)))
            holds_article.update(around if inside else ())
        half = sum(len(text) for _, text, _ in slots) / 2
        kept = {i for i, size in sizes.items() if size > (min(half, sizes[0]) if i in holds_article else half)}
        slots = [s for s in slots if kept.issuperset(s[2])]
    else:
        slots = [s for s in slots if not s[2]]
    for element, least in (("/main/", 0), ("/article/", sum(len(text) for _, text, _ in slots) / 2)):
        inside = [text for place, text, _ in slots if element in place]
        if sum(map(len, inside)) > least:
            return [text for text in inside if text]
    return [text for _, text, _ in slots if text]


def slot_text(page: str, template: list[list[int]], uses: list[int]) -> str:
    """Text in the slots that ``template`` leaves open in ``page``, a blank line between blocks.

    ``uses`` has the number of pages of each class of the template.
    """
    found = list(blocks(page))
    tokens = [token_hash(place, text) for place, text, _ in found] if template else []
    known = nested_tokens(tokens, template)
    pages = {token: n for members, n in zip(template, uses) for token in members}
    fixed = {""}  # places whose elements all belong to the template, from the root down
    slots = []
    for token, slot in zip_longest(tokens, found):
        place, text, _ = slot
        if not text and token in known:
            fixed.add(place)
        if not (text and token in known and place in fixed and pages[token] >= FIXED_SHARE * pages.get(token_hash(place, ""), 0)):
            slots.append(slot)
    return "\n\n".join(main_slots(slots))


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars`` to ``page_id`` and ``url``.

    A null or empty page has an empty text. Pages without a host are taken together.
    """
    limit_batches(pages.sparkSession)
    rows = join_lookup(pages.select("page_id", "url", "html", page_host().alias("host")), store(host_templates(pages), "templates"), ["host"], "left")

    @F.pandas_udf("string")
    def extracted(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html_pages, templates, uses in batches:
            yield pd.Series([slot_text(page or "", *([], []) if template is None else ([members.tolist() for members in template], pages.tolist()))
                             for page, template, pages in zip(html_pages, templates, uses)], dtype=object)

    return rows.select("page_id", "url", extracted("html", "template", "uses").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(read_table(spark, base, "pages"))
