"""Extracting a page's main text by scoring its element tree.

The page becomes a tree of its block elements; inline markup only adds text.
Elements that are never content (menus, footers, forms, scripts, adverts and
the like, by tag or by class and id names) are left out.  Every paragraph
earns points for its length and commas and passes them to the elements
around it, the closer the more; an element's points shrink by its share of
link text.  The best element is the main text's container, and siblings that
score well enough are kept with it.  Outside an article, so are siblings that
read as prose by their own text, however short they are beside the container.
"""

from __future__ import annotations

import html
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.tables import corpus_table, scan_texts

TOKEN = re.compile(
    r"<!--(?:.*?-->|.*\Z)|<[!?][^>]*+>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements whose content is no markup.
RAW = frozenset("script style title textarea noscript iframe template svg object canvas annotation annotation-xml".split())
#: Elements that are never main text.
LEFT_OUT = RAW | frozenset("head nav footer aside form button select menu dialog audio video".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on inside a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small "
                   "span strike strong sub sup time tt u var "
                   # Formulas.
                   "math menclose mfenced mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable "
                   "mtd mtext mtr munder munderover semantics".split())
#: Open elements that a start tag ends: a paragraph by any block, items and cells by their like.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
#: Where such an ending stops looking.
HOLDS = frozenset("ul ol dl table tbody thead tfoot article section main div body".split())
#: Words of class, id and role names that mark page furniture, words that such names also hold, and words that
#: begin the names of what holds the text.  A name counts as a whole: "related-links" is furniture, "related-work" is not.
FURNITURE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                      "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
                      "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split())
BESIDE = frozenset("area articles bar block body bottom box button buttons container content footer form group header icons inner item items "
                   "left link links list main message messages outer overlay page panel post posts right row section signup site slot "
                   "stories thread title top unit wrap wrapper".split())
CONTENT = frozenset("article content entry main post story".split())
#: Where an id marks furniture inside an article.  Other elements there have ids made from their headings.
NAMED = frozenset("div ul ol dl table".split())

#: Elements that are paragraphs themselves, so that their points start at what holds them.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption".split())
#: Headings beside the best element belong to it, unless an article holds its own.
HEADINGS = frozenset("h1 h2 h3".split())
#: Other siblings are kept if they have these points and this share of the best element's.
LEAST_SIBLING, SIBLING_SHARE = 10.0, 0.2
#: Text beside the best element is prose with at most this share of link text, if it has so
#: many characters or ends a sentence.
PROSE_LINKS, PROSE_SIZE = 0.25, 80
SENTENCE_END = re.compile(r"[.!?:\u2026\u3002\uff01\uff1f][\"')\]\u00bb\u201d\u2019]*\Z")
#: Elements around a paragraph that get points from it.
REACH = 50
#: Points that an element has for being meant as the main text.
MEANT = {"article": 25.0, "main": 10.0}


def is_furniture(attributes: str, with_id: bool) -> bool:
    """Whether an element's names say that it is no content."""
    found = False
    for kind, *values in NAMES.findall(attributes):
        if with_id or kind.lower() != "id":
            for name in " ".join(values).split():
                parts = [p for p in re.split(r"[_-]+|(?<=[a-z])(?=[A-Z])", name) if p]
                parts = [p.lower() for p in parts if not p.isdigit()]
                marks = not FURNITURE.isdisjoint(parts)
                if parts and parts[0] in CONTENT and not marks:
                    return False
                found = found or marks and all(p in FURNITURE or p in BESIDE for p in parts)
    return found


def main_text(page: str) -> str:
    """Blocks of the page's main text in page order, joined by empty lines."""
    parents, tags, text_size, link_size = [-1], ["html"], [0], [0]
    blocks: list[tuple[int, str]] = []
    open_elements: list[tuple[str, int]] = [("html", 0)]
    parts: list[str] = []
    opened = Counter(["html"])
    links = left_out = 0
    link_characters = 0

    def end_block() -> None:
        nonlocal link_characters
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            node = open_elements[-1][1]
            blocks.append((node, text))
            text_size[node] += len(text)
            link_size[node] += min(link_characters, len(text))
        link_characters = 0

    def add_text(text: str) -> None:
        nonlocal link_characters
        if text and not left_out:
            parts.append(text)
            link_characters += len(text) if links else 0

    def close(depth: int) -> None:
        nonlocal left_out
        if not left_out:
            end_block()
        for name, node in open_elements[depth:]:
            left_out -= node < 0
            opened[name] -= 1
        del open_elements[depth:]

    at = 0
    while token := TOKEN.search(page, at):
        add_text(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            if tag == "a":
                links = max(0, links - 1)
            elif tag not in INLINE and opened[tag]:
                depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == tag), 0)
                if depth:
                    close(depth)
            continue
        if tag in RAW:
            ending = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = ending.end() if ending else len(page)
            continue
        if tag in VOID:
            add_text(" ")
            continue
        if tag in INLINE:
            links += tag == "a"
            continue
        ended = {"p"} | ENDED_BY.get(tag, set())
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth][0] in ended:
                close(depth)
                break
            if open_elements[depth][0] in HOLDS:
                break
        if not left_out:
            end_block()
        with_id = tag in NAMED or not opened["article"] and tag not in PARAGRAPHS
        furniture = tag in LEFT_OUT or tag == "header" and not opened["article"] or (
            tag not in ("html", "body", "article", "main") and is_furniture(token["attributes"], with_id))
        opened[tag] += 1
        if left_out or furniture:
            open_elements.append((tag, -1))
            left_out += 1
        else:
            links = 0
            parents.append(open_elements[-1][1])
            tags.append(tag)
            text_size.append(0)
            link_size.append(0)
            open_elements.append((tag, len(parents) - 1))
    add_text(page[at:])
    close(1)
    end_block()
    keep = main_elements(blocks, parents, tags, text_size, link_size)
    return "\n\n".join(text for node, text in blocks if keep[node])


def is_prose(text_size: int, link_size: int, ends_sentence: bool) -> bool:
    return link_size <= PROSE_LINKS * text_size and (text_size >= PROSE_SIZE or ends_sentence)


def main_elements(blocks: list[tuple[int, str]], parents: list[int], tags: list[str],
                  text_size: list[int], link_size: list[int]) -> list[bool]:
    """Which elements belong to the main text.  Parents come before their children."""
    n = len(parents)
    points, ends_sentence = [0.0] * n, [False] * n
    for node, text in blocks:
        worth = 1 + text.count(",") + min(len(text) / 100, 3)
        element = parents[node] if tags[node] in PARAGRAPHS and node else node
        share = 1
        while element >= 0 and share <= REACH:
            points[element] += worth / share
            element, share = parents[element], share + 1
        ends_sentence[node] = ends_sentence[node] or SENTENCE_END.search(text[-8:]) is not None
    # Text that stands in an element itself, not in one of its children.
    bare = [is_prose(*own) for own in zip(text_size, link_size, ends_sentence)]
    for node in range(n - 1, 0, -1):
        text_size[parents[node]] += text_size[node]
        link_size[parents[node]] += link_size[node]
        ends_sentence[parents[node]] |= ends_sentence[node]
    for node in range(n):
        if text_size[node]:
            points[node] = (points[node] + MEANT.get(tags[node], 0)) * (1 - link_size[node] / text_size[node])
    best = max(range(n), key=points.__getitem__)
    # An article is one piece, whichever of its parts scores best.
    above = best
    while above >= 0 and tags[above] != "article":
        above = parents[above]
    best = above if above >= 0 else best
    # What only wraps the best element has its siblings.
    while above < 0 < best and text_size[parents[best]] == text_size[best]:
        best = parents[best]
    keep = [False] * n
    for node in range(n):
        sibling = node > 0 and parents[node] == parents[best] and (
            points[node] >= max(LEAST_SIBLING, SIBLING_SHARE * points[best])
            or above < 0 and (tags[node] in HEADINGS or is_prose(text_size[node], link_size[node], ends_sentence[node])))
        keep[node] = node == best or sibling or node > 0 and keep[parents[node]]
    if above < 0 < best and bare[parents[best]]:
        keep[parents[best]] = True
    return keep


def extract_text(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of column ``html``, to ``pages``; null and empty pages have an empty text."""
    scan = lambda part: [[main_text(page.decode("utf-8", "replace")) if page else "" for page in part]]
    return scan_texts(pages, lambda: scan, "text string", keep, text="html")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_text(corpus_table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
