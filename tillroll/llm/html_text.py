"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Their DOM trees are aligned by
simple tree matching, which gives the places (slots) that pages have in
common. A slot that holds the same text on most pages is template; where the
text varies, it is content. Elements that say what they are (menus, adverts,
forms and so on) are left out whether they vary or not. Where a page marks its
article, only that is read, and a text there needs more pages against it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_source

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg".split())
# Elements that start a block of text; all but the cells of a table end an open paragraph.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Blocks within which an open paragraph is looked for.
PARAGRAPH_LIMITS = BLOCKS - {"p"}
# Elements that end an open one of the same kind.
REPEATED = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
LISTS = frozenset("ul ol dl table select".split())
# Elements and words in class, id or role that mark what is no article text.
ASIDE = frozenset("nav footer aside form button select dialog menu input label head".split()) | RAW
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|footer|sidebar|side|comments?|replies"
    r"|disqus|cookies?|consent|notices?|gdpr|popup|modal|newsletter|subscri\w*|signup|login|share|sharing|social|related"
    r"|recommend\w*|widget|pagination|complementary|contentinfo|navigation|search|masthead|topbar|toolbar|alert)(?:$|[\s_-])",
    re.I,
)
SITE_HEADER = re.compile(r"(?:^|[\s_-])(?:header|site-header|page-header)(?:$|[\s_-])", re.I)

NOT_ELEMENT = r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
TAG = re.compile(NOT_ELEMENT + r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.S)
# For pages with a quote that never ends: a tag ends at the next >.
BROKEN_TAG = re.compile(NOT_ELEMENT + r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>", re.S)
MARKUP = re.compile(r"</?[a-zA-Z]|<[!?]")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


# Elements open at once: beyond the first number only blocks are nested, beyond the second nothing is.
DEEP, DEEPEST = 200, 400

# Pages of a host that are aligned together, and how many of them the others are aligned with.
TOGETHER = 32
MODELS = 3
# Pairs of children that one alignment may try at each step; longer lists are aligned by kind and number.
PAIRS = 4096
# Different pages that must hold a text for it to be template, outside and inside a marked article.
EVIDENCE, ARTICLE_EVIDENCE = 2, 3
# Pages are versions of one page if they share this much of their five-word shingles.
SAME_PAGE = 0.8
SKETCH = 64
SHINGLE_BASE = 0x9E3779B97F4A7C15
# Hosts with more than TOGETHER pages that are sent to all executors at most.
MOST_BROADCAST = 100_000


class Node:
    """An element with its children: elements and texts in page order."""

    __slots__ = ("tag", "names", "children", "is_aside", "content", "shape")

    def __init__(self, tag: str, attributes: str = "", in_article: bool = False):
        self.tag = tag
        self.names = " ".join("".join(x) for x in NAMES.findall(attributes)) if attributes else ""
        self.children: list[Node | str] = []
        self.content = self.shape = 0
        header = not in_article and (tag == "header" or SITE_HEADER.search(self.names))
        self.is_aside = bool(
            tag in ASIDE or header or (self.names and tag not in ("body", "html") and ASIDE_WORDS.search(self.names))
            or (attributes and HIDDEN.search(attributes))
        )

    def elements(self) -> list[Node]:
        """Child elements that may hold article text."""
        return [x for x in self.children if isinstance(x, Node) and not x.is_aside]

    def seal(self) -> None:
        """Sets `content`, equal for equal texts, and `shape`, equal for equal trees of elements."""
        texts, shapes = [], [self.tag, self.names]
        for child in self.children:
            if isinstance(child, str):
                texts.extend(child.split())
            elif not child.is_aside:
                child.seal()
                shapes.append(child.shape)
                if child.content:
                    texts.append(child.content)
        self.content, self.shape = hash(tuple(texts)) if texts else 0, hash(tuple(shapes))


def parse(html: str) -> Node:
    """The page's element tree; missing and stray end tags are taken as browsers take them.

    Takes time in proportion to the page's length, also where quotes or
    elements are never closed.
    """
    root = Node("html")
    stack = [root]
    opened: dict[str, int] = defaultdict(int)
    unnested: dict[str, int] = defaultdict(int)
    pattern = TAG

    def close(tags: list[str], until: frozenset[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                for node in stack[k:]:
                    opened[node.tag] -= 1
                del stack[k:]
                return
            if stack[k].tag in until:
                return

    text_from = at = 0
    while (start := html.find("<", at)) >= 0:
        match = pattern.match(html, start)
        if match is None:
            if MARKUP.match(html, start) is None:
                at = start + 1
            elif pattern is TAG:
                pattern, at = BROKEN_TAG, start
            else:
                break
            continue
        if start > text_from:
            stack[-1].children.append(unescape(html[text_from:start]))
        text_from = at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            if unnested[tag]:
                unnested[tag] -= 1
            else:
                close([tag], frozenset())
            continue
        if tag in BLOCKS and tag not in ("td", "th"):
            close(["p"], PARAGRAPH_LIMITS)
        if tag in REPEATED:
            close(REPEATED[tag].split(), LISTS)
        node = Node(tag, match[3], opened["article"] + opened["main"] > 0)
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            text_from = at = end.end() if end else len(html)
        elif tag not in VOID and not match[3].endswith("/"):
            if len(stack) >= (DEEPEST if tag in BLOCKS or node.is_aside else DEEP):
                unnested[tag] += 1
            else:
                stack.append(node)
                opened[tag] += 1
    if text_from < len(html):
        stack[-1].children.append(unescape(html[text_from:]))
    return root


def find_articles(node: Node, tags: tuple[str, ...]) -> list[Node]:
    """The outermost elements of these kinds that lie in no menu, advert or the like."""
    if node.is_aside:
        return []
    if node.tag in tags and node.children:
        return [node]
    found = []
    for child in node.elements():
        found += find_articles(child, tags)
    return found


def content_roots(page: Node) -> list[Node]:
    return find_articles(page, ("article",)) or find_articles(page, ("main",)) or [page]


def align(a: Node, b: Node, room: int = PAIRS) -> list[tuple[Node, Node]]:
    """Simple tree matching: the pairs of nodes that two trees have in common, in order, as many as possible.

    Children that begin or end both lists with equal shapes are matched at
    once. What is left is searched for the best match while the pairs to try
    fit in `room`; else the first of each kind is matched with the first, the
    second with the second and so on.
    """
    if a.tag != b.tag or a.names != b.names:
        return []
    pairs = [(a, b)]
    left, right = a.elements(), b.elements()
    shorter = min(len(left), len(right))
    head = next((i for i in range(shorter) if left[i].shape != right[i].shape), shorter)
    shorter -= head
    tail = next((i for i in range(shorter) if left[-1 - i].shape != right[-1 - i].shape), shorter)
    for x, y in [*zip(left[:head], right[:head]), *zip(left[len(left) - tail :], right[len(right) - tail :])]:
        pairs += align(x, y, room)
    left, right = left[head : len(left) - tail], right[head : len(right) - tail]
    if not left or not right:
        return pairs
    tries = len(left) * len(right)
    if tries > room:
        kinds: dict[tuple, list[Node]] = defaultdict(list)
        for y in reversed(right):
            kinds[y.tag, y.names].append(y)
        for x in left:
            if kinds[x.tag, x.names]:
                pairs += align(x, kinds[x.tag, x.names].pop(), room // len(left))
        return pairs
    best: list[list[tuple[Node, Node]]] = [[]] * (len(right) + 1)
    for x in left:
        row: list[list[tuple[Node, Node]]] = [[]]
        for j, y in enumerate(right):
            both = align(x, y, room // tries)
            row.append(max(best[j + 1], row[j], best[j] + both if both else [], key=len))
        best = row
    return pairs + best[-1]


def text_blocks(roots: list[Node], template: set[int]) -> list[str]:
    """Blocks of text in page order, white space squeezed, without template and marked elements."""
    blocks: list[list[str]] = [[]]

    def walk(node: Node) -> None:
        if node.is_aside or id(node) in template:
            return
        if node.tag in BLOCKS:
            blocks.append([])
        elif node.tag == "br":
            blocks[-1].append(" ")
        for child in node.children:
            if isinstance(child, str):
                blocks[-1].append(child)
            else:
                walk(child)
        if node.tag in BLOCKS:
            blocks.append([])

    for root in roots:
        walk(root)
    return [text for block in blocks if (text := " ".join("".join(block).split()))]


def page_versions(pages: list[Node]) -> list[int]:
    """For each page the first page that it is a version of, itself included.

    Copies of an article repeat its paragraphs as a template repeats its
    phrases, so they must count as one page.
    """
    sketches: list[tuple[int, frozenset[int]]] = []
    versions = []
    for number, page in enumerate(pages):
        words = " ".join(text_blocks([page], set())).encode("utf-8", "replace").split()
        hashes = np.array([*map(crc32, words), *[0] * max(1, 5 - len(words))], np.uint64)
        # A shingle's hash is a polynomial of its words' hashes, modulo 2**64.
        shingles = sum(hashes[i : len(hashes) - 4 + i] * np.uint64(SHINGLE_BASE**i % 2**64) for i in range(5))
        own = frozenset(np.unique(shingles)[:SKETCH].tolist())
        for version, other in sketches:
            smallest = sorted(own | other)[:SKETCH] if own & other else []
            if smallest and len(own.intersection(other, smallest)) >= SAME_PAGE * len(smallest):
                versions.append(version)
                break
        else:
            sketches.append((number, own))
            versions.append(number)
    return versions


def template_nodes(pages: list[Node]) -> set[int]:
    """Nodes, by id(), whose text most pages hold at the same place.

    All pages are aligned with the first few that differ. The place of a node
    is the node of such a model that it is matched with.
    """
    versions = page_versions(pages)
    models = [pages[v] for v in sorted(set(versions))[:MODELS]]
    if len(set(versions)) < EVIDENCE:
        return set()
    slots: dict[tuple[int, int], list[tuple[Node, int]]] = defaultdict(list)
    for page, version in zip(pages, versions):
        for k, model in enumerate(models):
            for place, node in align(model, page):
                if node.content:
                    slots[k, id(place)].append((node, version))
    articles = {id(node) for page in pages for root in content_roots(page) if root is not page for node in within(root)}
    template = set()
    for found in slots.values():
        holders: dict[int, set[int]] = defaultdict(set)
        for node, version in found:
            holders[node.content].add(version)
        everyone = len({version for _, version in found})
        for node, _ in found:
            count = len(holders[node.content])
            if 2 * count > everyone and count >= (ARTICLE_EVIDENCE if id(node) in articles else EVIDENCE):
                template.add(id(node))
    return template


def within(node: Node) -> list[Node]:
    """The element and all elements in it."""
    found = [node]
    for each in found:
        found.extend(each.elements())
    return found


def extract_texts(htmls: list[str]) -> list[str]:
    """The main texts of pages that come from one host."""
    pages = [parse(html) for html in htmls]
    for page in pages:
        page.seal()
    template = template_nodes(pages) if len(pages) > 1 else set()
    return ["\n\n".join(text_blocks(content_roots(page), template)) for page in pages]


def _extract(pages: pd.DataFrame) -> pd.DataFrame:
    pages = pages.sort_values(["place", "html"], kind="stable")
    texts = extract_texts(pages["html"].tolist())
    return pages[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])


def main_text(pages: DataFrame) -> DataFrame:
    """The article text of every page, without menus, adverts, forms, comments and other surroundings.

    Takes page_id, url and html; other columns are ignored. Returns page_id,
    url, text and n_chars. Blocks are joined by an empty line, character
    references decoded, white space in a block squeezed to one space. NULL or
    empty html gives empty text, as does a page without article text; pages
    without a host count as one host; repeated pages and near copies are no
    evidence of a template.

    The pages of a host are aligned in groups of about TOGETHER, chosen by a
    hash of page_id and url, so a host of any size is spread over tasks and
    the result does not depend on how the table is partitioned. Only hosts
    with more pages than that need their number of groups looked up. That
    table is sent to all executors while it is small, and joined by host
    otherwise.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    read = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.xxhash64("page_id", "url").alias("place"),
    )
    large = (
        read.groupBy("host").count().where(F.col("count") > TOGETHER)
        .select("host", F.ceil(F.col("count") / TOGETHER).alias("groups")).checkpoint()
    )
    if large.count() <= MOST_BROADCAST:
        large = F.broadcast(large)
    group = F.coalesce(F.pmod("place", "groups"), F.lit(0)).alias("group")
    return (
        read.join(large, "host", "left")
        .select("page_id", "url", "html", "place", "host", group)
        .groupBy("host", "group")
        .applyInPandas(_extract, "page_id long, url string, text string, n_chars long")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return main_text(read_source(spark, sf_dir, "pages"))
