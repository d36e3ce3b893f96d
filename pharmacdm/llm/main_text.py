"""Main text of web pages, block by block.

A page is cut into flat text blocks.  Each block is described by its number of
words and share of linked words, those of the blocks before and after it, and
the kind of page part that it stands in.  A decision tree trained on a small
labelled table says which blocks belong to the article.
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.llm.trees import Tree, fit_tree, value

# Elements whose content is never text of the page.
_HIDDEN = "script|style|noscript|template|textarea|select|button|svg|math|iframe|object|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{_HIDDEN})(?=[\s/>]).*?(?:</(?P=hidden)\s*>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
# Elements inside a line of text; all others begin a new block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset("nav header footer aside form menu dialog".split())
_ARTICLE = frozenset("article main".split())
_NAME = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD_END = re.compile("[-_]+")
# Words in names of elements that hold no part of the article.
_LEFT_OUT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs header masthead "
    "footer sidebar aside widget related share social cookie cookies consent notice popup modal newsletter subscribe comment comments replies disqus respond "
    "login search complementary contentinfo alert pagination pager toc skip".split()
)
# Words that say nothing about what a named element holds.
_NEUTRAL_WORDS = frozenset("area bar block body bottom box container content group holder inner item items link links list outer section slot text title top unit wrap wrapper".split())
# Words that make a name one of the page's layout: no-sidebar may stand at the element around everything.
_LAYOUT_WORDS = frozenset(
    "no has have with without left right both one two full hide show is single sticky fixed transparent open closed enabled disabled layout page".split()
)
_ARTICLE_WORDS = frozenset("article content post entry story main".split())
# Elements that end where the next of them begins.
_ITEMS = frozenset("li dt dd td th".split())

#: Parts of a page: left out by its name, beside an article, text of a page that marks no article, and article.
LEFT_OUT, BESIDE, UNMARKED, ARTICLE = -1, 0, 1, 2

#: Invented blocks: words, linked share, words and linked share of the block before and of that after,
#: part of the page, and whether the block is main text.
EXAMPLES = (
    (120, 0.02, 9, 0.0, 80, 0.0, ARTICLE, 1), (6, 0.0, 1, 1.0, 90, 0.0, ARTICLE, 1), (1, 0.0, 0, 0.0, 0, 0.0, ARTICLE, 1), (70, 0.45, 30, 0.0, 20, 0.0, ARTICLE, 1),
    (4, 1.0, 80, 0.0, 5, 1.0, ARTICLE, 1), (5, 1.0, 4, 1.0, 3, 1.0, ARTICLE, 1), (9, 0.9, 5, 1.0, 0, 0.0, ARTICLE, 1), (3, 1.0, 60, 0.0, 0, 0.0, ARTICLE, 1),
    (3, 0.0, 8, 1.0, 5, 1.0, ARTICLE, 1), (20, 0.0, 50, 0.0, 6, 1.0, ARTICLE, 1), (2, 1.0, 0, 0.0, 40, 0.0, ARTICLE, 1), (40, 0.8, 30, 0.9, 20, 1.0, ARTICLE, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, LEFT_OUT, 0), (30, 0.0, 1, 1.0, 9, 0.0, LEFT_OUT, 0), (14, 0.0, 70, 0.0, 0, 0.0, LEFT_OUT, 0), (90, 0.0, 20, 0.0, 60, 0.0, LEFT_OUT, 0),
    (6, 0.5, 80, 0.0, 2, 1.0, LEFT_OUT, 0), (25, 0.1, 3, 0.0, 30, 0.0, LEFT_OUT, 0), (2, 0.0, 1, 0.0, 2, 0.0, LEFT_OUT, 0), (150, 0.02, 90, 0.0, 90, 0.0, LEFT_OUT, 0),
    (200, 0.0, 0, 0.0, 3, 0.0, LEFT_OUT, 0), (65, 0.1, 150, 0.0, 0, 0.0, LEFT_OUT, 0), (45, 0.0, 45, 0.0, 45, 0.0, LEFT_OUT, 0), (12, 0.0, 20, 0.0, 9, 0.0, LEFT_OUT, 0),
    (12, 0.0, 20, 0.0, 9, 0.0, BESIDE, 1), (14, 0.1, 12, 0.0, 16, 0.0, BESIDE, 1), (30, 0.0, 0, 0.0, 0, 0.0, BESIDE, 1), (11, 0.0, 0, 0.0, 25, 0.0, BESIDE, 1),
    (30, 0.0, 40, 0.0, 5, 1.0, BESIDE, 1), (12, 0.0, 60, 0.0, 3, 1.0, BESIDE, 1), (30, 0.0, 2, 0.0, 2, 0.0, BESIDE, 1), (25, 0.0, 1, 1.0, 1, 1.0, BESIDE, 1),
    (60, 0.02, 5, 0.0, 70, 0.0, BESIDE, 1), (95, 0.2, 2, 1.0, 3, 1.0, BESIDE, 1), (5, 0.0, 40, 0.0, 60, 0.0, BESIDE, 1), (4, 0.0, 35, 0.0, 50, 0.0, BESIDE, 1),
    (3, 1.0, 2, 1.0, 4, 1.0, BESIDE, 0), (2, 0.0, 1, 1.0, 2, 1.0, BESIDE, 0), (5, 0.0, 3, 1.0, 4, 0.5, BESIDE, 0), (40, 0.8, 30, 0.9, 20, 1.0, BESIDE, 0),
    (6, 0.0, 4, 0.0, 3, 0.0, BESIDE, 0), (3, 0.0, 0, 0.0, 2, 1.0, BESIDE, 0), (8, 0.6, 50, 0.0, 6, 1.0, BESIDE, 0), (4, 0.0, 5, 0.0, 0, 0.0, BESIDE, 0),
    (2, 0.0, 0, 0.0, 0, 0.0, UNMARKED, 1), (6, 0.0, 4, 0.0, 3, 0.0, UNMARKED, 1), (4, 0.0, 1, 1.0, 80, 0.0, UNMARKED, 1), (3, 0.0, 5, 0.0, 0, 0.0, UNMARKED, 1),
    (1, 0.0, 60, 0.0, 1, 1.0, UNMARKED, 1), (90, 0.1, 2, 1.0, 3, 1.0, UNMARKED, 1), (8, 0.4, 30, 0.0, 6, 0.0, UNMARKED, 1), (2, 0.0, 1, 1.0, 2, 1.0, UNMARKED, 1),
    (4, 1.0, 40, 0.0, 50, 0.0, UNMARKED, 1), (2, 1.0, 12, 0.1, 7, 0.0, UNMARKED, 1), (9, 0.8, 5, 0.0, 9, 0.2, UNMARKED, 1), (1, 1.0, 3, 0.0, 20, 0.0, UNMARKED, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, UNMARKED, 0), (2, 1.0, 1, 1.0, 3, 1.0, UNMARKED, 0), (3, 1.0, 2, 1.0, 6, 0.0, UNMARKED, 0), (2, 1.0, 60, 0.0, 2, 1.0, UNMARKED, 0),
    (40, 0.8, 30, 0.9, 20, 1.0, UNMARKED, 0), (6, 0.9, 4, 1.0, 90, 0.0, UNMARKED, 0), (5, 1.0, 9, 0.0, 4, 1.0, UNMARKED, 0), (7, 1.0, 7, 1.0, 0, 0.0, UNMARKED, 0),
)


def train_block_tree() -> Tree:
    return fit_tree([row[:-1] for row in EXAMPLES], [row[-1] for row in EXAMPLES], depth=8)


def _part(tag: str, attributes: str, doubt: int, outer: int) -> int:
    """The part of the page that an element's content belongs to; ``outer`` is that of the element around it."""
    if outer == LEFT_OUT and doubt < 2 or tag in ("html", "body"):
        return outer
    if tag in _LEFT_OUT:
        return LEFT_OUT
    names = [set(_WORD_END.split(name)) for found in _NAME.findall(attributes) for name in "".join(found).lower().split()]
    left_out = [words for words in names if words & _LEFT_OUT_WORDS]
    article = any(words & _ARTICLE_WORDS for words in names if not words & _LEFT_OUT_WORDS)
    if article or doubt:  # then only names that say nothing else count: "cookie-box", not "alert-system"
        sure = any(words <= _LEFT_OUT_WORDS | _NEUTRAL_WORDS for words in left_out)
    else:
        sure = any(not words & _LAYOUT_WORDS for words in left_out)
    if tag in _ARTICLE:
        return outer if outer == LEFT_OUT and sure else ARTICLE
    if sure:
        return LEFT_OUT
    if article:
        return ARTICLE
    return LEFT_OUT if left_out and not doubt else outer


def text_blocks(page: str, doubt: int = 0) -> list[tuple[str, int, float, int]]:
    """Text, words, linked share of the words and page part of each block that is not empty.

    With ``doubt`` 1, names that may speak of the layout leave nothing out; with 2,
    an article also counts inside an element that is left out.
    """
    blocks: list[tuple[str, int, float, int]] = []
    pieces: list[tuple[str, bool]] = []
    opened: list[tuple[str, int]] = []  # elements that are not inline, with the part they belong to
    depth: Counter[str] = Counter()  # how many of them have a tag
    paragraph: int | None = None  # part of an open p, which ends at the next element that is not inline
    linked = False

    def outer() -> int:
        return opened[-1][1] if opened else BESIDE

    def close() -> None:
        text = " ".join("".join(piece for piece, _ in pieces).split())
        if text:
            words = len(text.split())
            in_links = sum(len(piece.split()) for piece, link in pieces if link)
            blocks.append((text, words, min(1.0, in_links / words), outer() if paragraph is None else paragraph))
        pieces.clear()

    for found in _TOKEN.finditer(page):
        if found["text"]:
            pieces.append((html.unescape(found["text"]), linked))
        elif tag := (found["tag"] or "").lower():
            if tag == "a":
                linked = not found["end"]
            if tag == "br":
                pieces.append((" ", linked))
            if tag in _INLINE:
                continue
            close()
            paragraph = None
            if not found["end"]:
                if tag in _ITEMS and opened and opened[-1][0] in _ITEMS:
                    depth[opened.pop()[0]] -= 1
                if tag == "p":
                    paragraph = _part(tag, found["rest"], doubt, outer())
                elif tag not in _VOID:
                    opened.append((tag, _part(tag, found["rest"], doubt, outer())))
                    depth[tag] += 1
            elif depth[tag]:
                ended = ""
                while ended != tag:
                    ended = opened.pop()[0]
                    depth[ended] -= 1
                linked = False
    close()
    return blocks


def main_text(page: str | None, tree: Tree) -> str:
    """The main text of an HTML page, one line per block; empty for null.

    Names of elements are doubted only if no article is found by them and most of
    the text is lost: what holds most of a page is no sidebar.
    """
    best: list[tuple[str, int, float, int]] = []
    for doubt in range(3):
        blocks = text_blocks(page or "", doubt)
        if all(own[3] != ARTICLE for own in blocks):
            blocks = [(*own[:3], UNMARKED if own[3] == BESIDE else own[3]) for own in blocks]
        around = [("", 0, 0.0, BESIDE), *blocks, ("", 0, 0.0, BESIDE)]
        kept = [own for before, own, after in zip(around, blocks, around[2:]) if value(tree, (*own[1:3], *before[1:3], *after[1:3], own[3])) >= 0.5]
        if sum(own[1] for own in kept) > 2 * sum(own[1] for own in best):
            best = kept
        if any(own[3] == ARTICLE for own in best) or all(own[3] != LEFT_OUT for own in blocks):
            break
    return "\n".join(own[0] for own in best)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column text: the main text of each page's whole html.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out.  Character references are decoded, white space in
    a block becomes one space, and blocks are joined by line feeds.  A page
    without main text, or with null html, has an empty text.  A column named text
    is replaced.
    """
    pages, tree = pages.drop("text"), train_block_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("text", pa.array([main_text(page.as_py(), tree) for page in batch.column("html")], pa.string()))

    return pages.mapInArrow(extract, pages.withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all ``pages`` with its length in code points."""
    pages = spark.read.parquet(os.path.join(source_dir, "pages.parquet")).select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
