"""Extract the main text of web pages.

A page becomes a flat list of text blocks.  Each block is judged by its number of
words and its link density, those of the blocks before and after it, and whether
it stands inside an article or inside a part such as a menu, advert or comment
list.  Names like "sidebar" and forms may also wrap the main text, so a part that
holds the page's article or title is none of these.  A decision tree, trained on the
small table of labelled pages below, decides which blocks are main text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Their content is never text of the page.
SKIPPED_TAGS = frozenset("title script style noscript template svg math iframe object select textarea button canvas audio video".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SIDE_TAGS = frozenset("nav aside footer menu dialog".split())
# Names of a page's layout, such as has-sidebar or comments-open, say nothing of the part that carries them.
LAYOUT_NAMES = re.compile(
    r"(?<!\S)(?:(?:has|with|no|without|hide|show)[_-]\S+|\S+[_-](?:open|opened|closed|enabled|disabled|free|visible|hidden))(?!\S)", re.IGNORECASE
)
# Words in a class, id or role that name a part beside the main text: anywhere in a name, or as the whole name.
SIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|menu|"
    r"nav|navbar|navigation|newsletter|pagination|pager|replies|respond|sponsor\w*|subscribe)(?:$|[\s_-])"
    r"|(?<!\S)(?:banner|disclaimer|modal|notice|notification|popup|promo\w*|related|share|sharing|sidebar|social|toolbar|widget)(?!\S)",
    re.IGNORECASE,
)
# Words that, within a longer name, stand for a side part or for a wrapper of the main text.
DOUBTFUL_WORDS = re.compile(
    r"(?:^|[\s_-])(?:banner|disclaimer|modal|notice|notification|popup|promo\w*|related|share|sharing|sidebar|social|toolbar)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Page builders call every piece of a page, the main text too, a widget of some kind.
PIECE_WORDS = re.compile(r"(?:^|[\s_-])widget(?:$|[\s_-])", re.IGNORECASE)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
SITE_HEADER = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.IGNORECASE)
# Kinds of parts by how surely they stand beside the main text.
MAIN, PIECE, FORM, DOUBTFUL, NAMED, OUTSIDE = range(6)
# Where a block stands: in a side part, elsewhere on the page, or in an article.
SIDE, PAGE, ARTICLE = range(3)
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "place")


def part_kind(tag: str, names: str, in_article: bool) -> int:
    """How surely an element with these class, id and role names stands beside the main text."""
    names = LAYOUT_NAMES.sub(" ", names)
    if tag in SIDE_TAGS or COMMENTS.search(names):
        return OUTSIDE
    # The header of an article holds its title; any other belongs to the site.
    if SIDE_WORDS.search(names) or (not in_article and (tag == "header" or SITE_HEADER.search(names))):
        return NAMED
    if DOUBTFUL_WORDS.search(names):
        return DOUBTFUL
    return FORM if tag == "form" else PIECE if PIECE_WORDS.search(names) else MAIN


@dataclass
class Part:
    """An element that may stand beside the main text, within the part numbered ``around``."""

    kind: int
    around: int = 0
    article: bool = False
    words: int = 0
    wraps: bool = False


@dataclass
class Block:
    text: str
    words: int
    links: float
    article: bool
    part: int
    title: bool


class _Blocks(HTMLParser):
    """Collects a page's blocks and the parts in which they stand; part 0 is the page itself."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts = [Part(MAIN, wraps=True)]
        # The parts in which articles and titles start.
        self.articles_in: list[int] = []
        self.titles_in: list[int] = []
        # Open tags that hold blocks or are skipped, with the part around each.
        self.open: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.linked: list[str] = []
        self.links = self.skipped = self.articles = self.part = 0
        # The part that a paragraph or list item is by its own names.
        self.own = 0

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            linked = min(len("".join(self.linked).split()), len(words))
            title = bool(self.open) and self.open[-1][0] == "h1"
            self.blocks.append(Block(" ".join(words), len(words), linked / len(words), self.articles > 0, self.own or self.part, title))
        self.text, self.linked, self.own = [], [], 0

    def part_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """The number of the part that this element begins, or of the one around it."""
        kind = part_kind(tag, " ".join(value for name, value in attrs if value and name in ("class", "id", "role")), self.articles > 0)
        if kind == MAIN:
            return self.part
        self.parts.append(Part(kind, self.part, self.articles > 0))
        return len(self.parts) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            # An anchor without a target is a mark in the text, not a link.
            self.links = int(any(name == "href" for name, _ in attrs))
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in ("p", "li"):
            self.own = self.part_of(tag, attrs)
        if tag in VOID_TAGS or tag in ("p", "li", "body") or tag not in BLOCK_TAGS | SKIPPED_TAGS:
            return
        self.open.append((tag, self.part))
        self.part = self.part_of(tag, attrs)
        if tag in ("article", "main"):
            self.articles_in.append(self.part)
        elif tag == "h1":
            self.titles_in.append(self.part)
        self.skipped += tag in SKIPPED_TAGS
        self.articles += tag in ("article", "main")

    def leave(self, tag: str) -> None:
        """Close the last such tag and whatever was left open inside it; ignore a stray end tag."""
        if any(name == tag for name, *_ in self.open):
            while True:
                name, self.part = self.open.pop()
                self.skipped -= name in SKIPPED_TAGS
                self.articles -= name in ("article", "main")
                if name == tag:
                    return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """A self-closed link or skipped element has no content; browsers ignore the slash of other tags."""
        self.handle_starttag(tag, attrs)
        if tag == "a" or tag in SKIPPED_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in BLOCK_TAGS:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            if self.links:
                self.linked.append(data)


    def find_wrappers(self) -> None:
        """Mark the parts around the page's article or title, and those that are its text, as no side parts."""

        def around(part: int) -> list[int]:
            chain = []
            while part:
                chain.append(part)
                part = self.parts[part].around
            return chain

        # An article outside all parts is the page's own; those within parts are then teasers.
        for held, surest in ((self.articles_in, NAMED), (self.titles_in, DOUBTFUL)):
            chains = [chain for chain in map(around, held) if all(self.parts[part].kind <= surest for part in chain)]
            if chains and all(chains):
                for part in chains[0]:
                    self.parts[part].wraps = True
        # Words outside links and titles: in each piece or form, and outside all parts, apart from and within articles.
        plain = [0, 0]
        for block in self.blocks:
            words = 0 if block.title else round(block.words * (1 - block.links))
            chain = around(block.part)
            for part in chain:
                self.parts[part].words += words
            if all(self.parts[part].wraps and self.parts[part].kind != PIECE for part in chain):
                plain[block.article] += words
        own_article = any(block.article and all(self.parts[part].wraps for part in around(block.part)) for block in self.blocks)
        for part in self.parts:
            if part.kind == PIECE or (part.kind == FORM and not self.titles_in):
                part.wraps |= (part.article or not own_article) and part.words > plain[part.article]
        for part in self.parts[1:]:
            part.wraps &= self.parts[part.around].wraps


def text_blocks(html: str) -> list[tuple[str, int, float, int]]:
    """Text, words, link density and place of a page's blocks in order, with white space made single and character references decoded."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    parser.find_wrappers()
    return [(b.text, b.words, b.links, (ARTICLE if b.article else PAGE) if parser.parts[b.part].wraps else SIDE) for b in parser.blocks]


# Blocks of made-up pages in order: words, link density, place, and whether the block
# is main text.
LABELLED_PAGES = (
    # A news page: menu, advert, title, paragraphs of any length, comments, footer.
    ((1, 1.0, SIDE, 0), (2, 1.0, SIDE, 0), (1, 1.0, SIDE, 0), (9, 0.0, SIDE, 0), (7, 0.0, ARTICLE, 1), (64, 0.0, ARTICLE, 1), (1, 0.0, ARTICLE, 1),
     (38, 0.1, ARTICLE, 1), (25, 0.0, SIDE, 0), (14, 0.1, SIDE, 0)),
    # A short notice inside an article element.
    ((2, 1.0, SIDE, 0), (3, 0.0, ARTICLE, 1), (4, 0.0, ARTICLE, 1), (6, 0.0, SIDE, 0)),
    # An article of one word, and one with a linked source.
    ((30, 0.0, SIDE, 0), (1, 0.0, ARTICLE, 1), (30, 0.2, SIDE, 0)),
    ((5, 0.0, ARTICLE, 1), (80, 0.05, ARTICLE, 1), (12, 0.4, ARTICLE, 1), (3, 1.0, ARTICLE, 1), (4, 1.0, ARTICLE, 1), (3, 1.0, ARTICLE, 1),
     (9, 0.0, SIDE, 0)),
    # Pages without an article element: long text with a title, and a menu of plain blocks.
    ((1, 1.0, PAGE, 0), (2, 1.0, PAGE, 0), (2, 1.0, PAGE, 0), (6, 0.0, PAGE, 1), (55, 0.0, PAGE, 1), (70, 0.03, PAGE, 1), (24, 0.0, PAGE, 1),
     (3, 1.0, PAGE, 0), (4, 0.5, PAGE, 0)),
    ((2, 1.0, PAGE, 0), (3, 1.0, PAGE, 0), (33, 0.0, PAGE, 1), (5, 0.0, PAGE, 1), (41, 0.0, PAGE, 1), (8, 0.9, PAGE, 0), (7, 0.8, PAGE, 0)),
    # A search page: links with short labels and no main text.
    ((2, 1.0, PAGE, 0), (3, 0.0, PAGE, 0), (4, 1.0, PAGE, 0), (3, 0.0, PAGE, 0), (5, 1.0, PAGE, 0), (2, 0.0, PAGE, 0), (1, 1.0, PAGE, 0)),
    # A long advert and long comments beside a short article.
    ((45, 0.0, SIDE, 0), (6, 0.0, ARTICLE, 1), (15, 0.0, ARTICLE, 1), (52, 0.0, SIDE, 0), (61, 0.0, SIDE, 0), (48, 0.1, SIDE, 0)),
    # Short lines in a wrapper: a poem or a dialogue, with and without a menu.
    ((4, 0.0, PAGE, 1), (6, 0.0, PAGE, 1), (5, 0.0, PAGE, 1), (7, 0.0, PAGE, 1), (3, 0.0, PAGE, 1)),
    ((1, 1.0, PAGE, 0), (2, 0.0, PAGE, 1), (8, 0.0, PAGE, 1), (4, 0.0, PAGE, 1), (2, 1.0, PAGE, 0)),
    ((5, 0.0, ARTICLE, 1), (9, 0.0, ARTICLE, 1), (3, 0.0, ARTICLE, 1), (8, 0.0, ARTICLE, 1), (2, 0.0, SIDE, 0)),
    # Articles keep all of their own blocks: linked sources and lists, and short lines before them or at the end.
    ((4, 0.0, ARTICLE, 1), (9, 1.0, ARTICLE, 1), (3, 0.0, ARTICLE, 1), (2, 1.0, ARTICLE, 1), (5, 1.0, ARTICLE, 1), (1, 1.0, ARTICLE, 1),
     (4, 0.0, ARTICLE, 1), (2, 1.0, SIDE, 0)),
    ((2, 1.0, PAGE, 0), (6, 1.0, ARTICLE, 1), (50, 0.0, ARTICLE, 1), (20, 0.8, ARTICLE, 1), (6, 0.0, ARTICLE, 1), (30, 0.6, ARTICLE, 1),
     (2, 0.0, ARTICLE, 1), (3, 1.0, PAGE, 0)),
    ((7, 0.5, ARTICLE, 1), (3, 0.0, ARTICLE, 1), (4, 0.0, ARTICLE, 1), (8, 0.7, ARTICLE, 1), (40, 0.0, ARTICLE, 1), (5, 0.0, ARTICLE, 1),
     (1, 0.0, ARTICLE, 1)),
    # A short last sentence before a footer of links.
    ((2, 1.0, PAGE, 0), (44, 0.0, PAGE, 1), (4, 0.0, PAGE, 1), (3, 1.0, PAGE, 0), (2, 1.0, PAGE, 0)),
    ((2, 1.0, PAGE, 0), (60, 0.0, PAGE, 1), (2, 0.0, PAGE, 1), (4, 1.0, PAGE, 0)),
    ((30, 0.0, PAGE, 1), (3, 0.0, PAGE, 1), (1, 1.0, PAGE, 0), (2, 1.0, PAGE, 0)),
    ((28, 0.1, PAGE, 1), (6, 0.0, PAGE, 1), (9, 0.9, PAGE, 0), (2, 1.0, PAGE, 0)),
    # A plain page of text alone.
    ((20, 0.0, PAGE, 1), (18, 0.0, PAGE, 1), (4, 0.0, PAGE, 1), (22, 0.0, PAGE, 1)),
    # Side parts of any length right before and after long text, some of which has many links.
    ((6, 0.0, SIDE, 0), (40, 0.3, PAGE, 1), (18, 0.4, PAGE, 1), (3, 0.0, SIDE, 0), (70, 0.0, PAGE, 1), (33, 0.0, SIDE, 0), (90, 0.1, PAGE, 1),
     (12, 0.0, SIDE, 0)),
    ((4, 0.0, SIDE, 0), (65, 0.0, ARTICLE, 1), (2, 0.0, SIDE, 0), (80, 0.0, ARTICLE, 1), (21, 0.0, SIDE, 0), (45, 0.0, ARTICLE, 1),
     (1, 0.0, SIDE, 0)),
    # A form around a whole page with a menu, a title, paragraphs and a few links.
    ((2, 1.0, PAGE, 0), (1, 1.0, PAGE, 0), (6, 0.0, PAGE, 1), (58, 0.0, PAGE, 1), (4, 0.0, PAGE, 1), (35, 0.1, PAGE, 1), (3, 1.0, PAGE, 0),
     (2, 1.0, PAGE, 0)),
    # A page builder's parts: a menu, the title on its own, the text, and a small box of another kind.
    ((1, 1.0, SIDE, 0), (2, 1.0, SIDE, 0), (5, 0.0, PAGE, 1), (62, 0.0, PAGE, 1), (3, 0.0, PAGE, 1), (75, 0.0, PAGE, 1), (6, 0.5, SIDE, 0),
     (9, 0.0, SIDE, 0), (2, 1.0, SIDE, 0)),
    ((3, 1.0, PAGE, 0), (11, 0.0, SIDE, 0), (3, 1.0, PAGE, 0), (22, 0.0, PAGE, 1)),
    # Small boxes and forms: at the end of a page, one after another, before a footer.
    ((40, 0.0, ARTICLE, 1), (1, 0.0, SIDE, 0), (2, 0.0, SIDE, 0)),
    ((40, 0.0, PAGE, 1), (5, 0.0, SIDE, 0), (6, 0.0, SIDE, 0), (9, 0.0, SIDE, 0)),
    ((3, 0.0, SIDE, 0), (2, 1.0, PAGE, 0), (4, 0.0, SIDE, 0), (3, 0.0, SIDE, 0)),
    ((30, 0.0, ARTICLE, 1), (8, 0.0, SIDE, 0), (4, 0.0, SIDE, 0)),
    ((4, 0.0, PAGE, 1), (30, 0.0, PAGE, 1), (6, 0.0, PAGE, 1), (45, 0.0, PAGE, 1), (8, 0.0, PAGE, 1), (25, 0.0, PAGE, 1), (7, 0.0, SIDE, 0)),
    # A page builder's parts within an article, with a box for sharing and one of links.
    ((4, 0.0, ARTICLE, 1), (48, 0.0, ARTICLE, 1), (2, 0.0, ARTICLE, 1), (40, 0.1, ARTICLE, 1), (3, 0.0, SIDE, 0), (4, 1.0, SIDE, 0), (5, 1.0, SIDE, 0),
     (7, 1.0, SIDE, 0)),
)


def _grow(x: np.ndarray, y: np.ndarray) -> tuple | bool:
    """A decision tree: (feature, threshold, tree up to it, tree above it), or the answer at a leaf."""
    if y.all() or not y.any():
        return bool(y[0])
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= threshold
            # Gini impurity, weighted by rows.
            impurity = sum(side.sum() * (1 - side.mean()) for side in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, float(threshold), low)
    if best is None:
        return bool(y.mean() > 0.5)
    _, feature, threshold, low = best
    return feature, threshold, _grow(x[low], y[low]), _grow(x[~low], y[~low])


@cache
def block_tree() -> tuple | bool:
    """The tree trained on the labelled pages."""
    rows, main = [], []
    for page in LABELLED_PAGES:
        around = [(0, 0.0), *((words, links) for words, links, *_ in page), (0, 0.0)]
        for k, (words, links, place, label) in enumerate(page):
            rows.append((words, links, *around[k], *around[k + 2], place))
            main.append(label)
    return _grow(np.array(rows, float), np.array(main, bool))


def _decide(tree: tuple | bool, features: dict[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    feature, threshold, low, high = tree
    return F.when(features[FEATURES[feature]] <= threshold, _decide(low, features)).otherwise(_decide(high, features))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars``, one row per page.

    Blocks are joined by an empty line.  A null or empty page, or one without main
    text, gives an empty text.  Other columns are ignored.
    """

    @F.pandas_udf("array<struct<text: string, words: int, links: double, place: int>>")
    def blocks(html: pd.Series) -> pd.Series:
        return html.map(lambda page: text_blocks(page) if page else [])

    def is_main(block: Column, position: Column) -> Column:
        before, after = F.get("blocks", position - 1), F.get("blocks", position + 1)
        features = {name: block[name] for name in ("words", "links", "place")}
        for where, other in (("before", before), ("after", after)):
            for name in ("words", "links"):
                features[f"{name}_{where}"] = F.coalesce(other[name], F.lit(0))
        return _decide(block_tree(), features)

    main = F.filter("blocks", is_main)
    return (
        pages.select("page_id", "url", blocks(F.col("html")).alias("blocks"))
        .select("page_id", "url", F.array_join(F.transform(main, lambda block: block["text"]), "\n\n").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
