"""The main text of web pages, found by composite text density.

Each element gets its characters per tag, lowered by its share of link text. The
element whose children have the largest sum holds the article; from there the
selection grows to the outermost element on the path to the body in which another
part is as dense as that path.
Parts that a page itself marks as menus, adverts, comments and the like are left out.
"""

from __future__ import annotations

import html
import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.llm.text import encoded, read_table

# Both read a page in one pass: what has no end runs to the end of the page. A quote opens a value only after "=".
_COMMENT = r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
_MARKUP = re.compile(_COMMENT + r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)>|<(?=[/a-zA-Z])""", re.S)
#: For the rest of a page whose quotes hide the end of a tag.
_UNQUOTED_MARKUP = re.compile(_COMMENT + r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[/a-zA-Z].*", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math object canvas audio video select".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that never hold main text.
ASIDE = frozenset("nav footer aside form menu dialog button head".split()) | RAW
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
#: Class and id names that mark what isn't main text, with common endings.
ASIDE_NAMES = re.compile(
    r"(?:site|page|top|main|left|right|global|user|reader|post|blog)?[-_]?"
    r"(?:nav|navbar|navigation|menu|header|masthead|footer|sidebar|aside|ad|advert|advertisement|advertising|sponsor|sponsored|banner|promo"
    r"|cookie|consent|gdpr|notice|alert|popup|modal|overlay|comment|disqus|repl(?:y|ie)|respond|discussion|share|sharing|social|related|recommended"
    r"|newsletter|subscribe|signup|login|search|breadcrumb|pagination|pager|toolbar|widget|copyright|legal|disclaimer)"
    r"s?(?:[-_]?(?:bar|box|list|section|area|wrapper|container|block|thread|form|links?|unit|slot|banner|notice|consent|menu|text|content|\d++))*+",
    re.I,
)
#: Names that sections of an article may have too; there, only their structure tells.
SECTION_NAMES = re.compile(r"(?:discussion|legal|related|search|social)(?:[-_]?(?:section|block|text|content|\d++))*+", re.I)
#: What an opening tag closes if it is still open, up to the next element of the second kind.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool | None:
    """Whether an element is apart from the main text; None if that depends on what it holds."""
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes:
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).strip()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return True
        if name == "role" and value.lower() in ASIDE_ROLES:
            return True
        if name in ("class", "id") and any(ASIDE_NAMES.fullmatch(word) for word in value.split()):
            if in_article and all(SECTION_NAMES.fullmatch(word) for word in value.split() if ASIDE_NAMES.fullmatch(word)):
                return None
            return not (in_article and "header" in value)
    return False


class Page:
    """The elements of a page in order of their opening tags, and its pieces of text."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.asides = ["html"], [-1], [False]
        #: (element, text); text None parts two blocks.
        self.pieces: list[tuple[int, str | None]] = []
        self.article = [False]
        #: Elements to judge by what they hold.
        self.doubtful: list[int] = []
        #: Open elements, and where among them stand those of a tag and all blocks.
        self.open, self.places, self.blocks = [0], {"html": [0]}, [0]
        at, markup = 0, _MARKUP
        while found := markup.search(source, at):
            if found[0] == "<":
                markup = _UNQUOTED_MARKUP
                continue
            if found.start() > at:
                self.pieces.append((self.open[-1], source[at : found.start()]))
            at = found.end()
            if found[2] is None:
                continue
            tag = found[2].lower()
            if found[1]:
                self._close({tag}, {"html"} if tag in BLOCKS else None)
            elif tag == "br":
                self.pieces.append((self.open[-1], " "))
            elif tag not in ("html", "body") or len(self.open) == 1:
                self._open(tag, found[3])
                if tag in RAW:
                    end = re.compile(f"</{re.escape(tag)}[^>]*(?:>|\\Z)", re.I).search(source, at)
                    at = end.end() if end else len(source)
                    self._cut(len(self.open) - 1)
            if tag in BLOCKS:
                self.pieces.append((self.open[-1], None))
            elif tag in ("td", "th"):
                self.pieces.append((self.open[-1], " "))
        self.pieces.append((self.open[-1], source[at:]))
        if self.doubtful:
            self._judge()

    def _open(self, tag: str, attributes: str) -> None:
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close({"p"}, None)
        parent = self.open[-1]
        aside = _is_aside(tag, attributes, self.article[parent])
        if aside is None:
            self.doubtful.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self.article.append(self.article[parent] or tag in ("article", "main"))
        self.asides.append(self.asides[parent] or bool(aside))
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            if tag in BLOCKS:
                self.blocks.append(len(self.open))
            self.open.append(len(self.tags) - 1)

    def _last(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def _close(self, tags: set[str], limit: set[str] | None) -> None:
        """Close the innermost of the tags unless one of the limit, or without a limit any block, is open inside it."""
        place = self._last(tags)
        if place and place >= (self.blocks[-1] if limit is None else self._last(limit)):
            self._cut(place)

    def _cut(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.tags[self.open.pop()]].pop()
        while self.blocks[-1] >= place:
            self.blocks.pop()

    def _judge(self) -> None:
        """Leave out doubtful elements that hold a form, mostly links or several entries of their own, like comments."""
        n = len(self.tags)
        chars, links, entries, in_entries, forms = ([0] * n for _ in range(5))
        for i, text in self.pieces:
            chars[i] += len(text.strip()) if text else 0
        for i in range(n - 1, 0, -1):
            parent, tag = self.parents[i], self.tags[i]
            chars[parent] += chars[i]
            links[parent] += chars[i] if tag == "a" else links[i]
            forms[parent] += forms[i] + (tag in ("form", "input", "textarea"))
            if tag in ("li", "div", "article", "blockquote"):
                entries[parent] += 1
                in_entries[parent] += chars[i]
        for i in self.doubtful:
            self.asides[i] |= forms[i] > 0 or 2 * links[i] > chars[i] or (entries[i] > 1 and 2 * in_entries[i] > chars[i])
        for i in range(1, n):
            self.asides[i] |= self.asides[self.parents[i]]


def main_element(page: Page) -> int:
    """The element that holds the main text."""
    n = len(page.tags)
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    links = [False] * n
    for i in range(1, n):
        links[i] = links[page.parents[i]] or page.tags[i] == "a"
    for i, text in page.pieces:
        if text and not page.asides[i]:
            size = len(text.strip())
            chars[i] += size
            link_chars[i] += size * links[i]
    for i in range(n - 1, 0, -1):
        if not page.asides[i]:
            parent = page.parents[i]
            chars[parent] += chars[i]
            link_chars[parent] += link_chars[i]
            tags[parent] += tags[i] + 1
            link_tags[parent] += link_tags[i] + links[i]
    all_links = link_chars[0] / max(1, chars[0])

    def density(i: int) -> float:
        if not chars[i]:
            return 0.0
        c, lc, t, lt = chars[i], max(1, link_chars[i]), max(1, tags[i]), max(1, link_tags[i])
        base = math.log(c / max(1, c - link_chars[i]) * link_chars[i] + all_links * c + math.e)
        return c / t * math.log(c / lc * t / lt + 1) / math.log(base + 1)

    densities = [density(i) for i in range(n)]
    sums, beside = [0.0] * n, [[] for _ in range(n)]
    for i in range(1, n):
        if densities[i] and not page.asides[i]:
            sums[page.parents[i]] += densities[i]
            beside[page.parents[i]].append(densities[i])
    best = max(range(n), key=sums.__getitem__)
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold = min(densities[i] for i in path)
    for inner, outer in zip(path, path[1:], strict=False):
        others = list(beside[outer])
        others.remove(densities[inner])
        if any(d >= threshold for d in others) or (page.article[inner] and page.tags[inner] not in ("article", "main")):
            best = outer
    return best


def main_text(source: str) -> str:
    """The main text of a page: its blocks in order, parted by an empty line, each with single blanks.

    Empty for a page without any. Text without markup comes back as one block.
    """
    page = Page(source)
    top = main_element(page)
    inside = [i == top for i in range(len(page.tags))]
    for i in range(top + 1, len(page.tags)):
        inside[i] = inside[page.parents[i]]
    blocks: list[list[str]] = [[]]
    for i, text in page.pieces:
        if text is None:
            blocks.append([])
        elif inside[i] and not page.asides[i]:
            blocks[-1].append(text)
    cleaned = (" ".join(html.unescape("".join(block)).split()) for block in blocks if block)
    return "\n\n".join(block for block in cleaned if block)


def extracted(source: Column) -> Column:
    """The main text of a column of HTML; empty for null."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page.decode("utf-8", "replace")) for page in pages], dtype=object)

    return texts(encoded(source))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
