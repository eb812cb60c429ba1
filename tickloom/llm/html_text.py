"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and its points propagate to its ancestors
with decreasing weight. A container's score is discounted by its link density. The article is the
highest-scoring container, together with any siblings that appear to continue it.

Pages are independent, so extraction takes a single pass with no shuffle.
"""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tickloom.session import add_package_to_worker_path

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
PROSE_TAGS = PARAGRAPH_TAGS | set("blockquote dl figure hgroup ol table ul".split())
BLOCK_TAGS = PROSE_TAGS | set(
    "article aside body center details dialog div fieldset footer form header hr html main menu "
    "nav section tbody td tfoot th thead tr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Open elements that a start tag implicitly closes, since their own end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
} | (dict.fromkeys(("td", "th"), {"td", "th"}))

# Tokens in a class, id or role that indicate boilerplate or article content, respectively.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "discussion footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply search share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_NAMES = set("article body content entry main post story text".split())
# Classes such as "has-sidebar", "tag-search" or "comments-open" do not describe the element's role.
QUALIFIER_PATTERN = re.compile(
    r"\b(?:has|no|with|without|category|tag)[-_]\S+"
    r"|(?<!\S)\S+[-_](?:open|closed|enabled|disabled|free)(?!\S)"
)
# HTMLParser raises an error on a character reference with thousands of digits.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of a paragraph's points added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# The bonus applies per article signal: a matching tag, a matching name, or containing the headline.
ARTICLE_BONUS, HEADLINE_POINTS = 25, 6
# A sibling's own paragraphs must reach both this fraction of the best score and this minimum score.
SIBLING_SHARE, SIBLING_SCORE = 0.2, 10
# A container whose link density exceeds this threshold is treated as a menu.
MENU_LINK_DENSITY = 0.5
# These tags are kept or dropped with their enclosing container or table, whatever the link density.
NON_MENU_TAGS = PARAGRAPH_TAGS | set("blockquote tbody td tfoot th thead tr".split())


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column with a ``text`` column holding each page's main text.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space. Null, empty and boilerplate-only pages produce an empty string. Malformed
    markup is parsed on a best-effort basis, with no length or depth limit. Ties go to the first
    container. Duplicate rows are preserved. An existing ``text`` column is overwritten, and all
    other columns are kept. Empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        raw = batch.cast(pa.large_binary()).fill_null(b"")
        decoded = (page.as_py().decode(errors="replace") for page in raw)
        return pa.array(map(main_text, decoded), "string")

    add_package_to_worker_path(pages.sparkSession)
    extracted = pages.withColumn("text", arrow_udf(extract_batch, "string")(html))
    return extracted if html == "text" else extracted.drop(html)


@dataclass(eq=False, slots=True)
class Element:
    """A node in the element tree. Character counts cover its subtree, excluding boilerplate."""

    tag: str
    parent: "Element | None" = field(repr=False)
    names: frozenset[str] = frozenset()
    unread: bool = False
    furniture: bool = False
    in_article: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0
    has_headline: bool = False

    @property
    def link_density(self) -> float:
        """The fraction of the element's text that is inside links."""
        return min(1.0, self.link_chars / self.chars) if self.chars else 0.0

    @property
    def score(self) -> float:
        """The content score. Higher values indicate a more likely article container."""
        signals = (self.tag in ("article", "main")) + bool(self.names & ARTICLE_NAMES)
        # A site name above a tagline is also a headline, so scale this signal by the content points.
        signals += self.has_headline * min(1, self.points / HEADLINE_POINTS)
        return self.points and (self.points + ARTICLE_BONUS * signals) * (
            1 - self.link_density
        )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = _PageParser(html)
    for element in page.elements[1:]:
        element.furniture |= element.parent.furniture
    blocks = [block for block in page.blocks if not block[0].furniture]
    _score_elements(page.elements, blocks)
    top_candidate = max(page.elements, key=lambda element: element.score)
    selected = (
        _with_siblings(_find_article_root(top_candidate), page.elements)
        if top_candidate.score
        else set()
    )
    for element in page.elements[1:]:
        is_menu = (
            element.link_density > MENU_LINK_DENSITY
            and element.tag not in NON_MENU_TAGS
        )
        if element.parent in selected and not is_menu:
            selected.add(element)
    return " ".join(
        text for block_element, text, _ in blocks if block_element in selected
    )


def _score_elements(
    elements: list[Element], blocks: list[tuple[Element, str, int]]
) -> None:
    for block_element, text, link_chars in blocks:
        block_element.chars += len(text)
        block_element.link_chars += link_chars
        points = min(len(text) / 25, 1) + text.count(",") + min(len(text) / 100, 3)
        ancestor = (
            block_element.parent
            if block_element.tag in PARAGRAPH_TAGS
            else block_element
        )
        ancestor.own_points += points
        ancestor.has_headline |= block_element.tag == "h1"
        for weight in ANCESTOR_WEIGHTS:
            ancestor.points += points * weight
            if (ancestor := ancestor.parent) is None:
                break
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _find_article_root(element: Element) -> Element:
    """Walk up past an article's sections, lists and quotes, and past wrappers that add no text."""
    while (parent := element.parent) and element.tag != "article":
        if not (
            element.in_article
            or element.tag in PROSE_TAGS
            or parent.chars == element.chars
        ):
            break
        element = parent
    return element


def _with_siblings(article_root: Element, elements: list[Element]) -> set[Element]:
    def is_continuation(sibling: Element) -> bool:
        same_markup = (sibling.tag, sibling.names) == (
            article_root.tag,
            article_root.names,
        )
        # Comment and teaser lists score highly overall but have few paragraphs of their own.
        meets_threshold = sibling.own_points >= max(
            SIBLING_SCORE, SIBLING_SHARE * article_root.score
        )
        if article_root.tag in ("article", "main"):
            return same_markup and meets_threshold
        is_section = same_markup and (
            bool(article_root.names) or article_root.tag == "section"
        )
        return sibling.link_density < 0.25 and (
            meets_threshold or is_section or sibling.tag in PROSE_TAGS
        )

    siblings = (
        element for element in elements if element.parent is article_root.parent
    )
    return {article_root, *filter(is_continuation, siblings)}


class _PageParser(HTMLParser):
    """Parse HTML into ``elements`` in document order and (element, text, link_chars) ``blocks``."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("", None)]
        self.blocks: list[tuple[Element, str, int]] = []
        # Stack of (open tag, current element). Plain inline tags do not create an element.
        self._open = [("", self.elements[0])]
        self._depths: dict[str, int] = {}
        self._has_article = False
        self._owner = self.elements[0]
        self._parts = []
        self._link_chars = 0
        # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
        self.feed(OVERLONG_CHARREF_PATTERN.sub("\ufffd", html).replace("<![", "<! ["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1][1].unread:
            self._end_block()
            self.handle_endtag("p")
            while self._open[-1][1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1][1].tag)
        elif tag == "a":
            self.handle_endtag("a")
            if not any(name == "href" for name, _ in attrs):
                return
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open.append((tag, self._element(tag, dict(attrs))))
            self._depths[tag] = self._depths.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._depths.get(tag) else tag
        while closed_tag != tag:
            closed_tag, element = self._open.pop()
            self._depths[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS and not element.unread:
                self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1][1]
        if not element.unread:
            self._owner = element
            self._parts.append(data)
            if self._depths.get("a"):
                self._link_chars += len(data.strip())

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append((self._owner, text, self._link_chars))
            self._parts, self._link_chars = [], 0

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1][1]
        names = (
            _extract_name_tokens(attributes)
            if tag not in ("html", "body")
            else frozenset()
        )
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        # A heading's id often repeats its text, so it is not a reliable boilerplate signal.
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or tag not in HEADING_TAGS
            and bool(names & BOILERPLATE_NAMES)
        )
        is_ignored = (
            is_hidden or tag in IGNORED_TAGS or is_boilerplate and tag not in BLOCK_TAGS
        )
        if parent.unread or not (is_ignored or tag in BLOCK_TAGS):
            return parent
        if (
            tag in HEADING_TAGS
            and parent.in_article
            and "header" in (parent.tag, *parent.names)
        ):
            parent = (
                parent.parent
            )  # the headline belongs to the article, unlike the byline
        in_article = parent.in_article or tag == "article"
        element = Element(tag, parent, names, is_ignored, is_boilerplate, in_article)
        self.elements.append(element)
        if tag == "main":
            self._clear_wrappers(around_article=True)
        elif tag == "h1" and not parent.furniture and not self._has_article:
            # After a headline outside boilerplate, treat later ones inside it as comment headings.
            outside_boilerplate = not any(
                open_element.furniture for _, open_element in self._open
            )
            self._has_article = outside_boilerplate and (
                in_article or bool(self._depths.get("main"))
            )
            self._clear_wrappers(around_article=in_article)
        return element

    def _clear_wrappers(self, around_article: bool) -> None:
        """Clear the boilerplate flag on open elements that wrap the whole page.

        These are forms around the headline and, with ``around_article``, any non-boilerplate tag
        around the article.
        """
        for tag, element in self._open:
            is_wrapper = tag == "form" or around_article and tag not in BOILERPLATE_TAGS
            if is_wrapper and not element.in_article:
                element.furniture = False


def _extract_name_tokens(attributes: dict[str, str | None]) -> frozenset[str]:
    if attributes.keys().isdisjoint(("class", "id", "role")):
        return frozenset()
    attr_text = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return frozenset(
        token.lower()
        for token in NAME_TOKEN_PATTERN.findall(QUALIFIER_PATTERN.sub("", attr_text))
    )
