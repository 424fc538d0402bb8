"""Parse a web page into lines, one per text block, each with the number of tags since the previous line."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag names, grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dt figcaption li p pre summary td th".split()
)
TEXT_GROUP_TAGS = frozenset(
    "details dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BLOCK_TAGS = (
    TEXT_TAGS
    | TEXT_GROUP_TAGS
    | BOILERPLATE_TAGS
    | set("article body center div fieldset hr html main section".split())
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role that commonly mark ads and other boilerplate.
AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS | set(
    """alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter notice notices
    pagination popup related replies reply share sharing sidebar social subscribe toolbar widget""".split()
)

# Headings that start a comments section.
COMMENTS_HEADING_PATTERN = re.compile(
    r"(readers?'? )?comments( \(\d+\))?|\d+ (comments?|repl(y|ies)|responses?)|leave a (comment|reply)",
    re.IGNORECASE,
)

# Classes with these prefixes describe the page's layout or topic, not the element itself.
MODIFIER_CLASS_PATTERN = re.compile("(category|has|no|tag|with|without)[-_]")
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
NUMERIC_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Block:
    """A block-level element. ``article`` is the nearest enclosing article or main element, possibly itself.

    ``container`` is the nearest element that groups paragraphs: a div or similar, or an enclosing table cell.
    ``first_line`` is the number of lines before the block. ``is_furniture`` marks boilerplate.
    """

    tag: str
    parent: Block | None = None
    is_furniture: bool = False
    is_prose: bool = False
    article: Block | None = None
    classes: str = ""
    first_line: int = 0
    container: Block = field(init=False)

    def __post_init__(self) -> None:
        if not self.is_prose and self.tag not in TEXT_GROUP_TAGS:
            self.container = self
        else:
            self.container = (
                self.parent
                if self.parent.tag in ("td", "th")
                else self.parent.container
            )


@dataclass(frozen=True, slots=True)
class Line:
    """A block's ``text``, the number of ``tags`` since the previous line, and its link density (``linked``)."""

    text: str
    tags: int
    linked: float
    block: Block


def read_lines(html: str) -> list[Line]:
    """Return the visible lines of a page in order. Accepts any input and infers missing end tags."""
    reader = _LineReader()
    # HTMLParser rejects some marked sections and numeric references with thousands of digits, and takes quadratic
    # time on unterminated tags and comments. These workarounds make it handle them all as browsers do.
    repaired_html = NUMERIC_REFERENCE_PATTERN.sub(
        r"&#\1", html.removeprefix("\ufeff").replace("<![", "<! [")
    )
    reader.feed(f"{repaired_html}<!-- -->")
    reader.close()
    return reader.lines


@dataclass(frozen=True, slots=True)
class _OpenElement:
    tag: str
    block: Block
    is_unread: bool = False
    is_link: bool = False


class _LineReader(HTMLParser):
    """HTML parser that builds lines while tracking a stack of open elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._stack = [_OpenElement("", Block(""))]
        self._open: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._texts: list[str] = []
        self._tags = self._linked_letters = 0
        self._has_met_content = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._stack[-1].is_unread or self._is_hidden_within_paragraph():
            while tag in IMPLICITLY_CLOSED_BY.get(self._stack[-1].block.tag, ()):
                self._close(self._stack[-1].block.tag)
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        block = (
            self._begin_block(tag, attributes)
            if tag in BLOCK_TAGS and not parent.is_unread
            else parent.block
        )
        self._tags += 1
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            is_skipped = _should_skip_element(tag, attributes)
            is_link = tag == "a" and "href" in attributes
            self._stack.append(
                _OpenElement(
                    tag,
                    block,
                    parent.is_unread or is_skipped,
                    parent.is_link or is_link,
                )
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            self._close(tag)
        elif tag == "p" and not self._stack[-1].is_unread:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_unread:
            self._texts.append(data)
            if element.is_link:
                self._linked_letters += sum(map(len, data.split()))

    def close(self) -> None:
        super().close()
        self._end_line()
        if not self._has_met_content:
            _unmark_content_wrappers(self._around_most_text())
        for block in self._blocks:
            ancestor = block.parent
            # An article's own header is boilerplate, except for its title.
            if ancestor.article and (
                block.tag == "h1"
                or (block.tag in HEADING_TAGS and ancestor.tag == "header")
            ):
                ancestor = ancestor if ancestor is ancestor.article else ancestor.parent
            block.is_furniture |= ancestor.is_furniture

    def _is_hidden_within_paragraph(self) -> bool:
        """Return whether closing the open paragraph also closes every element hiding the current text."""
        return self._stack[-1].block.tag == "p" and not any(
            self._open[tag] for tag in SKIPPED_TAGS
        )

    def _around_most_text(self) -> Block | None:
        """Return the innermost block containing an h1 and over half of the page's other non-link text."""
        text_lengths: Counter[Block] = Counter()
        blocks_with_h1 = {
            line.block
            for line in self.lines
            if line.block.tag == "h1" and not _is_comments_heading(line.text)
        }
        for line in self.lines:
            text_lengths[line.block] += (
                0
                if line.block in blocks_with_h1
                else len(line.text) * (1 - line.linked)
            )
        half_length = text_lengths.total() / 2
        for block in reversed(self._blocks):
            if block in blocks_with_h1:
                if text_lengths[block] > half_length:
                    return block
                blocks_with_h1.add(block.parent)
            text_lengths[block.parent] += text_lengths[block]
        return None

    def _begin_block(self, tag: str, attributes: dict[str, str]) -> Block:
        self._end_line()
        parent = self._stack[-1].block
        is_main = tag == "main" or attributes.get("role") == "main"
        is_boilerplate = not is_main and _is_boilerplate(tag, attributes)
        is_prose = tag in TEXT_TAGS or (parent.is_prose and tag in TEXT_GROUP_TAGS)
        block = Block(
            tag,
            parent,
            is_boilerplate,
            is_prose,
            parent.article,
            attributes.get("class", ""),
            len(self.lines),
        )
        if is_main or tag == "article":
            block.article = block
        if not self._has_met_content and (is_main or (tag == "h1" and block.article)):
            self._has_met_content = True
            _unmark_content_wrappers(block.article)
        self._blocks.append(block)
        return block

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` element and its unclosed descendants. An inline tag cannot close a block."""
        while len(self._stack) > 1:
            element = self._stack[-1]
            if element.block is not self._stack[-2].block:
                if tag not in BLOCK_TAGS:
                    return
                self._end_line()
            self._open[self._stack.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if words := "".join(self._texts).split():
            link_density = self._linked_letters / sum(map(len, words))
            text = " ".join(words)
            block = self._stack[-1].block
            if (
                block.tag in HEADING_TAGS
                and _is_later_section_heading(block)
                and _is_comments_heading(text)
            ):
                block.parent.is_furniture = True
            self.lines.append(Line(text, self._tags, link_density, block))
            self._tags = 0
        self._texts, self._linked_letters = [], 0


def _is_comments_heading(heading: str) -> bool:
    return bool(COMMENTS_HEADING_PATTERN.fullmatch(heading))


def _is_later_section_heading(heading: Block) -> bool:
    """Return whether a subheading is the first line of a div or section, but not of the page."""
    section = heading.parent
    is_section = section.tag in ("div", "section") and section is not section.article
    return (
        is_section
        and heading.tag != "h1"
        and heading.first_line == section.first_line > 0
    )


def _should_skip_element(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element has a skipped tag, is hidden or is an inline ad.

    Inline elements are only matched against ad keywords, because a ``comment`` span is usually highlighted code.
    """
    if (
        tag in SKIPPED_TAGS
        or "hidden" in attributes
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        return True
    return tag in ("ins", "span") and not AD_KEYWORDS.isdisjoint(
        _extract_name_words(attributes)
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if (
        tag in BOILERPLATE_TAGS
        or not attributes
        or tag in HEADING_TAGS
        or tag in ("html", "body")
    ):
        return tag in BOILERPLATE_TAGS
    return not BOILERPLATE_KEYWORDS.isdisjoint(_extract_name_words(attributes))


def _extract_name_words(attributes: dict[str, str]) -> list[str]:
    """Split an element's naming attributes into lowercase words. ``aria-label`` is free text, so it is not split."""
    names = " ".join(
        attributes.get(attribute, "")
        for attribute in ("class", "id", "itemprop", "role")
    ).split()
    words = (
        word
        for name in names
        if not MODIFIER_CLASS_PATTERN.match(name)
        for word in NAME_WORD_PATTERN.findall(name)
    )
    return [word.lower() for word in (*words, attributes.get("aria-label", ""))]


def _unmark_content_wrappers(block: Block | None) -> None:
    """Clear the boilerplate flag on forms and keyword-matched elements that wrap the main content."""
    while block:
        block.is_furniture = block.tag in BOILERPLATE_TAGS and block.tag != "form"
        block = block.parent
