"""Split an HTML page into lines of text from parser events, without building a DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by their HTML semantics.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Tags, ARIA roles and class or id tokens that identify boilerplate around the article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form label menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments consent cookie cookies copyright discussion disqus foot footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" don't identify an element's purpose.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_EMPTY_COMMENT = re.compile(r"<!---?>")
_COMMENT_END = re.compile(r"--(?:!|\s*)>")
_CDATA_SECTION = re.compile(
    r"<!\[CDATA\[(?:(?!<!\[CDATA\[).)*?\]\]>", re.DOTALL | re.IGNORECASE
)
_WELL_FORMED_TAG = re.compile(r"""<(?:[^<>=]|=\s*(?:"[^"]*"|'[^']*')|=(?!\s*["']))*>""")
_TAG_NAME = re.compile(r"<([^\s/>]+)")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block element spanning the lines ``first:end``. ``furniture`` flags it as boilerplate."""

    tag: str
    names: str
    parent: "Element | None"
    furniture: bool
    in_article: bool
    first: int
    end: int = 0


@dataclass
class Line:
    """A block's text, the tag count since the previous line, and the length of its link text."""

    text: str
    tags: int
    link_chars: int
    element: Element


def _tokenize_names(names: str) -> set[str]:
    identifying_names = (
        name for name in names.split() if not _DESCRIPTIVE_NAME.search(name)
    )
    return {
        word.lower() for name in identifying_names for word in _NAME_WORD.findall(name)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )


class LineCollector(HTMLParser):
    """HTML parser that collects text ``lines`` and block ``elements`` in document order.

    Feed it the whole page in one call: unterminated markup is treated as malformed, and parsing
    resumes after the next ``>``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", "", None, False, False, 0)]
        self._block = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._muted = self._tags = self._link_chars = 0
        # Track unterminated markup, as rescanning for each missing terminator would be quadratic.
        self._met_endless_comment = self._met_endless_tag = False

    def _after_next_bracket(self, start: int) -> int:
        pos = self.rawdata.find(">", start)
        return pos + 1 if pos >= 0 else -1

    def parse_comment(self, i: int, report: bool = True) -> int:
        if not (self._met_endless_comment or _EMPTY_COMMENT.match(self.rawdata, i)):
            if end := _COMMENT_END.search(self.rawdata, i + len("<!--")):
                return end.end()
            self._met_endless_comment = True
        return self._after_next_bracket(i)

    def parse_html_declaration(self, i: int) -> int:
        section = _CDATA_SECTION.match(self.rawdata, i)
        return section.end() if section else self._after_next_bracket(i)

    def parse_starttag(self, i: int) -> int:
        if not self._met_endless_tag or _WELL_FORMED_TAG.match(self.rawdata, i):
            if (end := super().parse_starttag(i)) >= 0:
                return end
            self._met_endless_tag = True
        if (end := self._after_next_bracket(i)) >= 0:
            self.handle_starttag(_TAG_NAME.match(self.rawdata, i)[1].lower(), [])
        return end

    def _is_furniture(self, tag: str, names: str, role: str) -> bool:
        words = _tokenize_names(names)
        if (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or words & _BOILERPLATE_WORDS
        ):
            return True
        if tag != "header" and "header" not in words:
            return False
        # An article's own header contains its title, so it is not boilerplate.
        article_words = (words | _tokenize_names(self._block.names)) & _ARTICLE_WORDS
        return not (
            article_words or self._open_counts["article"] or self._open_counts["main"]
        )

    def _end_line(self) -> None:
        if self._pieces and not self._muted:
            text = " ".join("".join(self._pieces).split())
            if text:
                link_chars = min(self._link_chars, len(text))
                self.lines.append(Line(text, self._tags, link_chars, self._block))
                self._tags = 0
            self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        tag, suppresses_text = self._open.pop()
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._block.end = len(self.lines)
            self._block = self._block.parent
        self._open_counts[tag] -= 1
        self._muted -= suppresses_text
        return tag

    def _close(self, tag: str) -> None:
        while self._close_innermost() != tag:
            pass

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while tag != "br" and (
                self._block.tag == "p"
                or tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ())
            ):
                self._close(self._block.tag)
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".strip()
        is_root = tag in ("html", "body")
        boilerplate = not is_root and self._is_furniture(
            tag, names, attributes.get("role", "")
        )
        hidden = not is_root and _is_hidden(attributes)
        suppresses_text = (
            tag in _NON_TEXT_TAGS or hidden or (boilerplate and not is_block)
        )
        self._open.append((tag, suppresses_text))
        self._open_counts[tag] += 1
        self._muted += suppresses_text
        if is_block:
            in_article = self._open_counts["article"] > 0
            self._block = Element(
                tag, names, self._block, boilerplate, in_article, len(self.lines)
            )
            self.elements.append(self._block)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_counts[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._pieces.append(data)
            if self._open_counts["a"]:
                self._link_chars += len(data)

    def close(self) -> None:
        # Discard truncated tags: the parser would emit them as text, in quadratic time for many.
        if _MARKUP_START.match(self.rawdata) and ">" not in self.rawdata:
            self.rawdata = ""
        super().close()
        while self._open:
            self._close_innermost()
        self._end_line()
        self._block.end = len(self.lines)
