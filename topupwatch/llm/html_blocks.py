"""Parse HTML into text blocks and nested containers, removing boilerplate.

The parser makes a single linear-time pass and tolerates unclosed and unmatched tags. A page is
parsed again if its article is inside an element misclassified as boilerplate, such as a layout
wrapper named after its sidebar. Menus and comment sections with no identifying markup are detected
by their content and removed when their element closes.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by how the parser handles them.
_CONTAINER_TAGS = _parse_name_set("article center div main section table td")
_BOILERPLATE_TAGS = _parse_name_set(
    "aside audio button canvas datalist dialog footer form header iframe label menu nav noembed "
    "noframes noscript object search select svg template video"
)
_SUBHEADING_TAGS = _parse_name_set("h2 h3 h4 h5 h6")
_HEADING_TAGS = _SUBHEADING_TAGS | {"h1"}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _parse_name_set(
        "address aside blockquote body br caption dd details dialog dl dt fieldset figcaption figure "
        "footer form header hr li menu nav ol p pre summary th tr ul"
    )
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SIBLING_CLOSED_TAGS = _parse_name_set("a dd dt li option td th tr")
_DOCUMENT_TAGS = _parse_name_set("body head html")
_ARTICLE_TAGS = _parse_name_set("article main")
# Tags that are never classified as boilerplate by keyword.
_KEYWORD_EXEMPT_TAGS = _HEADING_TAGS | _parse_name_set("caption main th thead")
# Keywords in a class, id or role that identify ads and other boilerplate.
_AD_KEYWORDS = _parse_name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored"
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | _parse_name_set(
    "alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup related replies reply search share sharing "
    "sidebar social subscribe widget"
)

_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Ignore classes such as "has-sidebar" and "tag-social", which don't describe the element's role.
_IGNORED_CLASS_RE = re.compile(r"(?:author|category|has|is|no|tag|with)[-_]")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_COMMENTS_HEADING_RE = re.compile(
    r"(?:\d+|one|reader) (?:comments?|repl(?:y|ies))|comments \(\d+\)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHARREF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NUMERIC_SUFFIX_RE = re.compile(r"\d\w*")

_MAX_PATH_SEGMENTS = 8
# Fraction of a container's score propagated to its parent, so the parent only scores higher if it
# adds substantial text.
_SCORE_PROPAGATION_FACTOR = 0.8
_ARTICLE_BONUS = 2.0
_TITLE_BONUS = 1.4
# Boilerplate with a title and less prose than this is a masthead or a notice, not an article.
_MIN_ARTICLE_PROSE_LENGTH = 200


@dataclass(slots=True)
class Container:
    """A candidate article element, spanning the blocks from ``first`` to ``end`` (exclusive)."""

    steps: tuple[str, ...]
    parent: Container | None
    first: int
    end: int | None = None
    prose: float = 0.0
    bonus: float = 1.0
    unnamed_children: Counter = field(default_factory=Counter)

    @property
    def path(self) -> str:
        """The tag and class path to this element, with page-specific numbers masked."""
        return "/".join(self.steps)


@dataclass(slots=True)
class _BoilerplateElement:
    """An excluded element. ``certain`` is False if only keywords or form tags flagged it."""

    offset: int
    kind: str
    outer: _BoilerplateElement | None
    certain: bool
    prose: int = 0
    has_title: bool = False


class _OpenElement(NamedTuple):
    tag: str
    container: Container
    # The innermost open block-level tag and the innermost open boilerplate element.
    block: str
    furniture: _BoilerplateElement | None
    # The page's block and container counts when the element opened.
    n_blocks: int = 0
    n_containers: int = 0


class Page:
    """A parsed page, with text ``blocks`` in document order and ``containers``, root first."""

    def __init__(self, markup: str) -> None:
        self._read(markup, wrappers=())
        if not self._shows_article and (wrappers := set(self._mistaken_wrappers())):
            self._read(markup, wrappers)

    def best_container(self) -> Container:
        """Return the highest-scoring container, preferring the last one opened on ties."""
        return max(reversed(self.containers), key=lambda c: c.prose * c.bonus)

    def text_at(self, path: str) -> str | None:
        """Return the text of all containers matching ``path``, or None if there is no match."""
        matches = [container for container in self.containers if container.path == path]
        blocks, max_end = [], 0
        for container in matches:
            end = len(self.blocks) if container.end is None else container.end
            blocks += self.blocks[max(container.first, max_end) : end]
            max_end = max(max_end, end)
        return " ".join(blocks) if matches else None

    def _read(self, markup: str, wrappers: Collection[int]) -> None:
        """Reset state and parse the page, treating elements at ``wrappers`` offsets as content."""
        self.blocks: list[str] = []
        self.containers = [Container(("body",), None, 0)]
        self._wrappers = wrappers
        self._left_out: list[_BoilerplateElement] = []
        self._shows_article = False
        self._stack = [_OpenElement("", self.containers[0], "", None)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        # Indices of blocks with non-link text, and of comment section headings.
        self._prose_blocks: list[int] = []
        self._comment_headings: set[int] = set()

        position = 0
        for match in _MARKUP_RE.finditer(markup):
            if match.start() > position:
                self._text(markup[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if tag and closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes, match.start())
        self._text(markup[position:])
        self._end_block()
        for container in reversed(self.containers[1:]):
            container.parent.prose += _SCORE_PROPAGATION_FACTOR * container.prose

    def _mistaken_wrappers(self) -> Iterator[int]:
        """Yield offsets of uncertain boilerplate wrapping a title and most of the page's prose."""
        for element in reversed(self._left_out):
            if element.has_title and element.outer:
                element.outer.has_title = True
        candidates = (
            elem for elem in self._left_out if elem.has_title and not elem.certain
        )
        wrapper = max(candidates, key=lambda elem: elem.prose, default=None)
        if wrapper and wrapper.prose >= max(
            _MIN_ARTICLE_PROSE_LENGTH, sum(map(len, self.blocks))
        ):
            while wrapper:
                yield wrapper.offset
                wrapper = wrapper.outer

    def _text(self, text: str) -> None:
        if boilerplate := self._stack[-1].furniture:
            boilerplate.prose += 0 if self._open["a"] else len(text.strip())
        elif self._pieces or not text.isspace():
            self._pieces.append(_unescape_html(text) if "&" in text else text)
            self._link_length += len(text) if self._open["a"] else 0

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            # A comment section must be preceded by at least a title and a paragraph.
            is_candidate = (
                self._stack[-1].block in _SUBHEADING_TAGS
                and len(self._prose_blocks) > 1
            )
            if is_candidate and _COMMENTS_HEADING_RE.fullmatch(text):
                self._comment_headings.add(len(self.blocks))
            if len(text) > self._link_length:
                self._prose_blocks.append(len(self.blocks))
                self._stack[-1].container.prose += len(text) - self._link_length
            self.blocks.append(text)
        self._pieces, self._link_length = [], 0

    def _start_tag(self, tag: str, attributes: str, offset: int) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br" and self._stack[-1].block == "p":
                self._end_tag("p")
        if tag in _SIBLING_CLOSED_TAGS and tag in (
            self._stack[-1].block,
            self._stack[-1].tag,
        ):
            self._end_tag(tag)
        self_closing = (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        )
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS or self_closing:
            return

        parent = self._stack[-1]
        names, hidden = _parse_attributes(attributes) if attributes else ([], False)
        boilerplate = self._furniture(tag, names, hidden, offset)
        container = parent.container
        start_counts = (len(self.blocks), len(self.containers))
        if boilerplate:
            boilerplate.has_title |= tag == "h1"
        elif tag in _CONTAINER_TAGS:
            container = self._new_container(tag, names, container)
        elif tag == "h1":
            container.bonus = max(container.bonus, _TITLE_BONUS)
            # A comment count above the title is a badge, not a comment section heading.
            self._comment_headings.clear()
        self._shows_article |= tag in ("article", "h1") and not boilerplate
        block = tag if tag in _BLOCK_TAGS else parent.block
        self._stack.append(
            _OpenElement(tag, container, block, boilerplate, *start_counts)
        )
        self._open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open[tag]:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.container is not self._stack[-1].container:
                self._end_block()
                element.container.end = len(self.blocks)
            if self._is_menu(element) or self._is_comment_section(element):
                self._take_back(element)
            if element.tag == tag:
                return

    def _is_menu(self, element: _OpenElement) -> bool:
        """Return whether the element is a link-only list. Lists inside an article are content."""
        if (
            element.tag != "ul"
            or self._open["article"]
            or len(self.blocks) < element.n_blocks + 2
        ):
            return False
        return not self._prose_blocks or self._prose_blocks[-1] < element.n_blocks

    def _is_comment_section(self, element: _OpenElement) -> bool:
        return (
            element.tag in ("div", "section")
            and element.n_blocks in self._comment_headings
        )

    def _take_back(self, element: _OpenElement) -> None:
        """Discard the blocks and containers of the element that just closed."""
        self._comment_headings.difference_update(
            range(element.n_blocks, len(self.blocks))
        )
        del self._prose_blocks[bisect_left(self._prose_blocks, element.n_blocks) :]
        del self.blocks[element.n_blocks :]
        del self.containers[element.n_containers :]

    def _furniture(
        self, tag: str, names: list[str], hidden: bool, offset: int
    ) -> _BoilerplateElement | None:
        """Return the boilerplate element this tag opens or is nested in, or None for content."""
        outer = self._stack[-1].furniture
        if outer and self._stands_apart(tag, outer):
            outer = None
        kind = (
            tag
            if hidden or tag in _BOILERPLATE_TAGS
            else self._furniture_word(tag, names)
        )
        if not kind or offset in self._wrappers:
            return outer
        certain = (
            hidden
            or (tag in _BOILERPLATE_TAGS and tag != "form")
            or bool(outer and outer.certain)
        )
        self._left_out.append(_BoilerplateElement(offset, kind, outer, certain))
        return self._left_out[-1]

    def _stands_apart(self, tag: str, outer: _BoilerplateElement) -> bool:
        """Return whether an element nested in boilerplate is content, such as an article title."""
        top_level_kind = None if outer.outer else outer.kind
        if top_level_kind == "header" and tag in _HEADING_TAGS:
            return any(self._open[name] for name in _ARTICLE_TAGS)
        # Some sites wrap the whole page in a form, or in a layout that is named after its sidebar.
        return tag == "main" or (tag == "article" and top_level_kind == "form")

    def _furniture_word(self, tag: str, names: list[str]) -> str | None:
        """Return the first boilerplate keyword in ``names``, if any.

        Inline elements in code are skipped because their classes are for syntax highlighting.
        Inline elements within running text are only checked against ad keywords.
        """
        if not names or tag in _KEYWORD_EXEMPT_TAGS:
            return None
        inline = tag not in _BLOCK_TAGS
        if inline and (self._open["pre"] or self._open["code"]):
            return None
        keywords = _AD_KEYWORDS if inline and self._pieces else _BOILERPLATE_KEYWORDS
        tokens = (
            token.lower() for name in names for token in _NAME_TOKEN_RE.findall(name)
        )
        keyword = next((token for token in tokens if token in keywords), None)
        # A table header row is not a page header.
        return None if (tag, keyword) == ("tr", "header") else keyword

    def _new_container(
        self, tag: str, names: list[str], parent: Container
    ) -> Container:
        segment = ".".join(
            [
                tag,
                *sorted({_NUMERIC_SUFFIX_RE.sub("#", name.lower()) for name in names}),
            ]
        )
        if segment in ("div", "td"):
            parent.unnamed_children[tag] += 1
            segment = f"{tag}[{parent.unnamed_children[tag]}]"
        container = Container(
            (*parent.steps, segment)[-_MAX_PATH_SEGMENTS:], parent, len(self.blocks)
        )
        container.bonus = _ARTICLE_BONUS if tag in _ARTICLE_TAGS else 1.0
        self.containers.append(container)
        return container


def _unescape_html(text: str) -> str:
    """Unescape HTML entities, truncating decimal character references to eight digits.

    Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
    """
    return html.unescape(_NUMERIC_CHARREF_RE.sub(r"&#\1", text))


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role names, and whether it is hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".split()
    hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_RE.search(attrs.get("style", "").lower())
    )
    return [name for name in names if not _IGNORED_CLASS_RE.match(name)], hidden
