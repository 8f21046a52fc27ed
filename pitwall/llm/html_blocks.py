"""Parse an HTML page into leaf blocks: runs of text with no block-level tag inside."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Annotators add this attribute to the elements that contain a page's main text.
LABEL_ATTRIBUTE = "data-main-text"

# Matches a comment, declaration or tag, including one truncated at the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
# No valid code point needs this many digits, and Python rejects very long integer strings.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# These elements contain raw text rather than markup, up to their matching end tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate content or boilerplate.
_CONTENT_TAGS = frozenset({"article", "main"})
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright disclaimer
    discussion foot footer header legal login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply respond share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Class names that describe a state or topic, such as "has-sidebar", rather than the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:\S*-)?(?:has|no|with|without|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements.

    ``zone`` is ``content`` or ``furniture`` (boilerplate) when the markup indicates it, ``likely``
    when only a class name suggests content, ``lead`` in a content header, ``form`` in an otherwise
    unmarked form, and ``plain`` by default.
    """

    block: str = "body"
    ancestors: frozenset[str] = frozenset()
    zone: str = "plain"
    linked: bool = False
    unread: bool = False
    labelled: bool = False


class TextBlock(NamedTuple):
    """A block's whitespace-normalised text, context and link density."""

    text: str
    context: ElementContext
    link_share: float

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.context.block in _HEADINGS


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the visible blocks in order, tolerating unclosed, unmatched and truncated tags."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : markup.start()])
        closing, tag, attributes = markup.groups("")
        tag, position = tag.lower(), markup.end()
        self_closing = tag in _VOID_TAGS or attributes.endswith("/")
        if closing:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not self_closing:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            parser.open(tag, attributes, self_closing)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    """Accumulates text blocks while tracking the stack of open elements."""

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self._open = [("", ElementContext())]
        self._open_count: Counter[str] = Counter()
        self._pieces: list[tuple[str, ElementContext]] = []

    def open(self, tag: str, attributes: str, self_closing: bool) -> None:
        if tag == "br":
            self.add_text(" ")
        if tag in _BLOCK_TAGS and self._open_count.keys().isdisjoint(_IGNORED_TAGS):
            self.end_block()
            while (
                block := self._open[-1][1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(block)
        if not self_closing:
            parsed_attrs = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            self._open.append(
                (tag, _build_child_context(self._open[-1][1], tag, parsed_attrs))
            )
            self._open_count[tag] += 1

    def close(self, tag: str) -> None:
        closed = None if tag in self._open_count else tag
        while closed != tag:
            closed = self._open.pop()[0]
            self._open_count[closed] -= 1
            if not self._open_count[closed]:
                self._open_count.pop(closed)
        if tag in _BLOCK_TAGS and not self._open[-1][1].unread:
            self.end_block()

    def add_text(self, text: str) -> None:
        if text and not (context := self._open[-1][1]).unread:
            self._pieces.append(
                (unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)), context)
            )

    def end_block(self) -> None:
        """Flush buffered text into a block, using the context of its longest fragment."""
        fragments, self._pieces = self._pieces, []
        if fragments and (words := "".join(text for text, _ in fragments).split()):
            sizes = [len(text.strip()) for text, _ in fragments]
            link_chars = sum(
                size
                for size, (_, ctx) in zip(sizes, fragments, strict=True)
                if ctx.linked
            )
            context = fragments[sizes.index(max(sizes))][1]
            self.blocks.append(
                TextBlock(" ".join(words), context, link_chars / sum(sizes))
            )


def _build_child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str]
) -> ElementContext:
    is_block = tag in _BLOCK_TAGS
    words = set()
    hidden = False
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        words = {
            word.lower()
            for word in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", names)
            )
        }
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
    return ElementContext(
        tag if is_block else parent.block,
        parent.ancestors | {tag} if is_block else parent.ancestors,
        _classify_zone(parent.zone, tag, words),
        parent.linked or tag == "a" and "href" in attributes,
        parent.unread or hidden or tag in _IGNORED_TAGS,
        parent.labelled or LABEL_ATTRIBUTE in attributes,
    )


def _classify_zone(parent_zone: str, tag: str, words: set[str]) -> str:
    """Return an element's zone. Descendants of boilerplate are boilerplate, except for ``main``.

    A form outside the content may wrap the whole page, so its descendants can override its zone.
    """
    if tag == "main":
        return "content"
    boilerplate_markers = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    if boilerplate_markers == {"header"} and parent_zone in (
        "content",
        "likely",
        "lead",
    ):
        return "lead"
    if boilerplate_markers == {"form"} and parent_zone == "plain":
        return "form"
    if boilerplate_markers or parent_zone == "furniture":
        return "furniture"
    if tag in _CONTENT_TAGS:
        return "content"
    return (
        "likely"
        if parent_zone in ("plain", "form") and words & _CONTENT_WORDS
        else parent_zone
    )
