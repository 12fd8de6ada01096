"""Single-pass HTML parser that extracts text blocks and hashes every element subtree containing text."""

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|iframe|noscript)(?=[\s/>])
             (?: [^<>]*+(?<=[\s"']/)> | /> | .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z) )
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate long character references: eight digits already exceed the Unicode range, and int() rejects thousands.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")

# HTML tags grouped by their effect on text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer form header menu nav select svg template".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Tokens in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu menubar modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
# Classes that describe a layout or a topic, such as has-sidebar or tag-social, rather than the element itself.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:\w+-)?(?:has|with|without|no|tag|category)[-_]\S*"
)


class Block(NamedTuple):
    text: str
    in_article: bool
    link_share: float


class Subtree(NamedTuple):
    """An element's block range ``[start, end)``, with a hash of its tag path, structure and text."""

    hash: int
    start: int
    end: int


@dataclass(slots=True)
class _Element:
    tag: str
    path: int = 0
    number: int = 0
    start: int = 0
    furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    children: list[int] = field(default_factory=list)


class Page:
    """A parsed page: its text ``blocks`` in order and their ``subtrees``, excluding elements marked as boilerplate.

    Any string is accepted: unmatched end tags are ignored, and unclosed elements end with their parent or the page.
    If boilerplate removal would drop an entire article with a headline, the headline's ancestors are exempted.
    """

    def __init__(self, html: str):
        self._read(html, wrappers=set())
        if self._around_headline and not any(block.in_article for block in self.blocks):
            self._read(html, wrappers=self._around_headline)

    def _read(self, html: str, wrappers: set[int]) -> None:
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._stack, self._open = [_Element("")], {}
        self._pieces, self._linked = [], 0
        self._wrappers, self._around_headline, self._n_elements = wrappers, set(), 0
        parts = iter(_MARKUP.split(html))
        self._text(next(parts))
        for _, closing, tag, attributes, text in zip(*[parts] * 5):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            self._text(text)
        self._end_block()
        while len(self._stack) > 1:
            self._pop()

    def _text(self, text: str) -> None:
        if text and not self._stack[-1].furniture:
            self._pieces.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            self._linked += self._stack[-1].in_link * len(self._pieces[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        if tag in _VOID_TAGS or attributes.endswith("/") and tag == "svg":
            return
        self._n_elements += 1
        parent = self._stack[-1]
        attr_tokens = _extract_attribute_tokens(tag, attributes)
        if (
            tag == "h1"
            and parent.in_article
            and parent.furniture
            and not self._around_headline
        ):
            self._around_headline = {element.number for element in self._stack}
        is_main = tag in ("article", "main") or "role=main" in attr_tokens
        element = _Element(
            tag,
            parent.path,
            number=self._n_elements,
            start=len(self.blocks),
            furniture=self._n_elements not in self._wrappers
            and self._is_furniture(tag, attr_tokens),
            in_article=parent.in_article or is_main,
            in_link=parent.in_link or tag == "a",
        )
        if tag in _BLOCK_TAGS:
            element.path = xxhash.xxh3_64_intdigest(tag.encode(), parent.path)
        else:
            element.children = parent.children
        self._stack.append(element)
        self._open[tag] = self._open.get(tag, 0) + 1

    def _is_furniture(self, tag: str, attr_tokens: set[str]) -> bool:
        """Return whether an element is boilerplate. Descendants inherit this, except for the page's main content."""
        parent = self._stack[-1]
        if tag in ("html", "body", "main") or "role=main" in attr_tokens:
            return False
        if "hidden" in attr_tokens or attr_tokens & _BOILERPLATE_NAMES:
            return True
        if tag in _BOILERPLATE_TAGS and not (tag == "header" and parent.in_article):
            return True
        return parent.furniture and not (
            tag == "article" and self._open.get("form") and not self.blocks
        )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open.get(tag) and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or self._stack[-1].tag not in _BLOCK_TAGS
        ):
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        if self._stack[-1].tag in _BLOCK_TAGS:
            self._end_block()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element.tag in _BLOCK_TAGS and len(element.children) > 1:
            self._add_subtree(repr(element.children), element.path, element.start)
        elif element.tag in _BLOCK_TAGS:
            self._stack[-1].children += element.children
        return element.tag

    def _end_block(self) -> None:
        """Flush buffered text and inline elements as a leaf. An element with a single child reuses that child's hash."""
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._stack[-1].in_article, self._linked / len(text))
            )
            self._add_subtree(text, self._stack[-1].path, len(self.blocks) - 1)
        self._pieces, self._linked = [], 0

    def _add_subtree(self, content: str, path_hash: int, start: int) -> None:
        digest = xxhash.xxh3_64_intdigest(content.encode(), path_hash) >> 1
        self.subtrees.append(Subtree(digest, start, len(self.blocks)))
        self._stack[-1].children.append(digest)


def _extract_attribute_tokens(tag: str, attributes: str) -> set[str]:
    """Return the tokens in an element's class, id and role, plus ``role=<role>``, and ``hidden`` if it is not shown.

    A heading's id is ignored because it is a slug of the heading text.
    """
    tokens = set()
    for name, raw_value in _ATTRIBUTE.findall(attributes.lower()):
        value = raw_value.strip("\"'")
        if name in ("class", "role") or name == "id" and tag not in _HEADING_TAGS:
            tokens |= set(re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", value))) - {
                "hidden"
            } | {f"{name}={value}"}
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            tokens.add("hidden")
    return tokens
