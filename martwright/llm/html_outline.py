"""Extract text blocks and subtree hashes from an HTML page in a single pass, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

# A block's semantic scope, from weakest to strongest content signal: unmarked, main region, or article.
UNMARKED, MAIN, ARTICLE = range(3)

# Elements that break the flow of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# End tag patterns for raw text elements, whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Open elements that each start tag implicitly closes. Every block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate signals: tag names, ARIA roles, and keywords in classes and ids.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Classes with these prefixes describe a state or topic rather than boilerplate, e.g. "has-sidebar" or "tag-cookies".
_DESCRIPTIVE_CLASS = re.compile(r"(?:^|\s)(?:category|has|no|tag|with|without)[-_]\S*")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"class|\bid\b|role|hidden|style|itemprop", re.IGNORECASE
)
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9][A-Za-z0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    text: str
    link_chars: int
    scope: int


class Subtree(NamedTuple):
    """A block-level element: the hash of its tags and text, the range of `blocks` it contains, and its scope."""

    digest: int
    blocks: range
    scope: int


class Outline(NamedTuple):
    """A parsed page. `furniture` lists the block ranges that the markup flags as boilerplate, such as menus and ads."""

    blocks: list[Block]
    subtrees: list[Subtree]
    furniture: list[range]


@dataclass
class _Element:
    tag: str
    first_block: int
    scope: int
    is_furniture: bool
    landmarks_before: int
    content: list[bytes] | None


def parse_outline(page: str) -> Outline:
    """Parse a page, decoding character references and collapsing whitespace (including `<br>`) within each block."""
    parser, position = _OutlineParser(), 0
    while match := _MARKUP.search(page, position):
        parser.add_text(page[position : match.start()])
        position = match.end()
        is_end, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end:
            parser.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
            position = end_match.end() if end_match else len(page)
    parser.add_text(page[position:])
    return parser.finish()


def _classify_element(tag: str, attributes: str, scope: int) -> tuple[int, bool]:
    """Return an element's scope and whether it is boilerplate. Article headers are kept, as they contain the headline."""
    attr_map = {}
    if _RELEVANT_ATTRIBUTE.search(attributes):
        attr_map = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
    if (
        tag == "article"
        or attr_map.get("role") == "article"
        or attr_map.get("itemprop") == "articleBody"
    ):
        scope = ARTICLE
    elif tag == "main" or attr_map.get("role") == "main":
        scope = max(scope, MAIN)
    signals = {tag} & _BOILERPLATE_TAGS
    if attr_map and tag not in ("html", "body", "main"):
        element_id = "" if tag in _HEADING_TAGS else attr_map.get("id", "")
        names = _DESCRIPTIVE_CLASS.sub("", attr_map.get("class", "")) + " " + element_id
        signals |= {
            word.lower() for word in _NAME_TOKEN.findall(names)
        } & _BOILERPLATE_KEYWORDS
        signals |= {attr_map.get("role")} & _BOILERPLATE_ROLES
        if "hidden" in attr_map or _HIDDEN_STYLE.search(attr_map.get("style", "")):
            signals.add("hidden")
    return scope, bool(signals - {"header"} if scope == ARTICLE else signals)


class _OutlineParser:
    """An incremental parser that tracks the stack of open elements and accumulates the outline."""

    def __init__(self):
        self.elements = [_Element("", 0, UNMARKED, False, 0, [])]
        self.containers = self.elements[:]
        self.open_tags = Counter()
        self.blocks = []
        self.subtrees = []
        self.suspects = []
        self.pieces = []
        self.link_chars = 0
        self.muted = 0
        self.landmarks = 0

    def add_text(self, text: str) -> None:
        if text and not self.muted:
            self.pieces.append(
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            if self.open_tags["a"]:
                self.link_chars += len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while self.containers[-1].tag == "p" or self.containers[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        scope, is_boilerplate = _classify_element(
            tag, attributes, self.containers[-1].scope
        )
        content = [tag.encode()] if is_block else None
        self.elements.append(
            _Element(
                tag, len(self.blocks), scope, is_boilerplate, self.landmarks, content
            )
        )
        self.open_tags[tag] += 1
        self.landmarks += tag in ("h1", "main")
        if is_block:
            self.containers.append(self.elements[-1])
        else:
            self.muted += is_boilerplate

    def end(self, tag: str) -> None:
        """Close an element and its unclosed descendants. An inline end tag never closes a block-level element."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self.open_tags[tag] and (
            tag in _BLOCK_TAGS or self.elements[-1].content is None
        ):
            if self._close() == tag:
                break

    def finish(self) -> Outline:
        """Return the outline. Wrappers with an `h1` or `main` and most of the non-link text are never boilerplate."""
        self._end_block()
        while len(self.elements) > 1:
            self._close()
        char_offsets = [0]
        for block in self.blocks:
            char_offsets.append(
                char_offsets[-1] + max(len(block.text) - block.link_chars, 0)
            )
        boilerplate = [
            blocks
            for blocks, has_landmark in self.suspects
            if not (
                has_landmark
                and 2 * (char_offsets[blocks.stop] - char_offsets[blocks.start])
                > char_offsets[-1]
            )
        ]
        return Outline(self.blocks, self.subtrees, boilerplate)

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    Block(text, self.link_chars, self.containers[-1].scope)
                )
                self.containers[-1].content.append(xxhash.xxh3_64_digest(text.encode()))
            self.pieces, self.link_chars = [], 0

    def _close(self) -> str:
        element = self.elements.pop()
        self.open_tags[element.tag] -= 1
        if element.content is None:
            self.muted -= element.is_furniture
            return element.tag
        self.containers.pop()
        if blocks := range(element.first_block, len(self.blocks)):
            digest = xxhash.xxh3_64_digest(b"".join(element.content))
            self.containers[-1].content.append(digest)
            self.subtrees.append(
                Subtree(int.from_bytes(digest, signed=True), blocks, element.scope)
            )
            if element.is_furniture:
                self.suspects.append(
                    (blocks, self.landmarks > element.landmarks_before)
                )
        return element.tag
