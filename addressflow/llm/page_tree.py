"""Parse HTML into a tree of block elements with visible text blocks as leaves."""

import re
from collections import defaultdict
from enum import IntEnum
from html import unescape
from typing import NamedTuple
from zlib import crc32

from addressflow.llm.random_field import NO_PARENT

Kind = IntEnum(
    "Kind",
    "TEXT PARAGRAPH HEADING LIST TABLE CELL BOX ARTICLE MAIN HEADER FURNITURE ROOT",
    start=0,
)

# HTML block elements grouped by role. All other elements are treated as inline.
_TAGS = {
    Kind.PARAGRAPH: "p pre blockquote li dt dd figure figcaption caption summary address hr",
    Kind.HEADING: "h1 h2 h3 h4 h5 h6",
    Kind.LIST: "ul ol dl",
    Kind.TABLE: "table thead tbody tfoot tr",
    Kind.CELL: "td th",
    Kind.BOX: "div section center details hgroup",
    Kind.ARTICLE: "article",
    Kind.MAIN: "main",
    Kind.HEADER: "header",
    Kind.FURNITURE: "nav aside footer form fieldset menu dialog",
}
_KIND_BY_TAG = {tag: kind for kind, tags in _TAGS.items() for tag in tags.split()}
# Elements excluded from text extraction, and void elements, which have no end tag.
_SKIPPED_TAGS = set(
    "title script style noscript template svg iframe button select textarea".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Self-closing syntax only applies to these elements and their descendants.
_FOREIGN_TAGS = ("svg", "math")
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_ENDS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "tr": ("tr", "table"),
    "td": ("td th", "table"),
    "th": ("td th", "table"),
    "a": ("a", ""),
}
# Keywords commonly used in class names, ids and roles.
_BOILERPLATE_NAME = re.compile(
    r"\b(ads?|tags|side|foot|head|top|meta|rail|cta)\b"
    r"|(?<!with )(?<!has )(?<!no )\b(nav|menu|header|masthead|topbar|toolbar"
    r"|footer|contentinfo|sidebar|aside|complementary|widget|banner|cookie|consent|gdpr|notice"
    r"|alert|promo|sponsor|advert|adsense|adslot|comment|repl[yi]|respon[ds]e|discuss|shar[ei]"
    r"|social|related|recommend|teaser|newsletter|subscri|signup|login|search|breadcrumb|crumb"
    r"|pagination|pager|popup|modal|copyright|legal|byline)"
)
_ARTICLE_NAME = re.compile(
    r"\b(article|content|post|entry|story|main|body|text|prose)\b"
)
# Taxonomy classes describe the topic of the content, not the element's role.
_SUBJECT_CLASS = re.compile(r"(?<![\w-])(category|tag|topic)[-_][\w-]+")
# A section or heading id names a topic unless it has only boilerplate keywords and these words.
_GENERIC_SUFFIX = re.compile(
    r"(area|articles?|block|box|links|list|page|posts?|section|site|stories)\Z"
)
# Table headers and footers must not be mistaken for page headers and footers.
_TABLE_PARTS = ("thead", "tfoot", "th", "caption")
# Matches a comment, declaration or tag. Unterminated markup extends to the end of the input.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-z]))[^>]*>?"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Inside raw text elements, only the matching end tag is parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea")
}
# Decimal character references this long are out of range and can exceed the ``int`` digit limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """An element or text block. Elements with the same tag and class share a ``style`` hash."""

    parent: int
    depth: int
    kind: int
    style: int = 0
    named_furniture: bool = False
    named_article: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    is_h1: bool = False
    repeats_title: bool = False
    ends_sentence: bool = False


class _OpenElement(NamedTuple):
    tag: str
    node: int
    unread: bool


class PageTree:
    """A parsed page, with ``nodes`` in document order and each text node's content in ``blocks``.

    Accepts any input: missing end tags are inferred and unmatched ones are ignored.
    """

    def __init__(self, html: str):
        self.nodes = [Node(NO_PARENT, 0, Kind.ROOT)]
        self.blocks = []
        self._open = [_OpenElement("", 0, False)]
        self._places = defaultdict(list)
        self._pieces = []
        self._n_link_chars = 0
        self._title = ""
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position, (closing, name, attributes) = markup.end(), markup.groups()
            if closing:
                self._close_from(self._innermost(name.lower()))
            elif name:
                self._start(tag := name.lower(), attributes)
                if tag in _RAW_TEXT_ENDS and self._open[-1].tag == tag:
                    position = _RAW_TEXT_ENDS[tag].search(html, position).start()
                    self._text(html[markup.end() : position])
        self._text(html[position:])
        self._end_block()

    def _start(self, tag: str, raw_attrs: str) -> None:
        kind = _KIND_BY_TAG.get(tag)
        if tag in _IMPLIED_ENDS:
            close_index, scope_index = map(self._innermost, _IMPLIED_ENDS[tag])
            self._close_from(close_index if close_index > scope_index else 0)
        if (kind is not None or tag == "br") and not self._open[-1].unread:
            self._end_block()
        if (
            kind is not None
            and self._places["p"]
            and self._open[-1].tag not in _SKIPPED_TAGS
        ):
            self._close_from(self._innermost("p"))
        is_self_closing = raw_attrs.endswith("/") and (
            tag in _FOREIGN_TAGS or any(self._places[name] for name in _FOREIGN_TAGS)
        )
        if is_self_closing or tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attrs)}
        _, node, is_skipped = self._open[-1]
        is_skipped |= tag in _SKIPPED_TAGS or "hidden" in attrs
        is_skipped |= "style" in attrs and bool(_HIDDEN_STYLE.search(attrs["style"]))
        if kind is not None and not is_skipped:
            self.nodes.append(self._element(tag, kind, attrs))
            node = len(self.nodes) - 1
        self._places[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, node, is_skipped))

    def _text(self, raw: str) -> None:
        text = (
            unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", raw))
            if "&" in raw
            else raw
        )
        if self._open[-1].tag == "title":
            self._title = self._title or " ".join(text.split())
        elif not self._open[-1].unread:
            self._pieces.append(text)
            self._n_link_chars += len(text.strip()) if self._places["a"] else 0

    def _element(self, tag: str, kind: Kind, attrs: dict[str, str]) -> Node:
        parent = self._open[-1].node
        base_fields = parent, self.nodes[parent].depth + 1, kind
        if not attrs and tag != "section":
            return Node(*base_fields)
        names = " ".join(attrs.get(name, "") for name in ("class", "role", "itemprop"))
        words, id_words = (_name_words(name) for name in (names, attrs.get("id", "")))
        has_topic = tag == "section" or kind == Kind.HEADING
        if not has_topic or all(
            _BOILERPLATE_NAME.match(w) or _GENERIC_SUFFIX.match(w) for w in id_words
        ):
            words += id_words
        words = "" if tag in _TABLE_PARTS else " ".join(words)
        has_style = tag == "section" or "class" in attrs
        style = crc32(f"{tag} {attrs.get('class')}".encode()) if has_style else 0
        name_flags = (
            bool(pattern.search(words))
            for pattern in (_BOILERPLATE_NAME, _ARTICLE_NAME)
        )
        return Node(*base_fields, style, *name_flags)

    def _innermost(self, tags: str) -> int:
        return max(
            (self._places[tag][-1] for tag in tags.split() if self._places[tag]),
            default=0,
        )

    def _close_from(self, stack_index: int) -> None:
        """Close the open element at ``stack_index``, if any, and all its descendants."""
        if stack_index and self._open[stack_index - 1].node != self._open[-1].node:
            self._end_block()
        while 0 < stack_index < len(self._open):
            self._places[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1].node
            is_heading = self.nodes[parent].kind == Kind.HEADING
            matches_title = 3 * len(text) > len(self._title) and text in self._title
            self.blocks.append(text)
            self.nodes.append(
                Node(
                    parent,
                    self.nodes[parent].depth + 1,
                    Kind.TEXT,
                    n_chars=len(text),
                    n_link_chars=min(self._n_link_chars, len(text)),
                    is_h1=is_heading and bool(self._places["h1"]),
                    repeats_title=is_heading and matches_title,
                    ends_sentence=text[-1] in ".!?…。",
                )
            )
        self._pieces, self._n_link_chars = [], 0


def _name_words(names: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(_SUBJECT_CLASS.sub("", names))]
