"""Parse an HTML page into layout branches and their text blocks.

A branch is a structural element identified by its path from the root, so its name is stable across
all pages of a site. Plain paragraphs, headings and list items are treated as content of the
enclosing branch.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# HTML elements, grouped by how they are parsed and rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_FLOW_TAGS = frozenset(
    """address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol p pre
    summary table tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
_BLOCK_TAGS = _FLOW_TAGS | _CONTAINER_TAGS
_LAYOUT_TAGS_OUTSIDE_ARTICLES = frozenset("ol table td ul".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes with these prefixes describe a state or a topic, not the purpose of an element.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+>?|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LETTERS_PATTERN = re.compile("[a-z]+")


@dataclass(eq=False)
class Branch:
    """A node in the layout tree, whose ``name`` is a hash of its path.

    ``is_furniture`` (boilerplate) and ``is_article`` are derived from the markup.
    """

    name: int
    label: str
    parent: "Branch | None" = None
    is_furniture: bool = False
    is_article: bool = False
    within_article: bool = False
    children: list["Branch"] = field(default_factory=list)
    child_labels: list[str] = field(default_factory=list)

    @property
    def style(self) -> str:
        """The labels of the branch's child elements, space-separated in document order."""
        return " ".join(self.child_labels)


class Block(NamedTuple):
    branch: Branch
    text: str
    link_chars: int
    is_title: bool


class _Element(NamedTuple):
    tag: str
    block_tag: str
    branch: Branch
    hidden: bool


def digest(text: str, seed: int = 0) -> int:
    """Hash ``text`` to an integer that fits a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the alphabetic keywords in an element's class, id and role, and whether the element is hidden."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    keywords = {
        word
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in _LETTERS_PATTERN.findall(name)
    }
    return sorted(keywords), "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )


class Layout:
    """A parsed page, with ``branches`` ordered parents first and ``blocks`` in document order.

    Like a browser, the parser tolerates unclosed and stray tags. Truncated markup at the end is dropped.
    """

    def __init__(self, html: str):
        self.branches = [Branch(0, "")]
        self.blocks: list[Block] = []
        self._by_name: dict[int, Branch] = {}
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._stack = [_Element("", "", self.branches[0], False)]
        self._open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = 0

        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : match.start()])
            pos = match.end()
            closing, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            elif tag not in ("html", "head", "body"):
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].hidden:
            self._pending.append(text := unescape(text))
            if self._open["a"]:
                self._link_chars += len(text)

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                current = self._stack[-1]
                self.blocks.append(
                    Block(
                        current.branch,
                        text,
                        min(self._link_chars, len(text)),
                        current.block_tag == "h1",
                    )
                )
            self._pending, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                unclosed := self._stack[-1].block_tag
            ) == "p" or unclosed in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(unclosed)
        elif tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or (
            tag in _NON_RENDERED_TAGS and attributes.endswith("/")
        ):
            return

        parent = self._stack[-1]
        keywords, hidden = _parse_attributes(attributes) if attributes else ([], False)
        hidden = hidden or parent.hidden or tag in _NON_RENDERED_TAGS
        if tag in _BLOCK_TAGS:
            self._stack.append(
                _Element(
                    tag, tag, self._branch_for(tag, keywords, parent.branch), hidden
                )
            )
        else:
            hidden = hidden or not (
                self._open["pre"]
                or self._open["code"]
                or _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            )
            self._stack.append(_Element(tag, parent.block_tag, parent.branch, hidden))
        self._open[tag] += 1

    def _branch_for(self, tag: str, keywords: list[str], parent: Branch) -> Branch:
        if tag[1:].isdigit():
            # A heading's id repeats its text, which may legitimately mention cookies or ads.
            keywords = []
        label = ".".join([tag, *keywords])
        parent.child_labels.append(label)
        if tag in _CONTAINER_TAGS or (
            tag in _LAYOUT_TAGS_OUTSIDE_ARTICLES and not parent.within_article
        ):
            self._siblings[parent.name, label] += 1
        elif not keywords:
            return parent
        name = digest(f"{label}[{self._siblings[parent.name, label]}]", parent.name)
        if name not in self._by_name:
            is_page_header = (
                tag == "header" or "header" in keywords
            ) and not parent.within_article
            is_boilerplate = (
                tag in _BOILERPLATE_TAGS
                or is_page_header
                or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            )
            is_article = tag in ("article", "main")
            branch = Branch(
                name,
                label,
                parent,
                is_boilerplate,
                is_article,
                is_article or parent.within_article,
            )
            self._by_name[name] = branch
            self.branches.append(branch)
            parent.children.append(branch)
        return self._by_name[name]

    def _end(self, tag: str) -> None:
        if not self._open[tag]:
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
        # An inline end tag does not close block elements opened after its start tag.
        while tag in _BLOCK_TAGS or self._stack[-1].tag not in _BLOCK_TAGS:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return
