"""Parse an HTML page into a layout (a tree of block elements) and the text blocks it contains."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

# HTML tags grouped by their role in a page. Unlisted tags are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_CONTAINER_TAGS = frozenset(
    "article center details div fieldset main section table td th tr".split()
)
_ENTRY_TAGS = frozenset("article div footer header li p".split())
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_AUTO_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "caption"},
    "th": {"td", "th", "caption"},
    "tr": {"td", "th", "tr", "caption"},
}

# Words in a class, id or role that indicate boilerplate rather than article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies dialog foot "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_STATE_WORDS = frozenset("category has is no tag with".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Maximum length of a text block treated as a signature (an author name or a date).
_MAX_SIGNATURE_CHARS = 60


class LayoutNode(NamedTuple):
    """An element without its text. `label` is its tag, plus a dot and its first class or id, if any.

    `is_record` is true if the node represents a run of entries with signatures, such as comments.
    """

    label: str
    is_furniture: bool
    is_record: bool
    depth: int


# A tree flattened in preorder, so it can be serialized and read regardless of nesting depth.
Layout = list[LayoutNode]


class Block(NamedTuple):
    """A block of text, with the preorder index of the layout node that contains it."""

    node: int
    link_chars: int
    in_furniture: bool
    text: str


def read_page(html: str) -> tuple[Layout, list[Block]]:
    """Parse HTML into its layout and its text blocks in document order.

    Malformed input is accepted, and empty elements are omitted. Consecutive siblings with the same
    structure, such as an article's paragraphs, collapse into one layout node. Pages from the same
    host therefore have few distinct layouts, regardless of their length.
    """
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    builder.close()
    structure_ids: dict[tuple, int] = {}
    for element in reversed(builder.elements):
        element.summarise(structure_ids)
    return list(builder.root.layout()), list(builder.root.blocks())


@dataclass(eq=False, slots=True)
class _Element:
    """A block element in the parsed tree.

    `form` is a structure id shared by elements with the same layout. `runs` holds the first child
    of each run of matching siblings.
    """

    label: str
    is_furniture: bool = False
    content: list["_Element | tuple[int, str]"] = field(default_factory=list)
    runs: list["_Element"] = field(default_factory=list)
    is_record: bool = False
    form: int = 0
    size: int = 1
    step: int = 0
    # Lengths of the first and last text blocks, and offsets of the first and last nodes with text.
    first_chars: int = 0
    last_chars: int = 0
    first_node: int = 0
    last_node: int = 0

    def summarise(self, structure_ids: dict[tuple, int]) -> None:
        """Compute `form` and each child's preorder offset. Children must be summarised first."""
        self.content = [
            child for child in self.content if type(child) is tuple or child.content
        ]
        if not self.content:
            return
        elements = [child for child in self.content if type(child) is not tuple]
        text_node_offsets = [0] if len(elements) < len(self.content) else []
        for _, siblings in groupby(elements, _Element.likeness):
            run = list(siblings)
            for element in run:
                element.step = self.size
                text_node_offsets += (
                    self.size + element.first_node,
                    self.size + element.last_node,
                )
            run[0].is_record = len(run) > 1 and all(map(_Element.is_signed, run))
            self.runs.append(run[0])
            self.size += run[0].size
        structure = (
            self.label,
            self.is_furniture,
            *((run.form, run.is_record) for run in self.runs),
        )
        self.form = structure_ids.setdefault(structure, len(structure_ids))
        first, last = self.content[0], self.content[-1]
        self.first_chars = len(first[1]) if type(first) is tuple else first.first_chars
        self.last_chars = len(last[1]) if type(last) is tuple else last.last_chars
        self.first_node, self.last_node = min(text_node_offsets), max(text_node_offsets)

    def likeness(self) -> object:
        """Return the key used to group consecutive siblings into runs.

        Containers with no class, id or signature are identified by position, so are never grouped.
        """
        return (
            self
            if self.label in _CONTAINER_TAGS and not self.is_signed()
            else self.form
        )

    def is_signed(self) -> bool:
        """Return whether this is a multi-field entry that starts or ends with a short signature."""
        return (
            self.first_node < self.last_node
            and min(self.first_chars, self.last_chars) <= _MAX_SIGNATURE_CHARS
            and all(
                element.label.partition(".")[0] in _ENTRY_TAGS
                for element in (self, *self.runs)
            )
        )

    def layout(self) -> Iterator[LayoutNode]:
        stack = [(self, 0)]
        while stack:
            element, depth = stack.pop()
            yield LayoutNode(
                element.label, element.is_furniture, element.is_record, depth
            )
            stack += [(run, depth + 1) for run in reversed(element.runs)]

    def blocks(self) -> Iterator[Block]:
        stack = [(self, 0, False)]
        while stack:
            item, node_idx, in_boilerplate = stack.pop()
            if type(item) is tuple:
                yield Block(node_idx, item[0], in_boilerplate, item[1])
            else:
                child_state = node_idx + item.step, in_boilerplate or item.is_furniture
                stack += [(child, *child_state) for child in reversed(item.content)]


class _OpenTag(NamedTuple):
    """An open tag, the element that receives text inside it, and the innermost open block tag."""

    tag: str
    element: _Element
    block_tag: str
    unseen: bool


class _TreeBuilder(HTMLParser):
    """Builds the element tree, recovering from unclosed and unmatched tags much like a browser."""

    def __init__(self):
        super().__init__()
        self.root = _Element("body")
        self.elements = [self.root]
        self._stack = [_OpenTag("body", self.root, "body", False)]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].unseen:
                self._end_block()
            return
        is_block = tag in _BLOCK_TAGS
        while is_block and not self._stack[-1].unseen and self._is_ended_by(tag):
            self.handle_endtag(self._stack[-1].block_tag)
        _, element, block_tag, is_ignored = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_ignored = is_ignored or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if is_block and not is_ignored:
            self._end_block()
            in_article = self._open_tags["article"] + self._open_tags["main"] > 0
            is_boilerplate = _is_boilerplate(tag, attributes, in_article)
            element.content.append(
                _Element(_build_label(tag, attributes), is_boilerplate)
            )
            element = element.content[-1]
            self.elements.append(element)
        self._stack.append(
            _OpenTag(tag, element, tag if is_block else block_tag, is_ignored)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (
            tag in ("p", "br")
            and not self._open_tags[tag]
            and not self._stack[-1].unseen
        ):
            self._end_block()
        while self._open_tags[tag]:
            innermost = self._stack[-1]
            if innermost.tag in _BLOCK_TAGS and not innermost.unseen:
                self._end_block()
            self._open_tags[self._stack.pop().tag] -= 1
            if innermost.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment like browsers do; the base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _is_ended_by(self, tag: str) -> bool:
        current = self._stack[-1].block_tag
        unclosed_heading = current in HEADING_TAGS and tag in PROSE_TAGS
        return (
            current == "p"
            or current in _AUTO_CLOSED_TAGS.get(tag, ())
            or unclosed_heading
        )

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self._stack[-1].element.content.append(
                (min(self._link_chars, len(text)), text)
            )
        self._text, self._link_chars = [], 0


def _build_label(tag: str, attributes: dict[str, str]) -> str:
    """Join the tag and its first class or id, stripping the name's digits as they vary by page."""
    if attributes.get("role") in ("main", "article"):
        tag = attributes["role"]
    names = (attributes.get("class") or attributes.get("id") or "").split()
    return f"{tag}.{re.sub('[0-9]', '', names[0])}" if names else tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether the tag, class, id or role marks an element as boilerplate.

    An article's own header is exempt because it contains the headline. State modifiers such as
    `has-sidebar` are ignored.
    """
    markers = {tag} & _BOILERPLATE_TAGS
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        in_article = in_article or not _ARTICLE_WORDS.isdisjoint(words)
        if _STATE_WORDS.isdisjoint(words[:-1]):
            markers |= _BOILERPLATE_WORDS.intersection(words)
    return bool(markers - {"header"} if in_article or tag in HEADING_TAGS else markers)
