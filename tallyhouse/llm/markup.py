"""Parse HTML into a well-formed tree of block elements and text runs for wrapper induction."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT_TAG = "#text"

# Elements nested deeper than MAX_DEPTH are flattened into their ancestor, as browsers do at their own limit.
# Containers with the same tag and name as their parent are flattened earlier, leaving depth for their content.
MAX_DEPTH = 100
MAX_REPEATING_DEPTH = 70

# Tag categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    *"blockquote caption dd dl dt figcaption figure li ol p pre ul".split(),
}
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | TABLE_TAGS
    | {
        *"address article aside center details dialog div fieldset footer form".split(),
        *"header hgroup main menu nav section summary".split(),
    }
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)

# Keywords in a class, id or role that identify an ad, and the inline tags checked for them.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_ADVERT_TAGS = frozenset("ins small span".split())

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ol", "ul", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("tbody", "tfoot"), ({"tbody", "thead"}, {"table"})),
}

_TOKEN = re.compile(
    r"""<(?:
        (iframe|script|style|textarea|title)(?=[\s/>])(?![^<>]*/>).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z\d]+")
# Modifier classes such as "has-sidebar" and "tag-cookies" do not describe the element itself.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\b(?:odd|even)\b")
# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element with its children, or a text run. Elements with no text are omitted from the tree."""

    tag: str
    name: str = ""
    name_words: frozenset[str] = frozenset()
    children: list[Element] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    is_hidden: bool = False

    def runs(self) -> list[Element]:
        """Return the text runs in this element, in document order."""
        return (
            [self]
            if self.tag == TEXT_TAG
            else [run for child in self.children for run in child.runs()]
        )


class _Attributes(NamedTuple):
    name: str = ""
    name_words: frozenset[str] = frozenset()
    is_hidden: bool = False
    is_link: bool = False


def _parse_attributes(raw_attributes: str) -> _Attributes:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    names = [
        values[name] for name in ("class", "id", "role", "itemprop") if values.get(name)
    ]
    words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", " ".join(names)))
    return _Attributes(
        name=(
            _SERIAL_NUMBER.sub("", _MODIFIER_CLASS.sub("", names[0])).strip()
            if names
            else ""
        ),
        name_words=frozenset(word.lower().rstrip("0123456789") for word in words),
        is_hidden="hidden" in values
        or bool(_INVISIBLE_STYLE.search(values.get("style", ""))),
        is_link="href" in values,
    )


def _is_self_closing(raw_attributes: str) -> bool:
    return raw_attributes == "/" or raw_attributes.endswith((" /", '"/', "'/"))


def read_page(html: str) -> Element:
    """Parse HTML and return the root element. Missing end tags are inferred and unmatched ones ignored."""
    builder, pos = _TreeBuilder(), 0
    for token in _TOKEN.finditer(html):
        if token.start() > pos:
            builder.add_text(html[pos : token.start()])
        pos = token.end()
        _, slash, tag, raw_attributes = token.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), raw_attributes)
    builder.add_text(html[pos:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Element("html")]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # Tag stack for hidden content: the inline tag that hides it, then nested block and same-name tags.
        self._hiding: list[str] = []

    def add_text(self, raw_text: str) -> None:
        if not self._hiding:
            text = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            if self._in_link:
                self._link_chars += len(" ".join(text.split()))

    def start(self, tag: str, raw_attributes: str) -> None:
        attributes = (
            _parse_attributes(raw_attributes) if raw_attributes else _Attributes()
        )
        if tag in _BLOCK_TAGS:
            if self._hiding and not self._interrupts_hiding(tag):
                self._hiding.append(tag)
            else:
                self._start_block(tag, attributes)
        elif tag in ("br", "hr"):
            if not self._hiding:
                self._end_run()
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not _is_self_closing(raw_attributes)
        ):
            self._start_inline(tag, attributes)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag == "br":
            self.start(tag, "")
        if tag in _BLOCK_TAGS or tag in self._hiding[:1]:
            while self._hiding:
                if self._hiding.pop() == tag:
                    return
        if tag in _BLOCK_TAGS:
            self._end_run()
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                () if tag in TABLE_TAGS else {"td", "th"},
            )

    def finish(self) -> Element:
        self._end_run()
        while len(self._open) > 1:
            self._close_innermost()
        return self._open[0]

    def _interrupts_hiding(self, block_tag: str) -> bool:
        """Return whether ``block_tag`` closes the paragraph, item or cell containing an unclosed hidden tag."""
        parent_tag = self._open[-1].tag
        closes_item = (
            block_tag in _IMPLIED_END_TAGS
            and parent_tag in _IMPLIED_END_TAGS[block_tag][0]
            and len(self._hiding) == 1
        )
        return closes_item or parent_tag == "p" and self._hiding[0] not in _SKIPPED_TAGS

    def _start_block(self, tag: str, attributes: _Attributes) -> None:
        self._end_run()
        self._hiding.clear()
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if (
            self._open[-1].tag == "p"
            or self._open[-1].tag in HEADING_TAGS
            and tag in PROSE_TAGS
        ):
            self._close_innermost()
        block = Element(
            tag, attributes.name, attributes.name_words, is_hidden=attributes.is_hidden
        )
        parent = self._open[-1]
        repeats_parent = (tag, block.name) == (
            parent.tag,
            parent.name,
        ) and not block.is_hidden
        if len(self._open) < (MAX_REPEATING_DEPTH if repeats_parent else MAX_DEPTH):
            self._open.append(block)

    def _start_inline(self, tag: str, attributes: _Attributes) -> None:
        if self._hiding:
            hides_content = tag == self._hiding[0]
        else:
            is_advert = tag in _ADVERT_TAGS and not ADVERT_WORDS.isdisjoint(
                attributes.name_words
            )
            hides_content = tag in _SKIPPED_TAGS or attributes.is_hidden or is_advert
            if tag == "a":
                self._in_link = attributes.is_link
        if hides_content:
            self._hiding.append(tag)

    def _end_run(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._append(
                    Element(
                        TEXT_TAG,
                        text=text,
                        chars=len(text),
                        link_chars=min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _close(self, tags: frozenset | set, boundary_tags: set | tuple) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._close_innermost()
                return
            if self._open[depth].tag in boundary_tags:
                return

    def _close_innermost(self) -> None:
        element = self._open.pop()
        if element.tag not in HEADING_TAGS:
            self._in_link = False
        if (
            element.children
            and not element.is_hidden
            and element.tag not in ("noscript", "template")
        ):
            self._append(element)

    def _append(self, element: Element) -> None:
        parent = self._open[-1]
        parent.children.append(element)
        parent.chars += element.chars
        parent.link_chars += element.link_chars
