"""Parse possibly malformed HTML into a tree of block elements and text nodes.

Inline markup is flattened to its text. Scripts, styles, comments and similar non-content markup are dropped.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT = "#text"

# HTML elements grouped by parsing and layout behaviour.
_HIDDEN_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|svg|select|button"
)
_BREAK_TAGS = frozenset({"br", "hr"})
_IMPLIED_TAGS = frozenset({"html", "head", "body"})
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)

# The open elements that each start tag implicitly closes. Any block start tag also closes a paragraph or heading.
_AUTO_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_AUTO_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<unshown>{_HIDDEN_TAGS_PATTERN})(?![\w-]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</(?P=unshown)\s*>|\Z))
    |(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Names like "has-sidebar" or "tag-cookies" describe an element's context or topic, not its role.
_QUALIFIER_RE = re.compile(
    r"(?<![A-Za-z])(?:has|with|without|no|category|tag)[-_][\w-]*"
)


@dataclass
class Block:
    """An element with its children, or a text node.

    An element's label is its tag, followed by the words of its class, id and role, all joined by dots.
    """

    label: str
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def parse_blocks(page: str) -> Block:
    """Return a page's root block. Unclosed elements close with their parent, and unmatched end tags are ignored."""
    root = Block("body")
    open_tags = ["body"]
    open_blocks = [root]
    text_buffer = []
    pos, link_chars, in_link, open_tag_counts = 0, 0, False, Counter()

    def flush_text() -> None:
        if text := " ".join("".join(text_buffer).split()):
            open_blocks[-1].children.append(
                Block(TEXT, text=text, link_chars=min(link_chars, len(text)))
            )
        text_buffer.clear()

    def close_element() -> str:
        open_blocks.pop()
        open_tag_counts[open_tags[-1]] -= 1
        return open_tags.pop()

    for match in _MARKUP_RE.finditer(page):
        if pos < match.start():
            text_buffer.append(_unescape_html(page[pos : match.start()]))
            link_chars += in_link * len(text_buffer[-1])
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "a":
            in_link = not match["slash"] and "href" in match["attributes"].lower()
        elif tag in _BREAK_TAGS or tag in _IMPLIED_TAGS:
            text_buffer.append(" ")
        elif tag in _BLOCK_TAGS:
            flush_text()
            link_chars = 0
            if not match["slash"]:
                while (
                    open_tags[-1] == "p"
                    or open_tags[-1] in _HEADING_TAGS
                    or open_tags[-1] in _AUTO_CLOSED_TAGS.get(tag, ())
                ):
                    close_element()
                open_blocks[-1].children.append(
                    block := Block(_build_label(tag, match["attributes"]))
                )
                open_tags.append(tag)
                open_blocks.append(block)
                open_tag_counts[tag] += 1
            elif open_tag_counts[tag]:
                while close_element() != tag:
                    pass
                in_link = False
    text_buffer.append(_unescape_html(page[pos:]))
    flush_text()
    return root


def _unescape_html(text: str) -> str:
    # Python's int() rejects strings with thousands of digits, and such numbers are not valid code points anyway.
    return html.unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text


def _build_label(tag: str, attributes: str) -> str:
    words = set()
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words.update(
                word.lower()
                for word in _NAME_WORD_RE.findall(_QUALIFIER_RE.sub("", value))
            )
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            words.add("hidden")
    return ".".join([tag, *sorted(words)])
