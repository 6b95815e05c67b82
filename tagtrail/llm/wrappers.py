"""Wrapper induction: union-free regular expressions over the tags and text nodes of a host's pages.

This follows Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web Sites"
(2001). A wrapper is initialised from one page and generalised by aligning it with the next. A text mismatch produces
a slot. On a tag mismatch, a run that repeats the adjacent run becomes a repeated group, and any other run becomes
optional. Token streams are balanced, so groups never cross element boundaries and a wrapper is a tree.
Malformed pages can nest arbitrarily deep, so trees are traversed iteratively.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import xxhash

from tagtrail.llm.html_tokens import TEXT, Block

# Maximum number of adjacent elements in a repeated group.
_MAX_GROUP_LENGTH = 4

# Sentinel digest for text that varies between pages.
_VARIABLE_DIGEST = -1

# Fields stored for each node when a wrapper is saved as per-node counts.
_COUNT_FIELDS = ("repeated", "pages", "articles", "chars", "link_chars")


@dataclass
class Pattern:
    """A wrapper tree node (an element, a group or a text node) with statistics from the pages that contain it.

    `chars` and `link_chars` are totals for the node's own text across those `pages`, and `digest` is the hash of that
    text as long as it is constant. `articles` counts the same pages, deduplicated by article.
    In a single-page pattern, `texts` holds a (position in page, text) pair for each text that the node matches.
    """

    label: str
    children: list["Pattern"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    articles: int = 1
    chars: int = 0
    link_chars: int = 0
    digest: int = 0
    texts: list[tuple[int, str]] = field(default_factory=list)

    @property
    def is_slot(self) -> bool:
        """Whether this is a text node whose content varies between pages."""
        return self.digest == _VARIABLE_DIGEST

    @property
    def is_group(self) -> bool:
        """Whether this is a group of sibling nodes rather than a single element."""
        return self.label.startswith("(")

    @property
    def opening(self) -> tuple[str, ...]:
        """The labels of this node and its first child, used to distinguish elements with the same tag."""
        return self.label, *(child.label for child in self.children[:1])

    def walk(self) -> Iterator["Pattern"]:
        """Yield this node and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def expression(self) -> str:
        """Render the pattern as a regular expression, with `#text` for constant text and `#slot` for variable text."""
        tokens, stack = [], [self]
        while stack:
            if isinstance(node := stack.pop(), str):
                tokens.append(node)
                continue
            if node.label == TEXT:
                start, end = "#slot" if node.is_slot else TEXT, ""
            else:
                start, end = ("", "") if node.is_group else (f"<{node.label}>", "</>")
            quantifier = ("", "?", "+", "*")[node.optional + 2 * node.repeated]
            tokens.append(f"({start}" if quantifier else start)
            stack += [
                f"{end}){quantifier}" if quantifier else end,
                *reversed(node.children),
            ]
        return "".join(tokens)

    def to_json(self) -> str:
        """Serialise the pattern as a flat pre-order list of nodes, omitting `texts`."""
        return json.dumps(
            [_serialize_part(node) for node in self.walk()], separators=(",", ":")
        )


def from_json(text: str) -> Pattern:
    """Deserialise a pattern written by `Pattern.to_json`."""
    stack = []
    for label, n_children, *fields in reversed(json.loads(text)):
        stack.append(Pattern(label, [stack.pop() for _ in range(n_children)], *fields))
    return stack.pop()


def build_page_pattern(root: Block) -> Pattern:
    """Build the pattern for a single page, collapsing repeats and dropping elements without text."""
    blocks, stack, converted = [], [root], []
    while stack:
        blocks.append(stack.pop())
        stack += reversed(blocks[-1].children)
    for position, block in reversed(list(enumerate(blocks))):
        if block.label == TEXT:
            texts = [(position, block.text)]
            converted.append(
                Pattern(
                    TEXT,
                    chars=len(block.text),
                    link_chars=block.link_chars,
                    texts=texts,
                )
            )
        else:
            children = [
                child
                for _ in block.children
                if (child := converted.pop()).children or child.texts
            ]
            converted.append(Pattern(block.label, _fold_repeats(children)))
    pattern = converted.pop()
    for node in pattern.walk():
        node.pages = node.articles = 1
        node.digest = (
            xxhash.xxh3_64_intdigest("\n".join(text for _, text in node.texts).encode())
            if node.texts
            else 0
        )
    return pattern


def align(
    left: list[Pattern],
    right: list[Pattern],
    by: tuple[str, ...] = ("opening", "label"),
) -> list[tuple[Pattern | None, Pattern | None]]:
    """Align two node sequences by `opening`, then the remaining gaps by `label`. Unmatched nodes pair with None."""
    if not (by and left and right):
        return [*((node, None) for node in left), *((None, node) for node in right)]
    left_keys, right_keys = (
        [getattr(node, by[0]) for node in nodes] for nodes in (left, right)
    )
    if left_keys == right_keys:
        return list(zip(left, right, strict=True))
    pairs = []
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, left_keys, right_keys
    ).get_opcodes():
        left_run = left[left_start:left_end]
        right_run = right[right_start:right_end]
        pairs += (
            zip(left_run, right_run, strict=True)
            if opcode == "equal"
            else align(left_run, right_run, by[1:])
        )
    return pairs


def generalise(wrapper: Pattern, sample: Pattern) -> None:
    """Generalise `wrapper` in place to also match everything `sample` does. Nodes of `sample` are reused, not copied."""
    stack = [(wrapper, sample)]
    while stack:
        target, source = stack.pop()
        target.optional |= source.optional
        target.repeated |= source.repeated
        target.pages += source.pages
        target.articles += source.articles
        target.chars += source.chars
        target.link_chars += source.link_chars
        target.texts += source.texts
        if target.digest != source.digest:
            target.digest = _VARIABLE_DIGEST
        target_children, source_children, target.children = (
            target.children,
            source.children,
            [],
        )
        for target_child, source_child in align(
            group_like_model(target_children, source_children),
            group_like_model(source_children, target_children),
        ):
            if target_child and source_child:
                stack.append((target_child, source_child))
            else:
                (target_child or source_child).optional = True
            target.children.append(target_child or source_child)


def group_like_model(nodes: list[Pattern], reference: list[Pattern]) -> list[Pattern]:
    """Group each run of `nodes` that matches one repetition of a group in `reference`, so that the two align."""
    group_labels = {node.label for node in reference if node.is_group}
    if not group_labels:
        return nodes
    result, start = [], 0
    while start < len(nodes):
        runs = (
            nodes[start : start + width] for width in range(_MAX_GROUP_LENGTH, 1, -1)
        )
        run = next((run for run in runs if _group_label(run) in group_labels), None)
        result.append(_make_group(run) if run else nodes[start])
        start += len(run) if run else 1
    return result


def hash_key(*values: object) -> int:
    """Hash the values to a non-negative integer that fits in a bigint."""
    return xxhash.xxh3_64_intdigest("\n".join(map(str, values)).encode()) >> 1


def count_parts(page: Pattern, host: str) -> dict[int, dict]:
    """Return a page's contribution to its host's counts, by node position key and by text content key."""
    keyed_nodes = (
        (key, node)
        for node, *keys in _iter_keyed_parts(page, host)
        for key in keys
        if key is not None
    )
    return {
        key: {name: getattr(node, name) for name in _COUNT_FIELDS}
        for key, node in keyed_nodes
    }


def build_wrapper_from_counts(
    page: Pattern, host: str, counts: dict[int, dict]
) -> Pattern:
    """Build a wrapper containing only this page's nodes, from `count_parts` summed over all the host's pages."""
    wrapper = from_json(page.to_json())
    for node, position_key, content_key in _iter_keyed_parts(wrapper, host):
        vars(node).update(counts.get(position_key, {}))
        if content_key in counts and counts[content_key]["pages"] >= node.pages:
            vars(node).update(counts[content_key])
        elif content_key is not None:
            node.digest = _VARIABLE_DIGEST
    return wrapper


def _iter_keyed_parts(
    page: Pattern, host: str
) -> Iterator[tuple[Pattern, int, int | None]]:
    """Yield (node, position key, content key) for each element and text node. Elements have a content key of None.

    The position key distinguishes siblings with the same label by their order. The content key ignores sibling order,
    so it is unaffected by optional nodes.
    """
    stack = [(page, hash_key(host), hash_key(host))]
    sibling_counts = Counter()
    while stack:
        node, position_key, path_key = stack.pop()
        if not node.is_group:
            sibling_counts[position_key, node.label] += 1
            position_key, path_key = hash_key(
                position_key, node.label, sibling_counts[position_key, node.label]
            ), hash_key(path_key, node.label)
            yield node, position_key, (
                hash_key(path_key, node.digest) if node.label == TEXT else None
            )
        stack += [(child, position_key, path_key) for child in reversed(node.children)]


def _fold_repeats(nodes: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive repetitions of a run of nodes into a repeated group, shortest runs first."""
    for width in range(1, _MAX_GROUP_LENGTH + 1):
        if len(nodes) < 2 * width:
            break
        openings = [node.opening for node in nodes]
        folded = []
        start = 0
        while start < len(nodes):
            group = _make_group(nodes[start : start + width])
            end = start + width
            while openings[end : end + width] == openings[start : start + width]:
                generalise(group, _make_group(nodes[end : end + width]))
                group.repeated, end = True, end + width
            folded.append(group if end > start + width else nodes[start])
            start = end if end > start + width else start + 1
        nodes = folded
    return nodes


def _group_label(run: list[Pattern]) -> str:
    return f"({' '.join(node.label for node in run)})"


def _make_group(run: list[Pattern]) -> Pattern:
    if len(run) == 1:
        return run[0]
    return Pattern(_group_label(run), run, pages=max(node.pages for node in run))


def _serialize_part(node: Pattern) -> list:
    counts = node.pages, node.articles, node.chars, node.link_chars
    return [
        node.label,
        len(node.children),
        node.optional,
        node.repeated,
        *counts,
        node.digest,
    ]
