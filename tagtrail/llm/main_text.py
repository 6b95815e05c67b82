"""Main content extraction: selects the slots of a page that hold its article, using the wrapper of its host."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from tagtrail.llm.html_tokens import TEXT
from tagtrail.llm.wrappers import Pattern, align, group_like_model, hash_key

# Tags, and keywords in class, id and role attributes, that conventionally mark boilerplate.
_BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header hidden masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)

# Boilerplate markers that site builders also put on the container around a whole page.
_LAYOUT_MARKERS = frozenset({"form", "sidebar", "widget"})

# Tags used for page layout rather than prose.
_CONTAINER_TAGS = frozenset(
    {
        "article",
        "center",
        "div",
        "form",
        "main",
        "section",
        "table",
        "tbody",
        "td",
        "tr",
    }
)

# A text is template text if it is identical in at least this many of a host's articles, and in at least this share of
# those with the same layout. Duplicate articles count once.
_MIN_TEMPLATE_ARTICLES = 3
_MIN_TEMPLATE_SHARE = 0.4

# Dates, times and counters differ between copies of an article. Detect them as short texts with these markers or formats.
_MAX_METADATA_CHARS = 80
_METADATA_WORDS = frozenset(
    "byline date dateline meta modified posted published time timestamp updated views".split()
)
_MONTH_PATTERN = r"\b(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)(?:r?uary|ch|il|e|y|ust|t|t?ember|ober)?\b\.?"
_METADATA_RE = re.compile(
    rf"\d[-./]\d\d?[-./]\d|\d:\d\d|{_MONTH_PATTERN} \d|\d\S{{,2}} {_MONTH_PATTERN}|\d (?:\w+ ago|views?|comments?|likes?|shares?)\b",
    re.IGNORECASE,
)

# A list with a link density above this threshold is treated as a menu.
_MENU_LINK_SHARE = 0.9

# Per-character weights for template text and for repeated records when scoring article candidates.
_TEMPLATE_WEIGHT = 0.05
_RECORD_WEIGHT = 0.25


@dataclass(eq=False)
class _Region:
    """A page node (`own`), its matching wrapper node (`known`) and its typical amount of prose (`weight`).

    `tags` holds the tags of the node and all its descendants.
    """

    own: Pattern
    known: Pattern
    children: list["_Region"]
    is_template: bool = False
    weight: float = 0
    tags: set[str] = field(default_factory=set)

    @property
    def tag(self) -> str:
        return _get_tag(self.own)

    def find(self, tag: str) -> Iterator["_Region"]:
        """Yield the regions in this subtree that have the given tag, in pre-order."""
        stack = [self]
        while stack:
            if (region := stack.pop()).tag == tag:
                yield region
            stack += reversed(region.children)


class _ContentStats(NamedTuple):
    """Character counts and tags of a subtree."""

    chars: int
    link_chars: int
    tags: set[str]

    @property
    def prose(self) -> int:
        return self.chars - self.link_chars


class _ContentStatsCache:
    """Memoizes subtree statistics of a page and its wrapper, so nested nodes are not recomputed for each ancestor."""

    def __init__(self) -> None:
        self._by_id: dict[int, _ContentStats] = {}

    def of(self, root: Pattern) -> _ContentStats:
        for node in () if id(root) in self._by_id else reversed(list(root.walk())):
            chars = node.chars
            link_chars = node.link_chars
            tags = {_get_tag(node)}
            for child_stats in (self._by_id[id(child)] for child in node.children):
                chars = chars + child_stats.chars
                link_chars = link_chars + child_stats.link_chars
                tags = tags | child_stats.tags
            self._by_id[id(node)] = _ContentStats(chars, link_chars, tags)
        return self._by_id[id(root)]


def extract_article_text(page: Pattern, wrapper: Pattern | None) -> str:
    """Return the article text in document order. Nodes missing from the wrapper are scored from the page alone."""
    article = _find_article(_score_regions(_match(page, wrapper or page)))
    headline = {text for heading in article.find("h1") for text in heading.find(TEXT)}
    body = [text for text in article.find(TEXT) if text not in headline]
    # If the whole body looks like template text, the pages are duplicates of one article, so keep it.
    content = [*headline, *([text for text in body if not text.is_template] or body)]
    return " ".join(
        text
        for _, text in sorted(entry for region in content for entry in region.own.texts)
    )


def article_fingerprint(page: Pattern) -> int:
    """Return a hash shared by copies of an article, ignoring boilerplate, dates and counters.

    For an `<article>` element, hash its headline, falling back to its first text. Without one, a heading may just be
    the site name, so hash all texts of the page.
    """
    root = _score_regions(_match(page, page))
    if article := _find_declared_article(root):
        headline = [
            text
            for heading in article.find("h1")
            for node in heading.own.walk()
            for _, text in node.texts
        ]
        return hash_key(*(headline or _get_stable_texts(article)[:1]))
    return hash_key(*_get_stable_texts(root))


def _get_stable_texts(region: _Region) -> list[str]:
    """Return a region's texts in document order, excluding dates and counters outside of headlines."""
    entries, queue = [], [region]
    for element in queue:
        queue += element.children
        tag, *words = element.own.label.split(".")
        for position, text in (
            entry for child in element.children for entry in child.own.texts
        ):
            may_be_metadata = len(text) <= _MAX_METADATA_CHARS and tag not in (
                "h1",
                "h2",
            )
            if not (
                may_be_metadata
                and (_METADATA_WORDS.intersection(words) or _METADATA_RE.search(text))
            ):
                entries.append((position, text))
    return [text for _, text in sorted(entries)]


def _get_tag(node: Pattern) -> str:
    return node.label.partition(".")[0]


def _match(page: Pattern, wrapper: Pattern) -> _Region:
    """Align a page with the wrapper and drop boilerplate, keeping only the headline of an article's own header."""
    root = _Region(page, wrapper, [])
    stats_cache = _ContentStatsCache()
    headers = []
    queue = [(root, False)]
    for region, in_article in queue:
        in_article = in_article or region.tag in ("article", "main")
        wrapper_children = region.known.children
        for wrapper_node, page_node in align(
            wrapper_children, group_like_model(region.own.children, wrapper_children)
        ):
            if not page_node:
                continue
            child = _Region(page_node, wrapper_node or page_node, [])
            if _is_boilerplate(page_node, page, stats_cache) or _is_menu(
                child.known, stats_cache
            ):
                if not (in_article and "header" in page_node.label.split(".")):
                    continue
                headers.append((region, len(region.children)))
            region.children.append(child)
            if page_node.children:
                queue.append((child, in_article))
    for region, index in reversed(headers):
        region.children[index : index + 1] = list(region.children[index].find("h1"))
    return root


def _score_regions(page: _Region) -> _Region:
    """Flag template regions and compute region weights in place.

    The number of articles with this page's layout is estimated as the highest article count among its text nodes.
    """
    n_layout_articles = max(
        (text.known.articles for text in page.find(TEXT)), default=0
    )
    min_articles = max(_MIN_TEMPLATE_ARTICLES, _MIN_TEMPLATE_SHARE * n_layout_articles)
    regions = [page]
    for region in regions:
        regions += region.children
    for region in reversed(regions):
        wrapper_node = region.known
        region.is_template = (
            region.own.digest == wrapper_node.digest
            and wrapper_node.articles >= min_articles
        )
        weight = (
            (wrapper_node.chars - wrapper_node.link_chars)
            / wrapper_node.pages
            * (_TEMPLATE_WEIGHT if region.is_template else 1)
        )
        region.weight = weight + sum(map(_effective_weight, region.children))
        region.tags = {region.tag}.union(*(child.tags for child in region.children))
    return page


def _is_boilerplate(
    node: Pattern, page: Pattern, stats_cache: _ContentStatsCache
) -> bool:
    """Return whether an element is marked as boilerplate and does not clearly contain the article."""
    tag, *words = node.label.split(".")
    markers = _BOILERPLATE_TAGS.intersection([tag]) | _BOILERPLATE_WORDS.intersection(
        words
    )
    if node.is_group or not markers:
        return False
    if tag in _BOILERPLATE_TAGS and tag not in _CONTAINER_TAGS:
        return True
    subtree_tags = stats_cache.of(node).tags
    may_be_page_container = markers <= _LAYOUT_MARKERS and not subtree_tags.isdisjoint(
        ("article", "h1")
    )
    is_page_container = (
        may_be_page_container
        and 2 * stats_cache.of(node).prose > stats_cache.of(page).prose
    )
    return not (
        is_page_container or "main" in subtree_tags or {"article", "h1"} <= subtree_tags
    )


def _is_menu(node: Pattern, stats_cache: _ContentStatsCache) -> bool:
    return (
        _get_tag(node) in ("ul", "ol")
        and stats_cache.of(node).link_chars
        > _MENU_LINK_SHARE * stats_cache.of(node).chars
    )


def _effective_weight(region: _Region) -> float:
    is_record = (
        region.known.repeated
        and region.tag in ("article", "div", "li")
        and "h1" not in region.tags
    )
    return region.weight * (_RECORD_WEIGHT if is_record else 1)


def _is_article_like(region: _Region, parent: _Region) -> bool:
    """Return whether a region has a headline, a paragraph and more prose than just a site name and tagline."""
    return {
        "h1",
        "p",
    } <= region.tags and region.weight > _TEMPLATE_WEIGHT * parent.weight


def _find_declared_article(page: _Region) -> _Region | None:
    candidates = (
        region
        for region in page.find("article")
        if "h1" in region.tags or not region.known.repeated
    )
    with_prose = (region for region in candidates if region.weight)
    return max(
        with_prose,
        key=lambda region: ("h1" in region.tags, region.weight),
        default=None,
    )


def _find_article(page: _Region) -> _Region:
    """Return the best `<article>` element, falling back to the smallest container that holds most of the prose."""
    if declared_article := _find_declared_article(page):
        return declared_article
    region = next((region for region in page.find("main") if region.weight), page)
    while containers := [
        child for child in region.children if child.tag in _CONTAINER_TAGS
    ]:
        candidates = [child for child in containers if _is_article_like(child, region)]
        best_child = max(candidates or containers, key=_effective_weight)
        if not candidates and _is_unclosed_nesting(region, best_child):
            break
        if not candidates and (
            2 * _effective_weight(best_child) <= region.weight
            or _has_headline_outside(region, best_child)
        ):
            break
        region = best_child
    return region


def _is_unclosed_nesting(region: _Region, inner: _Region) -> bool:
    """Return whether prose elements of the same kind form a nested chain, as happens when end tags are missing."""
    opening = region.own.opening
    is_chain = inner.own.opening == opening and any(
        child.own.opening == opening for child in inner.children
    )
    return is_chain and region.children[0].tag not in _CONTAINER_TAGS


def _has_headline_outside(region: _Region, inner: _Region) -> bool:
    other_headings = (
        heading
        for child in region.children
        if child is not inner
        for heading in child.find("h1")
    )
    return any(
        not text.is_template
        for heading in other_headings
        for text in heading.find(TEXT)
    )
