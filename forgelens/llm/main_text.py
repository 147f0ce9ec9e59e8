"""Extract the main text of a web page by scoring its DOM tree.

Boilerplate is removed by tag, role, class and id. Each remaining paragraph is scored on its length
and comma count, and the score propagates to its ancestors with decreasing weight. A container's
accumulated score is then discounted by its link density. The highest-scoring container is kept,
together with siblings that have a comparable score or are plain paragraphs.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from forgelens.llm.html_tree import HEADING_TAGS, TextBlock, Element, parse_html
from forgelens.llm.tasks import map_texts

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SCORE_RATIO = 0.2
CONTENT_BONUS = 2.0
MAX_LINK_DENSITY = 0.5
PARAGRAPH_CHARS = 80

# Tags, roles and class/id tokens that identify boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies copyright disqus footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_LAYOUT_WORDS = frozenset(
    "footer form header menu nav navbar navigation sidebar".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate an element's purpose.
_MODIFIER_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_].*")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{8})0*([0-9]{1,8})[0-9]*")

_PARAGRAPH_TAGS = HEADING_TAGS | frozenset("p pre li dt dd caption figcaption".split())
_TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody thead tr ul".split()
)


def extract_main_text(html: Column | str) -> Column:
    """Extract the article from a column of HTML pages, as text blocks separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    A null, empty or boilerplate-only page yields an empty string. Malformed markup is parsed on a
    best-effort basis, and pages are never truncated. Ties go to the first container. Rows are
    processed independently, so duplicate rows and other columns have no effect.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(extract_article, pages.to_pylist()), pa.string())

    return map_texts(extract_batch, "string", html)


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_html(
        _OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", html), _looks_like_boilerplate
    )
    blocks = _remove_boilerplate(elements, blocks)
    if not blocks:
        return ""
    stats = _compute_element_stats(elements, blocks)
    best = max(elements, key=lambda element: stats[element].score)
    content_roots = _include_siblings(_expand_to_article(best, stats), elements, stats)
    included = set()
    for element in elements:
        if element in content_roots or (
            element.parent in included and not _is_link_list(element, stats)
        ):
            included.add(element)
    return "\n\n".join(block.text for block in blocks if block.owner in included)


@dataclass(slots=True)
class _ElementStats:
    """Counts aggregated over an element and all its descendants, plus its content score."""

    chars: int = 0
    link_chars: int = 0
    headlines: int = 0
    mains: int = 0
    articles: int = 0
    score: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


def _compute_element_stats(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[Element, _ElementStats]:
    stats = {element: _ElementStats() for element in elements}
    for block in blocks:
        stats[block.owner].chars += len(block.text)
        stats[block.owner].link_chars += block.link_chars
        stats[block.owner].headlines += block.owner.tag == "h1"
        block_score = _points(block)
        container = (
            block.owner.parent if block.owner.tag in _PARAGRAPH_TAGS else block.owner
        )
        for weight in ANCESTOR_WEIGHTS:
            if container:
                stats[container].score += weight * block_score
                container = container.parent
    for element in reversed(elements):
        element_stats = stats[element]
        element_stats.mains += (
            element.tag == "main" or element.attributes.get("role") == "main"
        )
        element_stats.articles += element.tag == "article"
        if element_stats.score:
            element_stats.score *= (1 - element_stats.link_density) * (
                CONTENT_BONUS if _is_content(element) else 1
            )
        if element.parent:
            parent_stats = stats[element.parent]
            parent_stats.chars += element_stats.chars
            parent_stats.link_chars += element_stats.link_chars
            parent_stats.headlines += element_stats.headlines
            parent_stats.mains += element_stats.mains
            parent_stats.articles += element_stats.articles
    return stats


def _points(block: TextBlock) -> float:
    """Score a block: 1 per 25 characters (max 1), 1 per comma, and 1 per 100 characters (max 3)."""
    commas = sum(map(block.text.count, ",，、،"))
    return min(len(block.text) / 25, 1) + commas + min(len(block.text) / 100, 3)


def _get_name_tokens(element: Element) -> set[str]:
    attribute_values = (
        element.attributes.get(key) or "" for key in ("class", "id", "itemprop")
    )
    base_names = (
        _MODIFIER_PATTERN.sub("", name) for name in " ".join(attribute_values).split()
    )
    return {word.lower() for name in base_names for word in _WORD_PATTERN.findall(name)}


def _is_content(element: Element) -> bool:
    return element.tag in ("article", "main") or not _CONTENT_WORDS.isdisjoint(
        _get_name_tokens(element)
    )


def _looks_like_boilerplate(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    # A heading's id usually repeats its text, so it is not a reliable boilerplate signal.
    if not element.attributes or element.tag in ("html", "body", *HEADING_TAGS):
        return False
    has_boilerplate_token = not _BOILERPLATE_WORDS.isdisjoint(_get_name_tokens(element))
    return has_boilerplate_token or element.attributes.get("role") in _BOILERPLATE_ROLES


def _remove_boilerplate(
    elements: list[Element], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Drop blocks inside boilerplate elements, but keep the headings in an article's own header."""
    stats = _compute_element_stats(elements, blocks)
    page_stats = stats[elements[0]]
    dropped = set()
    in_article = set()
    in_article_header = set()
    for element in elements:
        element_stats = stats[element]
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        if element.parent in in_article_header:
            in_article_header.add(element)
        if element.parent in dropped:
            dropped.add(element)
        elif _looks_like_boilerplate(element) and not element_stats.mains:
            is_header = element.tag == "header" or "header" in _get_name_tokens(element)
            if is_header and (
                element in in_article
                or element_stats.headlines
                and _is_content(element)
            ):
                in_article_header.add(element)
            elif not _is_wrapper(element, element_stats, page_stats):
                dropped.add(element)
    dropped.update(
        element for element in in_article_header if element.tag not in HEADING_TAGS
    )
    return [block for block in blocks if block.owner not in dropped]


def _is_wrapper(
    element: Element, element_stats: _ElementStats, page_stats: _ElementStats
) -> bool:
    """Return whether an element that looks like boilerplate actually wraps the article."""
    has_most_text = (
        2 * (element_stats.chars - element_stats.link_chars)
        > page_stats.chars - page_stats.link_chars
    )
    if element.tag in _BOILERPLATE_TAGS - {"form"}:
        return False
    if element_stats.headlines:
        return has_most_text or _is_content(element)
    is_layout_only = _get_name_tokens(element) & _BOILERPLATE_WORDS <= _LAYOUT_WORDS
    return has_most_text and element_stats.articles > 0 and is_layout_only


def _expand_to_article(best: Element, stats: dict[Element, _ElementStats]) -> Element:
    """Expand the best container to its enclosing article if it is a section, list or only child."""
    ancestor = best
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    best = ancestor or best
    while best.parent and (
        best.tag in _TEXT_STRUCTURE_TAGS
        or stats[best.parent].chars == stats[best].chars
    ):
        stats[best.parent].score = max(stats[best.parent].score, stats[best].score)
        best = best.parent
    return best


def _include_siblings(
    best: Element, elements: list[Element], stats: dict[Element, _ElementStats]
) -> set[Element]:
    """Return the best container and its related siblings, each rated by its top subtree score."""
    max_scores = {
        element: element_stats.score for element, element_stats in stats.items()
    }
    semantic_containers = set()
    for element in reversed(elements[1:]):
        max_scores[element.parent] = max(
            max_scores[element.parent], max_scores[element]
        )
        if element.tag in ("article", "main") or element in semantic_containers:
            semantic_containers.update((element, element.parent))

    def should_include(sibling: Element) -> bool:
        sibling_stats = stats[sibling]
        if sibling_stats.link_density > MAX_LINK_DENSITY / 2:
            return False
        if (
            sibling_stats.headlines
            and not stats[best].headlines
            and sibling.number < best.number
        ):
            return True
        if best in semantic_containers:
            # The page marks its content with <article> or <main>, so siblings must use them too.
            return (
                sibling in semantic_containers
                and max_scores[sibling] >= SIBLING_SCORE_RATIO * max_scores[best]
            )
        sibling_class = sibling.attributes.get("class")
        best_class = best.attributes.get("class")
        same_tag_and_class = (
            sibling.tag == best.tag and sibling_class and sibling_class == best_class
        )
        if (
            same_tag_and_class
            or sibling.tag in _PARAGRAPH_TAGS
            or sibling.tag in _TEXT_STRUCTURE_TAGS
        ):
            return True
        return (
            sibling_stats.chars >= PARAGRAPH_CHARS
            and max_scores[sibling] >= SIBLING_SCORE_RATIO * max_scores[best]
        )

    if not max_scores[best]:
        return set()
    return {
        best,
        *(e for e in elements[1:] if e.parent is best.parent and should_include(e)),
    }


def _is_link_list(element: Element, stats: dict[Element, _ElementStats]) -> bool:
    is_text = element.tag in _PARAGRAPH_TAGS or element.tag in ("td", "th", "tr")
    element_stats = stats[element]
    return (
        not is_text
        and not element_stats.headlines
        and element_stats.link_density > MAX_LINK_DENSITY
    )
