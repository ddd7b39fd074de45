"""Main content extraction from web pages by scoring the DOM tree.

Each paragraph is scored by length and comma count, and its score propagates to its nearest
ancestors. Container scores are then discounted by link density. The article consists of the
top-scoring container, any siblings that appear to continue it, and the prose between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import map_texts
from orderloom.llm.page_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_page,
)

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Tags and keywords that indicate article content.
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
MAX_SIBLING_LINK_DENSITY = 0.25
PROSE_TAGS = PARAGRAPH_TAGS | {"blockquote", "td"}

_SENTENCE_END = re.compile(r"""[.!?…。！？؟।][ "'’”“«»)\]」』）]*$""")


def extract_main_text(
    pages: DataFrame, html_column: str = "html", output_column: str = "text"
) -> DataFrame:
    """Add each page's article as plain text, with blocks in page order separated by blank lines.

    HTML entities are decoded and whitespace within a block is collapsed. Null pages and pages with
    no article yield an empty string. Malformed HTML is parsed as a browser would parse it, with no
    limit on length or nesting depth. Ties between containers go to the first. Rows and other
    columns pass through unchanged, except that an existing ``output_column`` is overwritten.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        texts = [
            extract_article_text(html.decode("utf-8-sig", "replace"))
            for html in html_batch.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        output_column, map_texts(F.col(html_column), extract, "string")
    )


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_page(html)
    blocks = _remove_boilerplate(elements, blocks)
    if not blocks:
        return ""
    text_chars = _compute_subtree_totals(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    link_chars = _compute_subtree_totals(
        elements, ((block.element, block.link_chars) for block in blocks)
    )
    link_density = [
        link_len / max(text_len, 1)
        for link_len, text_len in zip(link_chars, text_chars)
    ]

    base_scores = _score_elements(elements, blocks)
    scores = [
        (
            (base_score + ARTICLE_BONUS * _is_article(element)) * (1 - density)
            if base_score
            else 0
        )
        for element, base_score, density in zip(elements, base_scores, link_density)
    ]
    if max(scores) <= 0:
        return ""
    container_idx = _find_article_container(
        elements, text_chars, scores.index(max(scores))
    )
    last_text_by_element = {block.element: block.text for block in blocks}

    def is_article_sibling(idx: int) -> bool:
        element = elements[idx]
        container = elements[container_idx]
        if (
            element.parent != container.parent
            or link_density[idx] >= MAX_SIBLING_LINK_DENSITY
        ):
            return False
        if element.tag in PARAGRAPH_TAGS:
            is_title = element.tag in HEADING_TAGS and idx < container_idx
            is_sentence = not link_chars[idx] and bool(
                _SENTENCE_END.search(last_text_by_element.get(idx, ""))
            )
            return container.tag not in ARTICLE_TAGS and (
                is_title or is_sentence or text_chars[idx] > 80
            )
        matches_container = (element.tag, element.names) == (
            container.tag,
            container.names,
        )
        if container.tag in ARTICLE_TAGS and not matches_container:
            return False
        min_score = max(MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * scores[container_idx])
        return scores[idx] >= min_score or (matches_container and bool(element.names))

    article_roots = {
        container_idx,
        *(
            idx
            for idx in range(len(elements))
            if text_chars[idx] and is_article_sibling(idx)
        ),
    }
    first_idx = min(article_roots)
    last_idx = max(article_roots)
    parent_idx = elements[container_idx].parent
    is_content: list[bool] = []
    is_gap_candidate: list[bool] = []
    for idx, element in enumerate(elements):
        is_link_list = (
            element.tag in ("div", "ol", "section", "ul") and link_density[idx] > 0.75
        )
        is_nested_content = idx > 0 and is_content[element.parent] and not is_link_list
        in_gap = first_idx < idx < last_idx and (
            element.parent == parent_idx or is_gap_candidate[element.parent]
        )
        is_gap_candidate.append(in_gap and link_density[idx] < MAX_SIBLING_LINK_DENSITY)
        is_content.append(
            idx in article_roots
            or is_nested_content
            or (is_gap_candidate[idx] and element.tag in PROSE_TAGS)
        )

    def is_unwrapped_prose(block: Block) -> bool:
        return (
            block.element == parent_idx
            and block.link_chars < MAX_SIBLING_LINK_DENSITY * len(block.text)
        )

    content_indices = [
        idx for idx, block in enumerate(blocks) if is_content[block.element]
    ]
    candidate_blocks = (
        blocks[content_indices[0] : content_indices[-1] + 1] if content_indices else []
    )
    return "\n\n".join(
        block.text
        for block in candidate_blocks
        if is_content[block.element] or is_unwrapped_prose(block)
    )


def _is_article(element: Element) -> bool:
    return element.tag in ARTICLE_TAGS or not ARTICLE_NAMES.isdisjoint(element.names)


def _compute_subtree_totals(
    elements: list[Element], values: Iterable[tuple[int, int]]
) -> list[int]:
    """Sum ``(element index, value)`` pairs over each element and its descendants."""
    totals = [0] * len(elements)
    for idx, value in values:
        totals[idx] += value
    for idx in range(len(elements) - 1, 0, -1):
        totals[elements[idx].parent] += totals[idx]
    return totals


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop menus, ads and other boilerplate, except wrappers with the headline and most text."""
    text_chars = _compute_subtree_totals(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    content_markers = _compute_subtree_totals(
        elements, enumerate(element.tag in ("h1", "main") for element in elements)
    )
    in_article, is_boilerplate = [False], [False]
    for idx, element in enumerate(elements[1:], 1):
        boilerplate_hints = BOILERPLATE_NAMES & element.names | BOILERPLATE_TAGS & {
            element.tag
        }
        if boilerplate_hints == {"header"}:
            is_exempt = content_markers[idx] and in_article[element.parent]
        else:
            is_exempt = content_markers[idx] and (
                element.tag in ARTICLE_TAGS or 2 * text_chars[idx] > text_chars[0]
            )
        is_boilerplate.append(
            is_boilerplate[element.parent] or bool(boilerplate_hints and not is_exempt)
        )
        in_article.append(in_article[element.parent] or element.tag in ARTICLE_TAGS)
    return [block for block in blocks if not is_boilerplate[block.element]]


def _score_elements(elements: list[Element], blocks: list[Block]) -> list[float]:
    scores = [0.0] * len(elements)
    for block in blocks:
        comma_count = sum(map(block.text.count, ",،、，"))
        block_score = (
            min(len(block.text) / 25, 1) + comma_count + min(len(block.text) // 100, 3)
        )
        idx = block.element
        if elements[idx].tag in PARAGRAPH_TAGS:
            idx = elements[idx].parent
        for weight in ANCESTOR_WEIGHTS:
            scores[idx] += weight * block_score
            if (idx := elements[idx].parent) < 0:
                break
    return scores


def _find_article_container(
    elements: list[Element], text_chars: list[int], candidate_idx: int
) -> int:
    """Find the enclosing ``<article>``, or else ascend through lists, quotes and plain wrappers."""
    idx = candidate_idx
    while idx >= 0 and elements[idx].tag != "article":
        idx = elements[idx].parent
    if idx >= 0:
        return idx
    while candidate_idx > 0 and elements[candidate_idx].tag != "main":
        parent_idx = elements[candidate_idx].parent
        is_list_or_quote = elements[candidate_idx].tag in (
            "blockquote",
            "dl",
            "ol",
            "ul",
        )
        if not is_list_or_quote and text_chars[parent_idx] > text_chars[candidate_idx]:
            break
        candidate_idx = parent_idx
    return candidate_idx
