"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Each line is scored by its
ratio of characters to tags, excluding link text and boilerplate. The ratios are smoothed with a Gaussian
kernel and split into a high and a low cluster. The high-ratio lines locate the content. The region is then
expanded to their enclosing element, which recovers the headings and short paragraphs at the edges of an
article that thresholding alone would drop.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.html_lines import (
    BLOCK_TAGS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Line,
    parse_html_lines,
)
from tillhouse.llm.steps import with_text_columns
from tillhouse.llm.words import sizes_to_offsets

SMOOTHING_SIGMA = 1.0
# The container is the innermost element with this fraction of the high-ratio text; the rest may be outliers.
MIN_CONTENT_FRACTION = 0.75
# A line above this link density is a menu entry, unless it is a paragraph or a heading.
MAX_LINK_DENSITY = 0.6


def with_main_text(pages_df: DataFrame) -> DataFrame:
    """Add a `text` column with the article extracted from each page's full `html`, one block per line.

    Character references are decoded, and whitespace within a block is collapsed. The text is empty if the
    page is null, empty or all boilerplate; malformed markup is parsed on a best-effort basis. Rows are
    processed independently, and any existing `text` column is replaced.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        return {
            "text": [extract_main_text(html or "") for html in html_batch.to_pylist()]
        }

    return with_text_columns(
        pages_df, extract_batch, pa.schema({"text": pa.string()}), "html"
    )


def extract_main_text(html: str) -> str:
    lines, elements = parse_html_lines(html)
    boilerplate = _find_boilerplate(lines, elements)
    is_eligible = [
        line.element not in boilerplate and not _is_menu_entry(line) for line in lines
    ]
    char_counts = (
        np.array([max(len(line.text) - line.link_chars, 0) for line in lines])
        * is_eligible
    )
    if not char_counts.any():
        return ""
    # Use a log scale so that one very long paragraph does not push typical ones into the low cluster.
    ratios = gaussian_smooth(
        np.log1p(char_counts / np.array([max(line.tags, 1) for line in lines]))
    )
    content_lengths = char_counts * (
        ratios >= min(cluster_threshold(ratios), ratios[char_counts > 0].max())
    )
    title_indices = [
        i
        for i, line in enumerate(lines)
        if is_eligible[i] and _get_block_element(line).tag == "h1"
    ]
    container = _find_container_by_title(
        lines, elements, content_lengths, title_indices
    ) or _find_container_by_content(lines, content_lengths)
    # If the container has no title, fall back to the nearest preceding one.
    title_index = max(
        (i for i in title_indices if i < container.end), default=container.first
    )
    selected_indices = sorted({title_index, *range(container.first, container.end)})
    return "\n".join(lines[i].text for i in selected_indices if is_eligible[i])


def gaussian_smooth(values: np.ndarray, sigma: float = SMOOTHING_SIGMA) -> np.ndarray:
    """Return the Gaussian-weighted moving average of `values`."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Split `values` into two minimum-variance clusters (exact 1-D 2-means) and return the upper cluster's minimum.

    A zero is appended so that a page containing only content is not split.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    lower_sums = np.cumsum(sorted_values)[:-1]
    lower_sizes = np.arange(1, len(sorted_values))
    split_scores = (
        lower_sums**2 / lower_sizes
        + (sorted_values.sum() - lower_sums) ** 2 / lower_sizes[::-1]
    )
    return float(sorted_values[split_scores.argmax() + 1])


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _get_block_element(line: Line) -> Element:
    """Return the line's element, or its parent if the whole line is one inline element such as a link or emphasis."""
    return (
        line.element
        if line.element.tag in BLOCK_TAGS
        else line.element.parent or line.element
    )


def _is_menu_entry(line: Line) -> bool:
    return line.link_chars > MAX_LINK_DENSITY * len(line.text) and _get_block_element(
        line
    ).tag not in {"p", *HEADING_TAGS}


def _find_boilerplate(lines: list[Line], elements: list[Element]) -> set[Element]:
    """Return the elements marked as boilerplate and their descendants.

    An element that wraps `main`, or wraps the title and most of the text, is exempt regardless of its name.
    Headings in an article's own header are also exempt.
    """
    char_offsets = sizes_to_offsets([len(line.text) for line in lines])
    main_ancestors, title_ancestors = (
        _find_elements_containing(elements, tag) for tag in ("main", "h1")
    )
    boilerplate = set()
    article_elements = set()
    article_header_elements = set()
    for element in elements:
        parent = element.parent
        if element.tag in ("article", "main") or parent in article_elements:
            article_elements.add(element)
        if parent in article_header_elements and element.tag in HEADING_TAGS:
            continue
        if parent in boilerplate:
            boilerplate.add(element)
            if parent in article_header_elements:
                article_header_elements.add(element)
        elif element.furniture and element not in main_ancestors:
            contains_most_text = (
                2 * (char_offsets[element.end] - char_offsets[element.first])
                > char_offsets[-1]
            )
            if element.tag == "header" or not (
                contains_most_text and element in title_ancestors
            ):
                boilerplate.add(element)
                if parent in article_elements and (
                    element.tag == "header" or element in title_ancestors
                ):
                    article_header_elements.add(element)
    return boilerplate


def _find_elements_containing(elements: list[Element], tag: str) -> set[Element]:
    """Return the elements that have a descendant with the given tag."""
    ancestors = set()
    for element in reversed(elements):
        if element.tag == tag or element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def _is_article_candidate(element: Element, lines: list[Line]) -> bool:
    """Return whether an element can be the article container. A bare line of text is treated as a paragraph."""
    if element.parent is None:
        return True
    is_single_line = (
        element.end - element.first == 1
        and _get_block_element(lines[element.first]) is element
    )
    return (
        element.tag in BLOCK_TAGS
        and element.tag not in TEXT_BLOCK_TAGS
        and element.tag != "section"
        and not is_single_line
    )


def _find_container_by_title(
    lines: list[Line],
    elements: list[Element],
    content_lengths: np.ndarray,
    title_indices: list[int],
) -> Element | None:
    """The element that a title marks as the article, even if unmarked comments elsewhere outweigh it.

    That is the `article` around the first title unless it is slight, or else the longest run of
    paragraphs if it has a title.
    """
    container_by_element = {}
    for element in elements:
        container_by_element[element] = (
            element
            if _is_article_candidate(element, lines)
            else container_by_element[element.parent]
        )
    offsets = sizes_to_offsets(content_lengths)
    chars_by_container = Counter()
    for line, char_count in zip(lines, content_lengths.tolist(), strict=True):
        chars_by_container[container_by_element[line.element]] += char_count
    largest = chars_by_container.most_common(1)[0][0]
    for element in _iter_self_and_ancestors(
        lines[title_indices[0]].element if title_indices else None
    ):
        if (
            element.tag == "article"
            and 2 * (offsets[element.end] - offsets[element.first])
            >= chars_by_container[largest]
        ):
            return element
    return (
        largest
        if any(largest.first <= i < largest.end for i in title_indices)
        else None
    )


def _find_container_by_content(
    lines: list[Line], content_lengths: np.ndarray
) -> Element:
    """Find an element containing most of the content, preferring `article`, then `main`, then the innermost candidate."""
    offsets = sizes_to_offsets(content_lengths)
    ancestors = _iter_self_and_ancestors(
        lines[np.searchsorted(offsets, offsets[-1] / 2) - 1].element
    )
    min_chars = MIN_CONTENT_FRACTION * offsets[-1]
    containers = [
        element
        for element in ancestors
        if offsets[element.end] - offsets[element.first] >= min_chars
    ]
    semantic_containers = [
        element
        for tag in ("article", "main")
        for element in containers
        if element.tag == tag
    ]
    return (
        semantic_containers[0]
        if semantic_containers
        else next(
            element for element in containers if _is_article_candidate(element, lines)
        )
    )
