"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Article content has a high text-to-tag ratio. Each line's ratio is smoothed with a Gaussian kernel, so that
short lines are scored in context, and an optimal threshold clusters the lines into dense and sparse. The
content regions are the element with the most dense text and any elements that continue it. Within them,
headings and short paragraphs are also kept, while sparse lines of links or widgets are dropped.

Semantic markup is used where available: link text and boilerplate such as menus and ads are excluded from
the ratios, and text outside an article or main element is down-weighted.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewatch.llm.html_lines import HEADING_TAGS, Block, Line, read_lines
from tidewatch.llm.tasks import map_texts

# Weight of text outside the page's article or main element.
OUTSIDE_WEIGHT = 0.01

# Weight of dense text in the region directly below a top-level heading.
HEADLINE_WEIGHT = 5

# Minimum dense text for a region, relative to the top-scoring one, when no classes distinguish the elements.
MIN_REGION_SHARE = 0.3

# A line above this link density is treated as navigation, unless it is dense or a heading.
MAX_LINK_DENSITY = 0.8


def extract_main_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url"), sigma: float = 1.0
) -> DataFrame:
    """Return the ``keep`` columns and ``text``, the result of :func:`extract_page_text` on each full ``html``.

    Null, empty and boilerplate-only pages produce an empty string. Rows are processed independently,
    regardless of other columns or duplicates. Empty input produces empty output.
    """

    def extract_chunk(chunk: pa.Array) -> list[list[str]]:
        return [[extract_page_text(html, sigma) for html in chunk.to_pylist()]]

    return map_texts(pages, extract_chunk, "text string", keep, text="html")


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Return the content blocks in page order, separated by blank lines.

    Character references are decoded and whitespace is normalised. ``sigma`` is the smoothing width, in lines.
    """
    lines = read_lines(html)
    title = next((line for line in lines if _is_title(line.block)), None)
    lengths = _compute_weighted_lengths(lines, title.block.article if title else None)
    if not lengths.any():
        return ""
    ratios = gaussian_smooth(lengths / [max(line.tags, 1) for line in lines], sigma)
    is_dense = (lengths > 0) & (
        ratios >= min(find_cluster_threshold(ratios), ratios[lengths > 0].max())
    )

    regions = _assign_regions(lines)
    dense_indices = np.flatnonzero(is_dense).tolist()
    headlines = _find_headlines(lines, dense_indices, regions)
    scores: Counter[Block] = Counter()
    for index in dense_indices:
        scores[regions[index]] += lengths[index] * (
            HEADLINE_WEIGHT if regions[index] in headlines else 1
        )
    ((main_region, max_score),) = scores.most_common(1)
    content = {
        region
        for region in set(regions)
        if _continues_main_region(main_region, region, scores[region] / max_score)
    }
    content |= _find_adjacent_regions(
        lines,
        {index: lengths[index] for index in dense_indices},
        regions,
        content,
        headlines,
    )
    first, last = (
        agg(index for index in dense_indices if regions[index] in content)
        for agg in (min, max)
    )

    def should_keep_line(index: int) -> bool:
        is_enclosed = first < index < last
        if regions[index] in content:
            return is_dense[index] or _should_keep_sparse_line(
                lines[index], is_enclosed
            )
        return is_enclosed and is_dense[index]

    title = title or headlines.get(regions[first])
    return "\n\n".join(
        line.text
        for index, line in enumerate(lines)
        if line is title or should_keep_line(index)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    if sigma <= 0:
        return values
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def find_cluster_threshold(ratios: np.ndarray) -> float:
    """Return the lowest ratio in the upper cluster of an exact 2-means split on a log scale.

    A zero ratio is added to the lower cluster so that a content-only page is not split in two.
    """
    sorted_ratios = np.sort(np.append(ratios, 0))
    sums = np.cumsum(np.log1p(sorted_ratios))
    n_below = np.arange(1, len(sorted_ratios))
    n_above = len(sorted_ratios) - n_below
    separation = (
        n_below
        * n_above
        * ((sums[-1] - sums[:-1]) / n_above - sums[:-1] / n_below) ** 2
    )
    return sorted_ratios[separation.argmax() + 1]


def _is_title(block: Block) -> bool:
    return block.tag == "h1" and block.article is not None and not block.is_furniture


def _compute_weighted_lengths(
    lines: list[Line], main_article: Block | None
) -> np.ndarray:
    """Return each line's weighted length. Articles other than ``main_article`` are treated as teasers or comments."""
    lengths = np.array(
        [
            0 if line.block.is_furniture else len(line.text) * (1 - line.linked)
            for line in lines
        ],
        float,
    )
    if main_article and main_article.tag == "article":
        in_article = np.array(
            [line.block.article is main_article for line in lines], bool
        )
    else:
        in_article = np.array([line.block.article is not None for line in lines], bool)
    return (
        np.where(in_article, lengths, OUTSIDE_WEIGHT * lengths)
        if lengths[in_article].any()
        else lengths
    )


def _assign_regions(lines: list[Line]) -> list[Block]:
    """Return each line's region, which is selected as a unit: its article or main element, or else its container.

    A div that contains only text is treated as a paragraph of its parent.
    """
    prose_containers = {line.block.container for line in lines if line.block.is_prose}

    def get_region(block: Block) -> Block:
        is_paragraph = block.parent and block.container not in prose_containers
        return block.article or (block.parent if is_paragraph else block).container

    return [get_region(line.block) for line in lines]


def _find_headlines(
    lines: list[Line], dense_indices: list[int], regions: list[Block]
) -> dict[Block, Line]:
    """Map each region whose dense text starts within a few lines of an h1 to that heading."""
    headlines = {}
    for index, line in enumerate(lines):
        if line.block.tag == "h1" and not line.block.is_furniture and not line.linked:
            next_pos = bisect_right(dense_indices, index)
            headlines |= {
                regions[start]: line
                for start in dense_indices[next_pos : next_pos + 1]
                if start - index <= 3
            }
    return headlines


def _continues_main_region(
    main_region: Block, region: Block, score_ratio: float
) -> bool:
    """Return whether ``region`` is or continues the main region. ``score_ratio`` compares their dense text."""
    if (region.tag, region.classes) != (main_region.tag, main_region.classes):
        return False
    is_section = main_region.tag == "section" or (
        bool(main_region.classes) and not main_region.article
    )
    return score_ratio >= MIN_REGION_SHARE or (
        is_section and region.parent is main_region.parent
    )


def _find_adjacent_regions(
    lines: list[Line],
    dense_lengths: dict[int, float],
    regions: list[Block],
    content: set[Block],
    headlines: dict[Block, Line],
) -> set[Block]:
    """Return regions of any class whose dense text lies between the headline and ``content`` or continues it.

    An article or main element has explicit bounds and is not extended. Other content ends with the element
    that contains both it and its headline. Comments and teasers start with a heading or links, so a region
    after either must be longer than the text selected so far, as an article body is longer than its lead.
    """
    if any(region.article for region in content):
        return set()
    first, last = (
        agg(index for index in dense_lengths if regions[index] in content)
        for agg in (min, max)
    )
    titles = {line.block for line in headlines.values()}
    start = next(
        (index for index in range(first, -1, -1) if lines[index].block in titles), first
    )
    ancestor = _find_common_ancestor(lines[start].block, regions[last])
    containment_cache = {ancestor: True, None: False}

    def is_within_ancestor(block: Block) -> bool:
        path = []
        while block not in containment_cache:
            path.append(block)
            block = block.parent
        containment_cache.update(dict.fromkeys(path, containment_cache[block]))
        return containment_cache[block]

    region_lengths: Counter[Block] = Counter()
    for index, length in dense_lengths.items():
        region_lengths[regions[index]] += length
    selected = content | {
        regions[index] for index in dense_lengths if start < index < first
    }
    selected_length = sum(region_lengths[region] for region in selected)
    after_separator = False
    for index in range(last + 1, len(lines)):
        line, region = lines[index], regions[index]
        if not is_within_ancestor(line.block):
            break
        if line.block.is_furniture or region in selected:
            continue
        if line.linked > MAX_LINK_DENSITY or line.block.tag in HEADING_TAGS:
            after_separator = True
        elif index in dense_lengths:
            if after_separator and region_lengths[region] <= selected_length:
                break
            selected.add(region)
            selected_length = selected_length + region_lengths[region]
            after_separator = False
    return selected


def _find_common_ancestor(left: Block, right: Block) -> Block:
    """Return the lowest common ancestor of two blocks, which may be one of them."""
    ancestors = set()
    while left:
        ancestors.add(left)
        left = left.parent
    while right not in ancestors:
        right = right.parent
    return right


def _should_keep_sparse_line(line: Line, is_enclosed: bool) -> bool:
    """Return whether to keep a sparse line in a content region. ``is_enclosed`` means it is between dense lines."""
    block = line.block
    if block.is_furniture or (
        line.linked > MAX_LINK_DENSITY and block.tag not in HEADING_TAGS
    ):
        return False
    return block.is_prose or (
        not line.linked and (is_enclosed or block.article is not None)
    )
