"""Extract the main text of web pages by text-to-tag ratios (Weninger, Hsu and Han, 2010).

1. Parse the page into lines and compute each line's text-to-tag ratio. Links and anything the page
   marks as boilerplate do not count as text.
2. Smooth the ratios with a Gaussian kernel, which raises the score of short lines surrounded by
   prose and lowers that of long lines surrounded by markup.
3. Choose a per-page threshold with two-means clustering. Lines at or above it are considered dense.
4. Score each container: dense lines contribute their full text length, others only their ratio.
   Scores are boosted under the headline or page title. The best container and its matching siblings
   form the content region. All its body text is kept, including short paragraphs, but not inset boxes.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import sizes_to_offsets
from wardlight.llm.columns import column, make_text_udf
from wardlight.llm.html_lines import TEXT_BLOCK_TAGS, Element, Line, parse_lines
from wardlight.operators.partitioning import repartition_small_input

# A line is link-heavy if more than this fraction of its text is inside links.
_LINK_DENSITY_THRESHOLD = 0.6

# Score multiplier for dense text, applied again for each signal that a region is the article.
_BOOST_FACTOR = 3

# Minimum fraction of the main region's text for a classless sibling, or all boxes combined, to count as content.
_CONTENT_SHARE = 0.3

# Maximum number of lines by which a headline may precede its region.
_MAX_HEADLINE_DISTANCE = 3


def extract_main_text(
    pages: DataFrame,
    smoothing: float = 1.0,
    *,
    html_column: str = "html",
    text_column: str = "text"
) -> DataFrame:
    """Add each page's article text as ``text_column``, replacing any existing column of that name.

    Blocks are joined with a newline, character references are decoded and whitespace is collapsed to
    single spaces. ``smoothing`` is the standard deviation of the Gaussian kernel, in lines.

    Null, empty and boilerplate-only pages produce an empty string. Pages are processed independently
    and never truncated, so duplicate rows produce duplicate results. If two regions have the same
    amount of dense text, the earlier one is selected. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(html or "", smoothing) for html in batch.to_pylist()],
            pa.string(),
        )

    text = make_text_udf(extract_batch, "string")(
        F.make_valid_utf8(column(html_column))
    )
    return repartition_small_input(pages).withColumn(text_column, text)


def extract_article(html: str, smoothing: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    lines, blocks = parse_lines(html)
    is_boilerplate = _boilerplate_mask(lines, blocks)
    is_candidate = ~(is_boilerplate | _menu_mask(lines, is_boilerplate))
    if not is_candidate.any():
        return ""
    ratios = is_candidate * np.array(
        [max(len(line.text) - line.link_chars, 0) / max(line.tags, 1) for line in lines]
    )
    smoothed = np.log1p(gaussian_smooth(ratios, smoothing))
    threshold = min(two_means_threshold(smoothed), smoothed[is_candidate].max())
    is_dense = is_candidate & (smoothed >= threshold)

    line_scores = np.where(
        is_dense, [_BOOST_FACTOR * len(line.text) for line in lines], ratios
    )
    content_lines = list(
        compress(
            lines,
            is_candidate
            & _content_region_mask(lines, blocks, is_candidate, line_scores),
        )
    )
    box_chars = sum(len(line.text) for line in content_lines if _is_box(line.block))
    boxes_are_content = box_chars >= _CONTENT_SHARE * sum(
        len(line.text) for line in content_lines
    )
    content_kinds = {
        line.block.kind for line in compress(lines, is_dense) if boxes_are_content
    }
    return "\n".join(
        line.text
        for line in content_lines
        if not _is_box(line.block) or line.block.kind in content_kinds
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a normalized Gaussian kernel truncated at three standard deviations."""
    radius = int(3 * sigma)
    if not radius:
        return values
    kernel = np.exp(-0.5 * np.square(np.arange(-radius, radius + 1) / sigma))
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Split values into the two clusters that minimize squared error and return the upper cluster's minimum."""
    if len(values) == 1:
        return values[0]
    sorted_values = np.sort(values)
    lower_sizes = np.arange(1, len(sorted_values))
    between_cluster_variance = np.square(
        np.cumsum(sorted_values - sorted_values.mean())[:-1]
    ) / (lower_sizes * lower_sizes[::-1])
    return sorted_values[between_cluster_variance.argmax() + 1]


def _boilerplate_mask(lines: list[Line], blocks: list[Element]) -> np.ndarray:
    """Return a mask of boilerplate lines, exempting flagged elements that wrap the headline and most of the text.

    If the page has no headline or article outside flagged elements, other boilerplate is excluded from
    the text total, so that long comments cannot cause a short article's wrapper to be misclassified.
    """
    landmark_lines = [
        block.first_line for block in blocks if block.tag in ("h1", "main")
    ]
    landmark_lines = (
        landmark_lines
        or [block.first_line for block in blocks if block.tag in ("article", "h2")][:1]
    )
    flagged_blocks = {block for block in blocks if block.furniture}
    wrapper_candidates = {
        block
        for block in flagged_blocks
        if block.tag not in ("aside", "footer", "header", "nav")
        if bisect_left(landmark_lines, block.first_line)
        < bisect_left(landmark_lines, block.end_line)
    }
    mask = _block_line_mask(flagged_blocks, len(lines))
    if not wrapper_candidates:
        return mask

    line_lengths = np.array([len(line.text) for line in lines])
    if all(
        mask[block.first_line]
        for block in blocks
        if block.tag in ("article", "h1", "h2") and block.size
    ):
        line_lengths[
            _block_line_mask(flagged_blocks - wrapper_candidates, len(lines))
        ] = 0
    offsets = sizes_to_offsets(line_lengths)
    wrappers = {
        block
        for block in wrapper_candidates
        if 2 * (offsets[block.end_line] - offsets[block.first_line]) > offsets[-1]
    }
    return _block_line_mask(flagged_blocks - wrappers, len(lines))


def _block_line_mask(blocks: Iterable[Element], num_lines: int) -> np.ndarray:
    mask = np.zeros(num_lines, bool)
    for block in blocks:
        mask[block.first_line : block.end_line] = True
    return mask


def _menu_mask(lines: list[Line], is_boilerplate: np.ndarray) -> np.ndarray:
    """Return a mask of lines in link rows, lists or boxes, excluding headlines and single-link paragraphs in prose."""
    is_link_heavy = [
        line.block.tag != "h1"
        and line.link_chars > _LINK_DENSITY_THRESHOLD * len(line.text)
        for line in lines
    ]
    has_menu_markup = np.array(
        [line.links > 1 or line.block.tag not in TEXT_BLOCK_TAGS for line in lines],
        bool,
    )
    padded_link_mask = np.concatenate(
        [[False], np.array(is_link_heavy, bool) & ~is_boilerplate, [False]]
    )
    return padded_link_mask[1:-1] & (
        padded_link_mask[:-2] | padded_link_mask[2:] | has_menu_markup
    )


def _is_box(block: Element) -> bool:
    return block.tag == "div" and block.size == 1


def _find_containers(
    lines: list[Line], blocks: list[Element]
) -> dict[Element, Element]:
    """Map each block to its article, or else the nearest block that is not a paragraph, list or other text block."""
    containers: dict[Element, Element] = {}
    for block in blocks:
        is_one_line = block.size == 1 and lines[block.first_line].block is block
        is_text = block.tag in TEXT_BLOCK_TAGS or (
            is_one_line and block.tag not in ("", "main", "section")
        )
        containers[block] = block.article or (
            containers[block.parent.block] if is_text else block
        )
    return containers


def _content_region_mask(
    lines: list[Line],
    blocks: list[Element],
    is_candidate: np.ndarray,
    line_scores: np.ndarray,
) -> np.ndarray:
    """Return a line mask of the top-scoring container, matching siblings, the text between them and the headline."""
    containers = _find_containers(lines, blocks)
    container_scores = Counter()
    for line, score in compress(zip(lines, line_scores.tolist()), is_candidate):
        container_scores[containers[line.block]] += score
    headlines = {
        line_idx
        for line_idx, line in enumerate(lines)
        if line.block.tag == "h1" and is_candidate[line_idx]
    }
    first_excluded_line = int(np.append(is_candidate, False).argmin())

    def find_headline(region: Element) -> list[int]:
        search_range = range(
            region.first_line - _MAX_HEADLINE_DISTANCE,
            min(region.first_line + 2, region.end_line),
        )
        return sorted(headlines.intersection(search_range))[-1:]

    def score_region(region: Element) -> float:
        # A headline above all menus may be the site name, especially if at most a tagline follows it.
        first_line = region.first_line
        is_masthead = region.end_line == first_excluded_line <= 2
        num_signals = (region.tag == "article") + bool(
            find_headline(region) and not is_masthead
        )
        if region.size > 1:
            num_signals += (
                first_line in headlines and first_line > first_excluded_line
            ) + lines[first_line].is_title
        return container_scores[region] * _BOOST_FACTOR**num_signals

    main_region = max(container_scores, key=score_region)
    min_score = (
        0
        if main_region.classes or main_region.tag == "section"
        else _CONTENT_SHARE * container_scores[main_region]
    )
    start_line = (
        main_region.first_line
        if main_region.first_line == min(headlines, default=None)
        else 0
    )
    content_blocks = [
        block
        for block in blocks
        if block.parent is main_region.parent
        and block.kind == main_region.kind
        and block.first_line >= start_line
        if container_scores[block] >= min_score or block.size == main_region.size == 1
    ]
    mask = _block_line_mask(content_blocks, len(lines))
    for line_idx in range(content_blocks[0].end_line, content_blocks[-1].first_line):
        mask[line_idx] |= containers[lines[line_idx].block] is main_region.parent.block
    mask[find_headline(content_blocks[0])] = True
    return mask
