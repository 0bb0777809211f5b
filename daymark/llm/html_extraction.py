"""Extract the main text of web pages using the line-block distribution algorithm.

With its markup stripped, a page is a sequence of mostly blank or short lines. Summing line lengths over a sliding
window gives a text density curve, which splits into *dense regions* wherever it drops to zero. The article consists
of the peak region with the most weighted text, plus the surrounding regions identified as further sections of it.
Text is extracted from the start of the first of these regions to the end of the last.

Element names only affect how lines are weighted in the curve. An element containing the article is therefore never
removed because of its name, whereas link lists and named boilerplate *inside* the extracted range are dropped.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daymark.llm.markup import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    strip_markup,
)
from daymark.llm.rows import apply_row_udf


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for line-block extraction, where a block is a sliding window of ``lines`` lines.

    A block counts as a peak if its length reaches both ``surge_chars`` and ``surge_share`` of the page's longest
    block. The longest block always counts, so very short articles are still found.
    """

    lines: int = 3
    surge_chars: int = 120
    surge_share: float = 0.3
    # Length multipliers for lines in a declared article, in the headline's container, and in boilerplate.
    declared_weight: float = 2.0
    headline_weight: float = 4.0
    furniture_weight: float = 0.1
    # Link density at which a line counts as navigation, unless it is a heading or a single link among other text.
    menu_link_share: float = 0.75


class DenseRegion(NamedTuple):
    """A range of ``lines`` with non-zero text density, and the ``peak`` block length within it."""

    lines: range
    peak: float


def find_dense_regions(
    lengths: Sequence[float], blocks: LineBlockConfig = LineBlockConfig()
) -> Iterator[DenseRegion]:
    """Yield the dense regions for the given line lengths, each including its heading and short opening lines."""
    start, peak = None, 0
    for index in range(len(lengths) + 1):
        if density := sum(lengths[index : index + blocks.lines]):
            start = index if start is None and lengths[index] else start
            peak = max(peak, density)
        elif start is not None:
            yield DenseRegion(range(start, index), peak)
            start, peak = None, 0


def filter_peak_regions(
    regions: Sequence[DenseRegion], blocks: LineBlockConfig = LineBlockConfig()
) -> list[DenseRegion]:
    """Return the regions whose peak reaches the configured thresholds or is the highest on the page."""
    max_peak = max((region.peak for region in regions), default=0)
    return [
        region
        for region in regions
        if region.peak
        >= min(max_peak, max(blocks.surge_chars, blocks.surge_share * max_peak))
    ]


def _text_lengths(lines: Sequence[Line], blocks: LineBlockConfig) -> list[int]:
    """Return the length of each line, or 0 for navigation lines."""
    link_flags = [
        line.link_share >= blocks.menu_link_share
        and line.element.tag not in HEADING_TAGS
        for line in lines
    ]
    flagged_lines = zip(
        lines, link_flags, [False, *link_flags], [*link_flags[1:], False]
    )
    return [
        (
            0
            if is_link
            and (
                prev_is_link
                or next_is_link
                or line.n_links > 1
                or line.element.tag == "li"
            )
            else len(line.text)
        )
        for line, is_link, prev_is_link, next_is_link in flagged_lines
    ]


def _line_weights(
    lines: Sequence[Line], lengths: Sequence[int], blocks: LineBlockConfig
) -> list[float]:
    """Return each line's weight. The penalty for a boilerplate name shrinks as the element's share of text grows."""
    prefix_sums = [0]
    for length in lengths:
        prefix_sums.append(prefix_sums[-1] + length)

    def get_boilerplate_weight(boilerplate: Element | None) -> float:
        if boilerplate is None or boilerplate.tag in BOILERPLATE_TAGS:
            return float(boilerplate is None)
        share = (
            prefix_sums[boilerplate.lines.stop] - prefix_sums[boilerplate.lines.start]
        ) / (prefix_sums[-1] or 1)
        return max(blocks.furniture_weight, share**2)

    weights = [
        get_boilerplate_weight(line.element.furniture)
        * (blocks.declared_weight if line.element.article else 1)
        for line in lines
    ]
    title_indices = [
        index for index, line in enumerate(lines) if line.element.tag == "h1"
    ]
    if title_indices:
        for index in lines[
            max(title_indices, key=weights.__getitem__)
        ].element.box.lines:
            weights[index] *= blocks.headline_weight
    return weights


def _find_page_regions(
    lines: Sequence[Line], lengths: Sequence[float], blocks: LineBlockConfig
) -> list[DenseRegion]:
    """Find dense regions with blank lines taken into account, and return them as index ranges into ``lines``."""
    padded_indices = [
        entry
        for index, line in enumerate(lines)
        for entry in (*[None] * line.gap, index)
    ]
    padded_regions = find_dense_regions(
        [0 if index is None else lengths[index] for index in padded_indices], blocks
    )
    return [
        DenseRegion(
            range(
                padded_indices[region.lines[0]], padded_indices[region.lines[-1]] + 1
            ),
            region.peak,
        )
        for region in padded_regions
    ]


def _find_article_container(main_region: DenseRegion, anchor: Element) -> Element:
    """Return the declared article around the main region, or else the innermost container that strictly contains it."""
    container = anchor.article or anchor.box
    while container.outer and not anchor.article:
        if (
            main_region.lines[0] in container.lines
            and main_region.lines[-1] in container.lines
            and len(container.lines) > len(main_region.lines)
        ):
            break
        container = container.outer.box
    return container


def _find_article_sections(
    lines: Sequence[Line],
    regions: Sequence[DenseRegion],
    main_region: DenseRegion,
    anchor: Element,
    min_peak: float,
) -> Iterator[DenseRegion]:
    """Yield the regions that belong to the same article as ``main_region``, whose longest line is in ``anchor``.

    User comments and teasers have a different DOM structure from the article. A region in another container must
    therefore reach ``min_peak`` and either share an element path with the main region or start with a heading. In a
    declared article, it is enough to share a path or to precede the main region.
    """
    container = _find_article_container(main_region, anchor)
    main_elements = [lines[index].element for index in main_region.lines]
    main_containers = {anchor.article, *(element.box for element in main_elements)}
    main_paths = {element.path for element in main_elements}
    is_untitled = all(element.tag != "h1" for element in main_elements)
    for region in regions:
        elements = [
            lines[index].element for index in region.lines if index in container.lines
        ]
        elements = [
            element
            for element in elements
            if element.article is anchor.article
            and element.furniture is anchor.furniture
        ]
        if not elements:
            continue
        has_matching_path = any(element.path in main_paths for element in elements)
        has_title = is_untitled and any(element.tag == "h1" for element in elements)
        if (
            any(element.box in main_containers for element in elements)
            or (
                region.lines[0] < main_region.lines[0]
                and (has_title or container.tag == "article")
            )
            or (has_matching_path and anchor.article)
            or (
                region.peak >= min_peak
                and (has_matching_path or elements[0].tag in HEADING_TAGS)
            )
        ):
            yield region


def main_text(page_source: str, blocks: LineBlockConfig = LineBlockConfig()) -> str:
    """Return the page's main text in document order, with one text block per line."""
    lines = strip_markup(page_source, blocks.lines)
    lengths = _text_lengths(lines, blocks)
    weights = _line_weights(lines, lengths, blocks)
    weighted_lengths = [length * weight for length, weight in zip(lengths, weights)]
    if not (regions := _find_page_regions(lines, weighted_lengths, blocks)):
        return ""
    main_region = max(
        filter_peak_regions(regions, blocks),
        key=lambda region: sum(weighted_lengths[index] for index in region.lines),
    )
    anchor_index = max(main_region.lines, key=weighted_lengths.__getitem__)
    anchor = lines[anchor_index].element
    # Require a strong peak to override a boilerplate name; otherwise a page with no article would return its ad text.
    if (
        anchor.furniture
        and not anchor.article
        and main_region.peak < blocks.surge_chars * weights[anchor_index]
    ):
        return ""

    # Use an absolute threshold so a long section cannot exclude the others, unless the container is the whole page.
    min_peak = blocks.surge_chars * (blocks.declared_weight if anchor.article else 1)
    if not _find_article_container(main_region, anchor).outer:
        min_peak = max(min_peak, blocks.surge_share * main_region.peak)
    sections = list(
        _find_article_sections(lines, regions, main_region, anchor, min_peak)
    )
    content_indices = (
        index
        for index in range(sections[0].lines.start, sections[-1].lines.stop)
        if lengths[index]
    )
    boilerplate_flags = (
        line.element.furniture and anchor_index not in line.element.furniture.lines
        for line in lines
    )
    texts = [
        None if is_boilerplate else line.text
        for line, is_boilerplate in zip(lines, boilerplate_flags)
    ]
    return "\n".join(filter(None, map(texts.__getitem__, content_indices)))


def extract_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from ``html``, without a shuffle.

    The text is empty for null, empty or boilerplate-only pages. Pages are never truncated, and ties for the main
    region go to the first one. Duplicate rows are preserved, and empty input produces empty output.
    """
    return pages.withColumn(
        "text", apply_row_udf(partial(main_text, blocks=blocks), "string", col("html"))
    )
