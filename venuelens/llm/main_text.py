"""Extracts the main text of web pages using line-block text density.

After markup is stripped, a page is a sequence of lines: long in the article, and zero-length for
links and layout. Text density, the sum of line lengths over a sliding window, rises where body
text begins and drops to zero where it ends. The article consists of the largest such segment plus
the segments that continue it past a table, image or ad. Segments are weighted per container, but
dense text in an adjacent container is merged in unless the density drops to zero in between.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from venuelens.llm.batches import map_texts
from venuelens.llm.markup import Element, Line, strip_markup

# Segment weight multiplier, applied once for having the headline and once for being in an article.
_MARKED_WEIGHT = 4


def extract_main_text(
    pages: DataFrame, window: int = 3, min_density: int = 80
) -> DataFrame:
    """Add ``text``, the article extracted from the full ``html``, with one block per line.

    Character references are decoded and whitespace within a block is collapsed. Text is dense
    where ``window`` lines contain at least ``min_density`` characters. The largest segment is
    kept regardless of its length, as is every segment in its enclosing ``article`` element.

    Each input row, including duplicates, produces one output row. Other columns are preserved,
    except an existing ``text`` column. Null, empty and boilerplate-only pages produce an empty
    string. Malformed markup is tolerated. No shuffle is required.
    """
    if window < 1:
        raise ValueError("The window must hold at least one line.")

    def extract_page_text(page: bytes) -> str:
        lines = strip_markup(page.decode("utf-8-sig", errors="replace"))
        return "\n".join(
            line.text
            for line in _select_article_lines(
                _pad_layout_boundaries(lines, window), window, min_density
            )
        )

    return pages.withColumn("text", map_texts(extract_page_text, "string", "html"))


class _TextSegment:
    """A maximal span of lines over which the sliding-window sum is nonzero.

    Segments separated only by a container boundary, with no gap in the text, share a ``run`` id.
    """

    def __init__(self, lines: list[Line], peak: int, run: int):
        self.lines, self.peak, self.run = lines, peak, run
        self.container = lines[0].container
        self.has_headline = any(line.is_headline for line in lines)
        n_boosts = self.has_headline + (self.container.article is not None)
        self.weight = sum(line.length for line in lines) * _MARKED_WEIGHT**n_boosts


def _pad_layout_boundaries(lines: list[Line], window: int) -> list[Line | None]:
    """Insert ``window`` blank lines at container boundaries, except between sibling paragraphs."""
    padded, previous = [], None
    line_counts = Counter(line.container for line in lines)
    for line in lines:
        current = line.container
        if previous and current is not previous:
            are_paragraphs = line_counts[current] == line_counts[previous] == 1
            if not (are_paragraphs and _are_similar_siblings(current, previous)):
                padded += [None] * window
        padded.append(line)
        previous = current
    return padded


def _find_segments(lines: list[Line | None], window: int) -> list[_TextSegment]:
    lengths = [line.length if line else 0 for line in lines]
    window_sums = np.convolve([*lengths, 0], np.ones(window, int))
    starts, ends = (
        np.flatnonzero(np.diff(window_sums > 0, prepend=False)).reshape(-1, 2).T
    )
    run_ids, run_id, n_blank = [], 0, 0
    for line in lines:
        if line:
            n_blank = 0 if line.length else n_blank + 1
            run_id += n_blank == window
        run_ids.append(run_id)
    return [
        _TextSegment(
            lines[start : end - window + 1],
            window_sums[start:end].max(),
            run_ids[start],
        )
        for start, end in zip(starts, ends)
    ]


def _select_article_lines(
    lines: list[Line | None], window: int, min_density: int
) -> list[Line]:
    segments = _find_segments(lines, window)
    if not segments:
        return []
    main_segment = max(segments, key=lambda segment: segment.weight)
    headline_containers = {
        segment.container for segment in segments if segment.has_headline
    }
    related = [
        segment
        for segment in segments
        if _is_same_article(
            segment.container, main_segment.container, headline_containers
        )
    ]

    def is_content(segment: _TextSegment) -> bool:
        has_markup_hint = (
            segment.has_headline
            or segment.container.tag == "td"
            or main_segment.container.article
        )
        return bool(
            segment.peak >= min_density or segment is main_segment or has_markup_hint
        )

    content_indices = [
        index for index, segment in enumerate(related) if is_content(segment)
    ]
    content_root = _frame(main_segment.container, headline_containers)
    selected = _add_adjacent_segments(
        segments,
        set(related[content_indices[0] : content_indices[-1] + 1]),
        content_root,
        min_density,
    )
    if not any(segment.has_headline for segment in selected):
        # The headline may be in a separate container, followed by at most a byline.
        preceding = segments[: segments.index(selected[0])][-2:]
        selected = [segment for segment in preceding if segment.has_headline][
            -1:
        ] + selected
    return [line for segment in selected for line in segment.lines]


def _add_adjacent_segments(
    segments: list[_TextSegment],
    selected: set[_TextSegment],
    content_root: Element,
    min_density: int,
) -> list[_TextSegment]:
    """Extend the selection with dense segments before and after it, across container boundaries."""

    def is_dense_content(segment: _TextSegment, threshold: int) -> bool:
        is_inside = (
            content_root.holds(segment.container)
            and segment.container.article is content_root.article
        )
        return is_inside and segment.peak >= threshold

    def can_prepend(boundary: _TextSegment, segment: _TextSegment) -> bool:
        return not boundary.has_headline and is_dense_content(segment, min_density)

    def can_append(boundary: _TextSegment, segment: _TextSegment) -> bool:
        # A short last line may end the article, so double the threshold to exclude brief notes.
        return is_dense_content(
            segment,
            (
                min_density
                if boundary.lines[-1].length >= min_density
                else 2 * min_density
            ),
        )

    preceding = set(_extend_segments(reversed(segments), selected, can_prepend))
    merged = selected.union(preceding, _extend_segments(segments, selected, can_append))
    return [segment for segment in segments if segment in merged]


def _extend_segments(
    segments: Iterable[_TextSegment],
    selected: set[_TextSegment],
    can_merge: Callable[[_TextSegment, _TextSegment], bool],
) -> Iterator[_TextSegment]:
    """Yield the segments after each selected one, through the last mergeable one in the same run."""
    boundary, pending = None, []
    for segment in segments:
        if segment in selected:
            boundary, pending = segment, []
        elif boundary and boundary.run == segment.run:
            pending.append(segment)
            if can_merge(boundary, segment):
                yield from pending
                boundary, pending = segment, []


def _frame(container: Element, headline_containers: set[Element]) -> Element:
    """Return the enclosing ``article`` or ``main``, preferring one with the headline, else the root."""
    ancestors_by_tag = {}
    while container.parent:
        if container.tag in ("article", "main"):
            ancestors_by_tag.setdefault(container.tag, container)
        container = container.parent
    with_headline = [
        ancestor
        for ancestor in ancestors_by_tag.values()
        if any(map(ancestor.holds, headline_containers))
    ]
    return [*with_headline, *ancestors_by_tag.values(), container][0]


def _is_same_article(
    container: Element, main_container: Element, headline_containers: set[Element]
) -> bool:
    """Return whether a container belongs to the same article as the main container."""
    is_under_headline = (
        main_container.parent in headline_containers
        and main_container.parent.tag not in ("", "body")
    )
    is_multipart = (
        main_container.tag == "section"
        or bool(main_container.classes)
        or is_under_headline
    )
    is_sibling_part = is_multipart and _are_similar_siblings(container, main_container)
    return (main_container.article or main_container).holds(
        container
    ) or is_sibling_part


def _are_similar_siblings(left: Element, right: Element) -> bool:
    return (left.parent, left.tag, left.classes) == (
        right.parent,
        right.tag,
        right.classes,
    )
