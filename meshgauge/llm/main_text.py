"""Main content extraction from web pages using the line block distribution function.

The method follows Chen Xin, "General Web Page Text Extraction Based on the Line Block
Distribution Function" (2010). After stripping the markup, text density is computed as the sum of
line lengths over a sliding window. The density rises sharply where body text begins and drops to
zero where it ends, and the text in between is extracted.

The original algorithm relies on the blank lines left in the page source after stripping markup.
Minified pages have none, so this implementation treats each HTML text block as a line and inserts
blank lines at region boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from meshgauge.llm.batches import Columns, with_computed_columns
from meshgauge.llm.html_lines import Line, Region, extract_text_lines

# These regions span the whole page, so they do not indicate which lines are related.
_PAGE_TAGS = ("", "body")
# The title, byline and lead paragraph may be in a separate block from the article body.
_HEAD_LINES = 3


def extract_main_text(
    pages: DataFrame, window_size: int = 3, min_density: int = 80
) -> DataFrame:
    """Extract the article in ``html`` as ``text``, with its code point count as ``n_chars``.

    The article's text blocks, including headings, are joined with newlines. A null page or a page
    with no article yields an empty string. Each row is processed independently and in full.
    Existing columns with the same names are overwritten.

    Args:
        window_size: The number of lines in the sliding window.
        min_density: The minimum window sum for text to count as body text. If a page never
            reaches it, the page's peak density is used instead.
    """

    def extract_batch(batch: pa.Array) -> Columns:
        texts = [
            main_text(page or "", window_size, min_density)
            for page in batch.to_pylist()
        ]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_computed_columns(
        pages, ["html"], extract_batch, "text string, n_chars long"
    )


def main_text(page: str, window_size: int = 3, min_density: int = 80) -> str:
    """Extract the article text from a single HTML page."""
    lines = extract_text_lines(page)
    if not (blocks := list(_find_dense_blocks(lines, window_size))):
        return ""
    min_density = min(min_density, max(block.peak for block in blocks))
    selected = _with_continuations(
        blocks, _main_block_index(blocks, min_density), min_density
    )
    article = _trim_boilerplate([line for block in selected for line in block.lines])
    preceding = lines[: lines.index(article[0])]
    if (
        preceding
        and preceding[-1].is_title
        and not any(line.is_title for line in article)
    ):
        article.insert(0, preceding[-1])
    return "\n".join(line.text for line in article)


@dataclass(frozen=True, eq=False)
class _DenseBlock:
    """The lines between two zero-density windows, along with their peak density."""

    lines: list[Line]
    peak: int

    @cached_property
    def region(self) -> Region:
        return _region_of(self.lines[0])

    @property
    def has_title(self) -> bool:
        return any(line.is_title for line in self.lines)

    @property
    def body_length(self) -> int:
        """The content length after the first title, or of the whole block if it has no title."""
        body_starts = (i for i, line in enumerate(self.lines, 1) if line.is_title)
        return sum(map(_content_length, self.lines[next(body_starts, 0) :]))


def _find_dense_blocks(lines: list[Line], window_size: int) -> Iterator[_DenseBlock]:
    padding: list[Line | None] = [None] * window_size
    padded_lines = padding + lines[:1]
    for previous, line in pairwise(lines):
        if not _is_similar_region(_region_of(previous), _region_of(line)):
            padded_lines += padding
        padded_lines.append(line)
    padded_lines += padding

    prefix_sums = [0, *accumulate(map(_content_length, padded_lines))]
    densities = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window_size:])
    ]
    boundaries = [i for i, density in enumerate(densities) if density == 0]
    for start, end in pairwise(boundaries):
        if end > start + 1:
            block_lines = [
                line for line in padded_lines[start + window_size : end] if line
            ]
            yield _DenseBlock(block_lines, max(densities[start:end]))


def _main_block_index(blocks: list[_DenseBlock], min_density: int) -> int:
    """Return the index of the block that contains the article.

    Comments can be longer than a short article, so a title or an ``article`` element takes
    precedence over length.
    """
    declared_blocks = [block for block in blocks if block.lines[0].is_declared]
    candidates = (
        [block for block in declared_blocks if block.has_title]
        or [
            block
            for block in blocks
            if block.has_title and block.body_length >= min_density
        ]
        or declared_blocks
        or [block for block in blocks if block.peak >= min_density]
    )
    best = max(candidates, key=lambda block: block.body_length)
    idx = blocks.index(best)
    return (
        idx + 1
        if best is not blocks[-1] and _is_head_of(best, blocks[idx + 1])
        else idx
    )


def _is_head_of(head: _DenseBlock, body: _DenseBlock) -> bool:
    if (
        not head.has_title
        or body.has_title
        or head.region.name in ("article", *_PAGE_TAGS)
    ):
        return False
    n_region_lines = sum(_region_of(line) is body.region for line in body.lines)
    is_short = len(head.lines) <= _HEAD_LINES and len(head.lines) < n_region_lines
    return is_short and head.body_length < body.body_length


def _with_continuations(
    blocks: list[_DenseBlock], main_idx: int, min_density: int
) -> list[_DenseBlock]:
    """Expand the main block to include the rest of the article.

    Link lists and callouts can interrupt an article, which then continues in the same region.
    """
    main_region = blocks[main_idx].region
    matches = [
        i
        for i, block in enumerate(blocks)
        if _is_similar_region(block.region, main_region)
    ]
    first, last = matches[0], matches[-1]
    if first and _is_head_of(blocks[first - 1], blocks[first]):
        first -= 1
    while main_region.name not in _PAGE_TAGS and last + 1 < len(blocks):
        next_block = blocks[last + 1]
        if next_block.region.parent is not main_region or next_block.peak < min_density:
            break
        last += 1
    return blocks[first : last + 1]


def _trim_boilerplate(article: list[Line]) -> list[Line]:
    """Strip leading and trailing single-line ``div`` elements, such as notices.

    Nothing is stripped if single-line ``div`` elements hold at least half of the content.
    """
    content_indices = [
        i
        for i, line in enumerate(article)
        if line.is_title or line.region.name != "div" or line.region.n_lines > 1
    ]
    if 2 * sum(_content_length(article[i]) for i in content_indices) <= sum(
        map(_content_length, article)
    ):
        return article
    return article[content_indices[0] : content_indices[-1] + 1]


def _content_length(line: Line | None) -> int:
    return 0 if line is None or line.is_link else len(line.text)


def _region_of(line: Line) -> Region:
    """Return the line's region, treating single-line elements as paragraphs of their parent."""
    region = line.region
    while region.n_lines < 2 and region.parent and region.name != "article":
        region = region.parent
    return region


def _is_similar_region(left: Region, right: Region) -> bool:
    """Return whether two regions are identical or are siblings with the same CSS classes."""
    same_class = left.classes != "" and left.classes == right.classes
    return left is right or (same_class and left.parent is right.parent)
