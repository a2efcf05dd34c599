"""Main text extraction based on a page's line-block distribution.

Once markup is stripped, an article is a dense run of lines, while boilerplate consists of short
lines separated by blank ones. Text density is the sum of line lengths over a sliding window. The
main text starts with the run in which density first reaches a threshold, and ends where density
drops to zero after the last window that reaches it.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedhouse.llm.corpus import sanitize_text
from feedhouse.llm.markup import Line, extract_text_lines
from feedhouse.llm.tasks import map_column

# Common comment section headings in English, German, French and Spanish, with an optional count.
_COMMENTS_TITLE = re.compile(
    r"(\d+ |reader |leave a )?(comments?|responses|reply|replies|kommentare|commentaires"
    r"|comentarios)( \(\d+\))?:?",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class LineBlockConfig:
    """Parameters for line-block text extraction.

    A window of ``window`` lines is dense if it contains at least ``surge_chars`` characters, or
    ``surge_share`` of the page's peak density, so that short articles are also detected. If a page
    has main or article landmarks, a line's length is multiplied by ``outside_weight`` for each
    landmark level it falls outside of.
    """

    window: int = 3
    surge_chars: int = 500
    surge_share: float = 0.5
    outside_weight: float = 0.05

    def main_text(self, page: str) -> str:
        """Extract the page's main text, with one text block per line."""
        lines = self._before_comments(extract_text_lines(page))
        lengths = self._lengths(lines)
        if not lengths.any():
            return ""
        # density[i] is the sum over the window ending at line i.
        density = np.convolve(lengths, np.ones(self.window))
        threshold = min(self.surge_chars, self.surge_share * density.max())
        dense_idx = np.flatnonzero(density >= threshold)
        gap_idx = np.flatnonzero(density == 0)
        start = gap_idx[gap_idx < dense_idx[0]].max(initial=-1) + 1
        end = (
            gap_idx[gap_idx > dense_idx[-1]].min(initial=len(density)) - self.window + 1
        )
        return "\n".join(line.text for line in lines[start:end] if line.text)

    def _before_comments(self, lines: list[Line]) -> list[Line]:
        """Truncate at the comment section heading if the page has no article landmarks.

        Comments can be as dense as the article, so only the heading identifies them. It must be
        the first line of a layout element and follow at least ``surge_chars`` characters of text.
        """
        if any(line.article_depth for line in lines):
            return lines
        chars_seen = 0
        for index, line in enumerate(lines):
            if line.text:
                starts_section = (
                    chars_seen >= self.surge_chars and not lines[index - 1].text
                )
                if (
                    starts_section
                    and not line.link_chars
                    and _COMMENTS_TITLE.fullmatch(line.text)
                ):
                    return lines[:index]
                chars_seen += _non_link_length(line)
        return lines

    def _lengths(self, lines: list[Line]) -> np.ndarray:
        max_depth = max((line.article_depth for line in lines), default=0)
        weights = [
            self.outside_weight ** (max_depth - depth) for depth in range(max_depth + 1)
        ]
        return np.array(
            [_non_link_length(line) * weights[line.article_depth] for line in lines]
        )


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add or replace the ``text`` column with the main text of each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines in document order. No shuffle is required.

    Null, empty and boilerplate-only pages produce empty text. All rows are kept, including
    duplicates, and other columns are unchanged.
    """

    def extract_batch(html_batch: pa.Array) -> list[str]:
        return list(map(config.main_text, html_batch.to_pylist()))

    return pages.withColumn(
        "text", map_column(sanitize_text("html"), extract_batch, "string")
    )


def _non_link_length(line: Line) -> int:
    """Count non-link characters. Outside an article, a line of mostly links counts as blank."""
    non_link_chars = len(line.text) - line.link_chars
    if line.article_depth:
        return max(non_link_chars, 1)
    return non_link_chars if non_link_chars > line.link_chars else 0
