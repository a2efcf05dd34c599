"""Regex rules for secret detection. Matches are always reported and also train the tagger."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A secret's kind and code point offsets. The end is exclusive."""

    kind: str
    start: int
    end: int


class _Rule(NamedTuple):
    kind: str
    pattern: re.Pattern
    shortest: int
    # A broader prefilter pattern for Arrow's regex engine, which rejects most texts much faster.
    sieve: str


_ASSIGNMENT = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""

# In each pattern, capture group 1 is the secret value.
_RULES = (
    _Rule(
        "assign",
        re.compile(rf"(?ai){_ASSIGNMENT}([a-z0-9+/_.=-]+)"),
        6,
        f"(?i){_ASSIGNMENT}",
    ),
    _Rule("access", re.compile("(AKIA[A-Z0-9]+)"), 20, "AKIA"),
    _Rule("hex", re.compile("([0-9a-f]{24,})"), 24, "[0-9a-f]{24}"),
)
RULE_KINDS = tuple(rule.kind for rule in _RULES)


def find_rule_spans(texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches per rule that meet its minimum length.

    Spans cover only the secret value. With ``whole_matches``, assignments include the key name.
    """
    spans_by_row = [[] for _ in range(len(texts))]
    group = 0 if whole_matches else 1
    for rule in _RULES:
        for row in np.flatnonzero(pc.match_substring_regex(texts, rule.sieve)):
            matches = rule.pattern.finditer(texts[row].as_py())
            spans = (
                match.span(group) for match in matches if len(match[1]) >= rule.shortest
            )
            spans_by_row[row] += [Span(rule.kind, *span) for span in spans]
    return spans_by_row
