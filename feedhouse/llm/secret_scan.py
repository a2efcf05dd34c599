"""Detection of passwords, keys and tokens with a conditional random field (CRF).

The CRF assigns each token a BIO tag (begin, inside or outside a secret), using Viterbi decoding on
each line. Its predictions are combined with the matches of a few regex rules.
"""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from feedhouse.llm.corpus import sanitize_text
from feedhouse.llm.crf import Field
from feedhouse.llm.sampling import sample_rows
from feedhouse.llm.secret_examples import inject_secrets
from feedhouse.llm.secret_features import (
    TEMPLATE_SIZE,
    TEMPLATES,
    Tokens,
    extract_token_features,
)
from feedhouse.llm.secret_rules import Span, find_rule_spans
from feedhouse.llm.tasks import map_column

OUTSIDE, BEGIN, INSIDE = range(3)
TAGGED_KIND = "tagged"

# The tagger's intermediate arrays use about 100 bytes per input character.
_BATCH_BYTES = 1 << 20


def train_secret_tagger(
    documents: DataFrame,
    num_examples: int = 1000,
    example_chars: int = 600,
    seed: int = 0,
) -> Field:
    """Fit the tagger on at most ``num_examples`` excerpts of ``example_chars`` characters.

    Excerpts are sampled at random offsets in random documents to represent the corpus's ordinary
    text. Positive labels come from rule matches and from synthetic secrets injected alongside hard
    negatives. Training is deterministic for the same documents and seed. If there are too few
    documents, or none, the remaining examples are fully synthetic.
    """
    sample_hash = xxhash64("text", lit(seed))
    max_start = greatest(length("text") - example_chars, lit(1))
    excerpt = substring(
        "text", 1 + pmod(xxhash64(sample_hash), max_start).cast("int"), example_chars
    )
    excerpts = documents.select(sanitize_text()).select(
        sample_hash.alias("lot"), excerpt.alias("excerpt")
    )
    sampled = sample_rows(excerpts, documents.count(), num_examples, col("lot"))
    base_texts = [row.excerpt for row in sampled.collect()]
    base_texts += [""] * (num_examples - len(base_texts))
    rng = random.Random(seed)
    texts, injected_spans = zip(*(inject_secrets(text, rng) for text in base_texts))

    rule_spans = [
        [span[1:] for span in spans] for spans in find_rule_spans(pa.array(texts))
    ]
    tokens = extract_token_features(list(texts))
    tags = _spans_to_tags(tokens, [a + b for a, b in zip(injected_spans, rule_spans)])
    return _create_untrained_crf().trained(tokens.features, tokens.lines(), tags)


def scan_secrets(
    documents: DataFrame, tagger: Field, whole_matches: bool = False
) -> DataFrame:
    """Add or replace the ``secrets`` column with each secret's ``kind``, ``start`` and ``end``.

    Offsets are in code points, end exclusive, and cover only the secret value. With
    ``whole_matches``, an ``assign`` span starts at the key name, such as ``password``. Spans are
    ordered by start, then by kind: ``assign``, ``access``, ``hex`` and ``tagged``. All rule matches
    are included, plus any tagger span not contained in one. No shuffle is required.

    Null or empty text yields an empty array. All rows are preserved, including duplicates, and
    other columns are unchanged.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)
    secrets = map_column(
        sanitize_text(),
        lambda texts: find_secrets(texts, broadcast_tagger.value, whole_matches),
        "array<struct<kind string, start long, end long>>",
        _BATCH_BYTES,
    )
    return documents.withColumn("secrets", secrets)


def find_secrets(
    texts: pa.Array, tagger: Field, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the secret spans for each text in a batch."""
    spans_by_row = find_rule_spans(texts, whole_matches)
    rule_bounds = {
        row: np.array([s[1:] for s in spans]).T
        for row, spans in enumerate(spans_by_row)
        if spans
    }
    tokens = extract_token_features(texts.to_pylist())
    tags = tagger.decode(tokens.features, tokens.lines())
    first_idx = np.flatnonzero(tags == BEGIN)
    last_idx = np.flatnonzero(
        (tags != OUTSIDE) & (np.append(tags, OUTSIDE)[1:] != INSIDE)
    )
    for row, start, end in zip(
        tokens.text[first_idx], tokens.start[first_idx], tokens.end[last_idx]
    ):
        rule_starts, rule_ends = rule_bounds.get(row, np.empty((2, 0)))
        if not ((rule_starts <= start) & (end <= rule_ends)).any():
            spans_by_row[row].append(Span(TAGGED_KIND, int(start), int(end)))
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _create_untrained_crf() -> Field:
    transitions = np.zeros((3, 3), np.float32)
    start_scores = np.zeros(3, np.float32)
    transitions[OUTSIDE, INSIDE] = start_scores[INSIDE] = -np.inf
    return Field(
        np.zeros((3, TEMPLATES * TEMPLATE_SIZE), np.float32), transitions, start_scores
    )


def _spans_to_tags(tokens: Tokens, spans: list[list[tuple[int, int]]]) -> np.ndarray:
    """Assign BIO tags to the tokens that overlap each span. Overlapping spans are merged."""
    tags = np.full(len(tokens.text), OUTSIDE)
    bounds = np.searchsorted(tokens.text, np.arange(len(spans) + 1))
    for low, high, text_spans in zip(bounds, bounds[1:], spans):
        for start, end in text_spans:
            start_idx = low + np.searchsorted(tokens.end[low:high], start, "right")
            end_idx = low + np.searchsorted(tokens.start[low:high], end)
            if start_idx < end_idx:
                tags[start_idx] = max(tags[start_idx], BEGIN)
                tags[start_idx + 1 : end_idx] = INSIDE
    return tags
