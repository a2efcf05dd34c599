"""Document toxicity scoring based on compression distance.

Each text window is compressed with a toxic and a non-toxic dictionary. A document's features count
the windows where the toxic dictionary saves at least 1, 2, ... bytes. The feature weights are
calibrated by logistic regression on examples held out from dictionary training.
"""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    pmod,
    row_number,
    when,
    xxhash64,
)

from feedhouse.llm import arrays
from feedhouse.llm.compression_distance import (
    DictionaryPair,
    train_dictionary,
    extract_windows,
)
from feedhouse.llm.corpus import sanitize_text, workspace
from feedhouse.llm.sampling import sample_rows
from feedhouse.llm.tasks import map_batches, map_column

REJECT_THRESHOLD = 0.3

SAVING_THRESHOLDS = np.arange(1, 8)
# Maximum windows per dictionary. These limit how much data is collected and broadcast.
TOXIC_WINDOWS = 20_000
ORDINARY_WINDOWS = 120_000

# A window is a toxic candidate if its counts are e^5 times more likely under a 95% toxic rate than
# under the base rate. Each toxic document then contributes its top two candidates.
_TOXIC_SHARE = 0.95
_MIN_EVIDENCE = 5.0
_MIN_SUPPORT = 2


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A pair of compression dictionaries and the calibrated feature weights."""

    dictionaries: DictionaryPair
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            (_extract_features(self.dictionaries, texts) * self.weights).sum(axis=1)
        )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, examples_per_class: int = 15_000
) -> ToxicityModel:
    """Train a model on at most ``examples_per_class`` labeled documents from each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored. An id
    or text with conflicting labels is treated as toxic, and texts are deduplicated. Training needs
    examples of both classes; otherwise every score is close to 0.
    """
    with workspace(documents.sparkSession) as store:
        sampled_labels, toxic_oversampling = _sample_labels(labels, examples_per_class)
        examples = store(
            documents.select("doc_id", sanitize_text())
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("calibrates", pmod(xxhash64("text"), 3) == 0)
        )
        schema = "window binary, toxic boolean, calibrates boolean, texts long"
        counts = store(
            map_batches(examples, _count_windows, schema)
            .groupBy("window", "calibrates")
            .agg(
                _count_texts_where("toxic").alias("toxic"),
                _count_texts_where("NOT toxic").alias("ordinary"),
            )
        )
        train_dicts = _train_dictionary_pair(
            examples.filter("NOT calibrates"), counts.filter("NOT calibrates")
        )
        weights = _calibrate(
            train_dicts, examples.filter("calibrates"), 2 * examples_per_class
        )
        weights[0] -= math.log(toxic_oversampling)
        return ToxicityModel(_train_dictionary_pair(examples, counts), weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column from 0 to 1, computed solely from each row's full text.

    Null and empty texts have no windows and score low. All rows, including duplicates, and all
    other columns are preserved. No shuffle is required.
    """
    return documents.withColumn("score", _score(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    return documents.filter(_score(documents, model) < threshold)


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_column(
        sanitize_text(), lambda texts: broadcast_model.value.scores(texts), "double"
    )


def _sample_labels(labels: DataFrame, limit: int) -> tuple[DataFrame, float]:
    """Return up to ``limit`` ids per class and the oversampling factor of the toxic class."""
    deduped = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    counts = Counter(dict(deduped.groupBy("toxic").count().collect()))
    toxic, non_toxic = (
        sample_rows(
            deduped.filter(col("toxic") == label),
            counts[label],
            limit,
            xxhash64("doc_id"),
        )
        for label in (True, False)
    )
    return toxic.union(non_toxic), max(counts[False], limit) / max(counts[True], limit)


def _count_texts_where(condition: str) -> Column:
    return F.sum(when(expr(condition), col("texts")).otherwise(0))


def _index_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct windows, and the distinct (text, window) pairs as two index arrays."""
    windows, offsets = extract_windows(texts)
    encoded = windows.dictionary_encode()
    pairs = np.sort(
        arrays.segment_ids(np.diff(offsets)) << 32 | encoded.indices.to_numpy()
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF


def _count_windows(examples: pa.RecordBatch) -> tuple:
    windows, row_idx, window_idx = _index_windows(examples["text"])
    flags = 2 * np.asarray(examples["toxic"]) + np.asarray(examples["calibrates"])
    text_counts = np.bincount(4 * window_idx + flags[row_idx])
    bins = np.flatnonzero(text_counts)
    return windows.take(bins >> 2), bins & 2 > 0, bins & 1 > 0, text_counts[bins]


def _list_windows(examples: pa.RecordBatch) -> tuple:
    windows, row_idx, window_idx = _index_windows(examples["text"])
    return examples["example"].take(row_idx), windows.take(window_idx)


def _train_dictionary_pair(examples: DataFrame, counts: DataFrame) -> DictionaryPair:
    """Train on the windows most indicative of toxicity and the most frequent non-toxic windows.

    Most of the text in a toxic document is non-toxic and must stay out of the toxic dictionary.
    """
    toxic = F.sum("toxic")
    non_toxic = F.sum("ordinary")
    totals = counts.agg(toxic, non_toxic).first()
    if not all(totals):
        return DictionaryPair(b"", b"")
    base_rate = totals[0] / sum(totals)
    toxic_log_ratio = math.log(_TOXIC_SHARE / base_rate)
    non_toxic_log_ratio = math.log((1 - _TOXIC_SHARE) / (1 - base_rate))
    evidence = toxic * toxic_log_ratio + non_toxic * non_toxic_log_ratio
    scored = counts.groupBy("window").agg(
        evidence.alias("evidence"), non_toxic.alias("ordinary")
    )

    evidence_order = [desc("evidence"), "window"]
    is_candidate = col("evidence") >= _MIN_EVIDENCE
    candidates = (
        scored.filter(is_candidate).orderBy(*evidence_order).limit(TOXIC_WINDOWS)
    )
    toxic_texts = examples.filter("toxic").select(
        xxhash64("text").alias("example"), "text"
    )
    rank = row_number().over(Window.partitionBy("example").orderBy(*evidence_order))
    toxic_windows = (
        map_batches(toxic_texts, _list_windows, "example long, window binary")
        .join(broadcast(candidates), "window")
        .withColumn("rank", rank)
        .filter(col("rank") <= _MIN_SUPPORT)
        .select("window")
        .distinct()
    )
    non_toxic_windows = (
        scored.filter(~is_candidate & (col("ordinary") > 0))
        .orderBy(desc("ordinary"), xxhash64("window"))
        .limit(ORDINARY_WINDOWS)
    )
    return DictionaryPair(
        _train_window_dictionary(toxic_windows),
        _train_window_dictionary(non_toxic_windows),
    )


def _train_window_dictionary(windows: DataFrame) -> bytes:
    return train_dictionary(
        sorted(windows.select("window").toArrow()["window"].to_numpy())
    )


def _extract_features(dictionaries: DictionaryPair, texts: pa.Array) -> np.ndarray:
    """Return per-text features: an intercept and log1p window counts, total and per threshold."""
    savings, offsets = dictionaries.savings(texts)
    passing = [np.flatnonzero(savings >= threshold) for threshold in SAVING_THRESHOLDS]
    counts = np.diff(
        [offsets, *(np.searchsorted(indices, offsets) for indices in passing)]
    )
    return np.column_stack([np.ones(len(texts)), *np.log1p(counts)])


def _calibrate(
    dictionaries: DictionaryPair, examples: DataFrame, limit: int
) -> np.ndarray:
    """Fit logistic regression weights using Newton's method.

    With few examples, the weights stay close to a prior that treats large savings as toxic.
    """
    broadcast_dicts = examples.sparkSession.sparkContext.broadcast(dictionaries)
    features_col = map_column(
        col("text"),
        lambda texts: list(_extract_features(broadcast_dicts.value, texts)),
        "array<double>",
    )
    table = (
        examples.select(
            xxhash64("text").alias("lot"), features_col.alias("profile"), "toxic"
        )
        .orderBy("lot")
        .limit(limit)
        .toArrow()
    )
    prior = np.array([-4.0, 0.0, *(SAVING_THRESHOLDS >= 3)])
    features = np.array(table["profile"].to_pylist()).reshape(-1, len(prior))
    labels = table["toxic"].to_numpy().astype(float)
    if labels.all() or not labels.any():
        return prior

    weights, penalty = np.zeros(len(prior)), 0.5
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - penalty * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(np.abs(step).max(), 1)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
