"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences and a corpus quantile cutoff."""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.llm.batches import apply_text_udf, to_utf8_bytes
from roomtide.session import materialize

WORD_BUCKETS = 128
# Bin width of the strength histogram. Binning on an asinh scale bounds the number of bins.
BIN_WIDTH = 1 / 1024

_BYTE_CLASSES = np.array(
    [
        [
            byte.islower(),
            byte.isupper(),
            byte.isdigit(),
            byte == b" ",
            byte == b"\n",
            byte in b".,",
            byte > b"\x7f",
        ]
        for byte in (bytes([code]) for code in range(256))
    ],
    float,
)


def text_features(text: bytes) -> np.ndarray:
    """Extract structural, ASCII character and hashed word features. Ratios are square-rooted to stabilize variance."""
    char_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    class_freqs = char_freqs @ _BYTE_CLASSES
    words = text.lower().split()
    num_words = max(len(words), 1)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words))
    length_freqs = (
        np.bincount(
            np.fromiter(map(len, words), np.int64, len(words)).clip(max=15) // 2,
            minlength=8,
        )
        / num_words
    )
    word_counts = np.unique(hashes, return_counts=True)[1]
    bigrams = np.sort(hashes[:-1] << 31 ^ hashes[1:])
    line_counts = Counter(filter(None, map(bytes.strip, text.split(b"\n"))))
    ratios = [
        abs(char_freqs.sum() - class_freqs.sum()),
        1 - len(word_counts) / num_words,
        (word_counts.max(initial=1) - 1) / num_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / num_words,
        np.count_nonzero(bigrams[1:] == bigrams[:-1]) / num_words,
        sum(len(line) * (count - 1) for line, count in line_counts.items())
        / max(len(text), 1),
        sum(
            len(line) * count
            for line, count in line_counts.items()
            if line.endswith((b".", b"?"))
        )
        / max(len(text), 1),
    ]
    word_freqs = np.bincount(hashes % WORD_BUCKETS, minlength=WORD_BUCKETS) / num_words
    size_features = (
        np.log1p([len(words), len(words) / max(line_counts.total(), 1)]) / 10
    )
    return np.concatenate(
        [
            size_features,
            np.sqrt(
                np.concatenate(
                    [ratios, class_freqs, length_freqs, char_freqs[:128], word_freqs]
                )
            ),
        ]
    )


def preferences_from_labels(
    labels: DataFrame, sample_size: int = 5000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build preference pairs of a ``winner`` with ``quality`` 1 and a ``loser`` with ``quality`` 0.

    Samples at most ``sample_size`` documents per class by a hash of ``doc_id``. Each document in the majority class
    is paired with ``pairs_per_doc`` documents from the other class. Null labels are ignored, and no pairs are
    returned if only one class is present.
    """
    sort_keys = F.xxhash64("doc_id"), F.col("doc_id")

    def sample_with_index(quality: int, name: str) -> DataFrame:
        ids = (
            labels.filter(F.col("quality") == quality)
            .select("doc_id")
            .dropna()
            .distinct()
        )
        row_index = F.row_number().over(Window.orderBy(*sort_keys)) - 1
        return (
            ids.orderBy(*sort_keys)
            .limit(sample_size)
            .select(F.col("doc_id").alias(name), row_index.alias(f"{name}_seat"))
        )

    winners = sample_with_index(1, "winner")
    losers = sample_with_index(0, "loser")
    num_winners = max(winners.count(), 1)
    num_losers = max(losers.count(), 1)
    majority_size = max(num_winners, num_losers)
    pair_id = F.col("id")
    index_pairs = labels.sparkSession.range(majority_size * pairs_per_doc).select(
        (pair_id % majority_size % num_winners).alias("winner_seat"),
        (
            (pair_id % majority_size + F.floor(pair_id / majority_size)) % num_losers
        ).alias("loser_seat"),
    )
    return (
        index_pairs.join(winners, "winner_seat")
        .join(losers, "loser_seat")
        .select("winner", "loser")
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    penalty: float = 1e-4,
) -> np.ndarray:
    """Fit feature weights that maximize the likelihood of each ``winner`` ranking above its ``loser``.

    Trains on at most ``max_pairs`` preferences, sampled by hash. Pairs that reference an unknown document are
    ignored. If there are no pairs, all weights are 0.
    """
    sample = (
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(F.xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    pairs = sample.toArrow()
    ids = docs.sparkSession.createDataFrame(pairs).select(
        F.explode(F.array("winner", "loser")).alias("doc_id")
    )
    train_docs = (
        docs.select("doc_id", "text")
        .join(F.broadcast(ids), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )
    feature_table = train_docs.select(
        "doc_id",
        apply_text_udf(lambda: text_features, "array<double>", to_utf8_bytes("text")),
    ).toArrow()
    features = (
        feature_table[1]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(text_features(b"")))
    )
    row_by_doc_id = {
        doc_id: row for row, doc_id in enumerate(feature_table[0].to_pylist())
    }
    winners, losers = (
        np.array([row_by_doc_id.get(doc_id, -1) for doc_id in column.to_pylist()], int)
        for column in pairs.columns
    )
    valid_mask = (winners >= 0) & (losers >= 0)
    return fit_bradley_terry(
        features[winners[valid_mask]] - features[losers[valid_mask]], penalty
    )


def fit_bradley_terry(
    differences: np.ndarray, penalty: float, max_steps: int = 50
) -> np.ndarray:
    """Minimize the mean logistic loss of winner-minus-loser features, plus an L2 ``penalty``, with Newton's method."""
    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    ridge = penalty * max(num_pairs, 1)
    for _ in range(max_steps):
        error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
        scaled = differences * np.sqrt(error_prob * (1 - error_prob))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(num_features),
            error_prob @ differences - ridge * weights,
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_quality(
    docs: DataFrame, weights: np.ndarray, cutoff: float | DataFrame
) -> DataFrame:
    """Return the ``doc_id``, ``strength``, ``score`` and ``predicted`` class of each row.

    The threshold is a quantile of the corpus strengths. ``cutoff`` is either the fraction of documents that should
    fall below it, or a DataFrame of ``doc_id`` and ``quality`` labels used to find the fraction with the fewest
    misclassifications. ``score`` is the probability that a document ranks above one at the threshold, and
    ``predicted`` is 1 when ``score`` is at least 0.5.

    Texts are not truncated, and null is treated as empty. Tied strengths always get the same class, duplicate rows
    are each scored, other columns are ignored, and empty input returns an empty DataFrame.
    """
    strength = apply_text_udf(
        lambda: lambda text: float(text_features(text) @ weights),
        "double",
        to_utf8_bytes("text"),
    )
    scored = materialize(docs.select("doc_id", strength.alias("strength")))
    histogram = _Histogram.of(scored)
    fraction = (
        _best_cutoff_quantile(scored, cutoff, histogram)
        if isinstance(cutoff, DataFrame)
        else cutoff
    )
    score = (1 + F.tanh((F.col("strength") - histogram.quantile(fraction)) / 2)) / 2
    return scored.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _strength_bin() -> Column:
    return F.floor(F.asinh("strength") / BIN_WIDTH).alias("bin")


def _candidate_thresholds(bins: np.ndarray) -> np.ndarray:
    """Return thresholds below the first non-empty bin, midway between consecutive bins, and above the last."""
    starts = np.sinh(bins * BIN_WIDTH)
    ends = np.sinh((bins + 1) * BIN_WIDTH)
    return (
        np.concatenate([starts[:1] - 1, (ends[:-1] + starts[1:]) / 2, ends[-1:] + 1])
        if len(bins)
        else np.zeros(1)
    )


class _Histogram(NamedTuple):
    """Sorted non-empty strength bins and the cumulative fraction of documents below each candidate threshold."""

    bins: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, scored: DataFrame) -> "_Histogram":
        bins, counts = (
            np.array(sorted(scored.groupBy(_strength_bin()).count().collect()))
            .reshape(-1, 2)
            .T
        )
        return cls(bins, np.cumsum([0, *counts]) / max(counts.sum(), 1))

    def quantile(self, fraction: float) -> float:
        return float(
            _candidate_thresholds(self.bins)[np.abs(self.shares - fraction).argmin()]
        )

    def share_below(self, strength: float) -> float:
        return float(
            self.shares[
                np.searchsorted(self.bins + 0.5, math.asinh(strength) / BIN_WIDTH)
            ]
        )


def _best_cutoff_quantile(
    scored: DataFrame, labels: DataFrame, histogram: _Histogram
) -> float:
    """Return the fraction of the corpus below the threshold that best separates the labels, or 0 without labels."""
    labeled = scored.join(
        labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1)), "doc_id"
    )
    rows = sorted(
        labeled.groupBy(_strength_bin()).agg(F.sum(2 * F.col("quality") - 1)).collect()
    )
    if not rows:
        return 0.0
    bins, net_positives = np.array(rows).T
    relative_errors = np.cumsum([0, *net_positives])
    best_indices = np.flatnonzero(relative_errors == relative_errors.min())
    return histogram.share_below(
        _candidate_thresholds(bins)[best_indices[len(best_indices) // 2]]
    )
