"""Toxicity scores from a linear classifier over character n-grams.

Features are hashed character n-grams, present or absent, each scaled by its
naive Bayes log-count ratio between toxic and other training documents; a
logistic regression weighs them. The classifier learns from a bounded sample of
labelled rows; every text is scored whole.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunelake.llm.calibration import logistic_curve
from tunelake.llm.columns import append, broadcast_value, in_steps, labelled_sample, map_text, texts

#: Lengths of the character n-grams.
ORDERS = (6,)
#: Hash buckets of the feature space, as a power of two.
BUCKET_BITS = 20
#: Labelled documents that a fit reads at most (about).
MAX_TRAINING_ROWS = 4_000
#: Characters that are hashed at a time.
BLOCK = 1 << 20


@dataclass
class NgramModel:
    """One weight per hash bucket, and a bias."""

    weights: np.ndarray
    bias: float


def ngram_presence(text: str, seen: np.ndarray) -> None:
    """Set ``seen`` at the bucket of every character n-gram of the lower-cased text."""
    seen[:] = False
    text = " " + text.lower() + " "
    for start in range(0, len(text), BLOCK):
        part = text[start : start + BLOCK + max(ORDERS) - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, "<u4")
        rolled = codes * np.uint32(0x9E3779B1)
        for order in range(2, max(ORDERS) + 1):
            if len(codes) < order:
                break
            rolled = (rolled[:-1] ^ (rolled[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[order - 1 :]
            if order in ORDERS:
                mixed = (rolled ^ (rolled >> np.uint32(16))) * np.uint32(0xC2B2AE35)
                seen[mixed >> np.uint32(32 - BUCKET_BITS)] = True


def fit_ngram_model(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                    max_training_rows: int = MAX_TRAINING_ROWS, steps: int = 60, penalty: float = 1e-2) -> NgramModel:
    """Fit the classifier on about ``max_training_rows`` labelled documents.

    Rows of the held-out fold, without a label, or with contradictory labels
    are not used. Without both classes the model knows only the share of toxic
    rows (smoothed), and every score is that share.
    """

    def features(batches):
        seen = np.zeros(1 << BUCKET_BITS, bool)
        for batch in in_steps(batches, "text"):
            found = []
            for text in texts(batch, "text"):
                ngram_presence(text, seen)
                found.append(np.flatnonzero(seen).astype("<u4").tobytes())
            yield append(batch, ["label"], buckets=pa.array(found, pa.binary()))

    rows = map_text(labelled_sample(docs, labels, label, max_training_rows), features, "label int, buckets binary").toArrow()
    y = np.array(rows["label"].to_pylist(), float)
    found = []
    for chunk in rows["buckets"].chunks:  # views of the chunk's memory, not copies
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, "<i4")[chunk.offset : chunk.offset + len(chunk) + 1]
        found += [np.frombuffer(data, "<u4", (end - start) // 4, start) for start, end in zip(ends, ends[1:])]
    del rows
    return fit_log_count_ratios(found, y, steps, penalty)


def fit_log_count_ratios(found: list[np.ndarray], y: np.ndarray, steps: int, penalty: float) -> NgramModel:
    """Naive Bayes ratios, then logistic regression on the scaled features (Nesterov steps).

    ``found`` has the buckets of each document; it is emptied to free its memory.
    Both classes weigh the same.
    """
    size = 1 << BUCKET_BITS
    share = (y.sum() + 0.5) / (len(y) + 1)
    if len(y) == 0 or y.min() == y.max():
        return NgramModel(np.zeros(size, np.float32), math.log(share / (1 - share)))
    counts = np.zeros((2, size))
    for buckets, label in zip(found, y):
        counts[int(label), buckets] += 1
    ratio = np.log((counts[1] + 1) / (y.sum() + 2)) - np.log((counts[0] + 1) / ((1 - y).sum() + 2))
    ratio[(counts.sum(axis=0) < 3) | (np.abs(ratio) <= 0.1)] = 0.0
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    # Blocks of documents: the kept buckets in one array, and how many each document has.
    blocks = []
    for start in range(0, len(found), 100):
        kept = [buckets[ratio[buckets] != 0] for buckets in found[start : start + 100]]
        blocks.append((slice(start, start + len(kept)), np.concatenate(kept), np.array([len(k) for k in kept])))
    found.clear()

    def sweep(direction: np.ndarray, offset: float, react) -> tuple[np.ndarray, float]:
        """All documents' margins in a direction, and their reactions summed per feature and in total."""
        gradient, total, scaled = np.zeros(size), 0.0, direction * ratio
        for rows, flat, lengths in blocks:
            own = np.repeat(np.arange(len(lengths)), lengths)
            reaction = react(rows, np.bincount(own, weights=scaled[flat], minlength=len(lengths)) + offset)
            gradient += np.bincount(flat, weights=reaction[own], minlength=size)
            total += reaction.sum()
        return gradient * ratio, total

    # The largest curvature, by power iteration, sets the step length.
    steepest, offset, curvature = np.abs(ratio), 1.0, 1.0
    for _ in range(6):
        length = np.sqrt(steepest @ steepest + offset * offset) + 1e-12
        steepest, offset = sweep(steepest / length, offset / length, lambda rows, margin: weight[rows] * margin)
        curvature = np.sqrt(steepest @ steepest + offset * offset)
    rate = 1 / (0.3 * curvature + penalty)
    w, ahead, bias, bias_ahead = np.zeros(size), np.zeros(size), 0.0, 0.0
    for step in range(steps):
        gradient, total = sweep(ahead, bias_ahead, lambda rows, margin: weight[rows] * (
            1 / (1 + np.exp(-np.clip(margin, -50, 50))) - y[rows]))
        new, new_bias = ahead - rate * (gradient + penalty * ahead), bias_ahead - rate * total
        momentum = step / (step + 3)
        ahead, bias_ahead = new + momentum * (new - w), new_bias + momentum * (new_bias - bias)
        w, bias = new, new_bias
    margins = np.empty(len(y))

    def note(rows: slice, margin: np.ndarray) -> np.ndarray:
        margins[rows] = margin
        return margin

    sweep(w, bias, note)
    slope, offset = logistic_curve(margins, y, balanced=True)
    return NgramModel((slope * w * ratio).astype(np.float32), slope * bias + offset)


def score_texts(model: NgramModel, batch: list[str], seen: np.ndarray) -> np.ndarray:
    """The toxicity of whole texts; ``seen`` is scratch space of one flag per bucket."""
    margin = np.empty(len(batch))
    for i, text in enumerate(batch):
        ngram_presence(text, seen)
        margin[i] = model.weights[seen].sum(dtype=float) + model.bias
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def toxicity_scores(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``toxicity`` (0 to 1, higher is more toxic).

    One row per input row, repeated rows included. Null and empty texts have no
    n-gram but the padding and get a score close to the model's bias. Other
    columns of ``docs`` are neither read nor returned.
    """
    shared = broadcast_value(docs.sparkSession, model)

    def score(batches):
        seen = np.zeros(1 << BUCKET_BITS, bool)
        for batch in in_steps(batches, "text"):
            yield append(batch, ["doc_id"], toxicity=pa.array(score_texts(shared.value, texts(batch, "text"), seen)))

    return map_text(docs.select("doc_id", "text"), score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxicity double")


def keep_clean(docs: DataFrame, model: NgramModel, below: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose toxicity is under ``below``."""
    shared = broadcast_value(docs.sparkSession, model)

    def kernel(batches):
        seen = np.zeros(1 << BUCKET_BITS, bool)
        for batch in in_steps(batches, "text"):
            yield batch.filter(pa.array(score_texts(shared.value, texts(batch, "text"), seen) < below))

    return map_text(docs, kernel, docs.schema)
