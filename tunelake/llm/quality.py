"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is a set of surface features of the line
and of its two neighbours; adjacent labels influence each other. The marginal
probability of "good" (forward-backward), weighted by line length, gives the
share of good text, which a logistic curve turns into the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunelake.llm.calibration import logistic_curve
from tunelake.llm.columns import append, broadcast_value, in_steps, labelled_sample, map_text, texts

#: Labelled documents that a fit reads at most (about).
MAX_TRAINING_ROWS = 3_000
#: Surface features of one line.
FEATURES = ("letters", "upper case", "digits", "blanks", "sentence marks", "symbols", "distinct words", "word length",
            "length", "few words", "closed")

_KIND = np.full(256, 0, np.uint8)
_KIND[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_KIND[[ord(c) for c in "0123456789"]] = 2
_KIND[[ord(c) for c in " \t\r\v\f"]] = 3
_KIND[[ord(c) for c in ".,;:'\"()?-"]] = 4
_KIND[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 5


@dataclass
class LineField:
    """Evidence weights and offset of "good", gains of label changes, and the document curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    pair: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


def line_features(docs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every non-blank line with its neighbours', its length in bytes, and lines per document."""
    lines, counts = [], np.zeros(len(docs), np.int64)
    for i, text in enumerate(docs):
        own = [line for line in text.split("\n") if line and not line.isspace()]
        lines += own
        counts[i] = len(own)
    if not lines:
        return np.zeros((0, 3 * len(FEATURES))), np.zeros(0), counts
    raw = [line.encode("utf-8", "surrogatepass") for line in lines]
    sizes = np.array([len(line) for line in raw])
    starts = np.cumsum(sizes) - sizes
    kinds = _KIND[np.frombuffer(b"".join(raw), np.uint8)]
    share = [np.add.reduceat(kinds == kind, starts, dtype=np.int64) / sizes for kind in range(6)]
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    own = np.column_stack([
        *share, distinct / n_words, np.log(sizes / n_words), np.log(sizes), n_words < 4,
        [line[-1:] in b".!?" for line in raw]]).astype(float)
    first = np.zeros(len(lines), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    last = np.roll(first, -1)
    before[first], after[last] = own[first], own[last]
    return np.hstack([own, before, after]), sizes.astype(float), counts


def marginals(evidence: np.ndarray, pair: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward for all documents at once.

    ``evidence`` is each line's log-odds of "good", ``pair`` the 2 x 2 log-gains
    of adjacent labels. Returns the marginal of "good" per line and the expected
    number of each adjacent pair of labels per document. Documents are taken
    longest first, so step ``t`` touches only those that have a line ``t``.
    """
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    steps = int(counts.max(initial=0))
    alive = np.searchsorted(-counts[order], -np.arange(steps), side="left")
    gain = np.exp(pair)
    emit = np.column_stack([np.ones(len(evidence)), np.exp(np.clip(evidence, -30, 30))])
    emit /= emit.sum(axis=1, keepdims=True)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for t in range(steps):
        at = starts[: alive[t]] + t
        now = emit[at] if t == 0 else (forward[at - 1] @ gain) * emit[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((len(counts), 2, 2))
    for t in range(steps - 1, 0, -1):
        at = starts[: alive[t]] + t
        ahead = backward[at] * emit[at]
        joint = forward[at - 1][:, :, None] * gain * ahead[:, None, :]
        pairs[order[: alive[t]]] += joint / joint.sum(axis=(1, 2), keepdims=True)
        now = ahead @ gain.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def good_share(field: LineField, docs: list[str]) -> np.ndarray:
    """The length-weighted mean of the lines' marginals; a text without lines has share 0."""
    x, sizes, counts = line_features(docs)
    good, _ = marginals(((x - field.mean) / field.scale) @ field.weights[1:] + field.weights[0], field.pair, counts)
    doc = np.repeat(np.arange(len(docs)), counts)
    return np.bincount(doc, weights=good * sizes, minlength=len(docs)) / np.maximum(np.bincount(doc, weights=sizes, minlength=len(docs)), 1)


def document_scores(field: LineField, docs: list[str]) -> np.ndarray:
    share = np.clip(good_share(field, docs), 1e-4, 1 - 1e-4)
    return 1 / (1 + np.exp(-np.clip(field.slope * np.log(share / (1 - share)) + field.offset, -30, 30)))


def fit_line_field(docs: DataFrame, labels: DataFrame, label: str = "quality",
                   max_training_rows: int = MAX_TRAINING_ROWS) -> LineField:
    """Fit the field on about ``max_training_rows`` labelled documents.

    Documents are labelled, lines are not: all lines start with their
    document's label, and after a first fit the lines of bad documents that
    look good are relabelled, because bad documents often hold good passages.
    Rows of the held-out fold, without a label, or with contradictory labels
    are not used.
    """
    rows = labelled_sample(docs, labels, label, max_training_rows).toArrow()
    return fit_lines([t or "" for t in rows["text"].to_pylist()], np.array(rows["label"].to_pylist(), float))


def fit_lines(docs: list[str], y: np.ndarray, rounds: int = 2, steps: int = 80) -> LineField:
    """Maximise the conditional likelihood of the line labels by Nesterov steps."""
    x, _, counts = line_features(docs)
    width = x.shape[1]
    field = LineField(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)))
    if len(x) == 0 or y.min() == y.max():
        field.offset = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        field.slope = 0.0
        return field
    field.mean, field.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.hstack([np.ones((len(x), 1)), (x - field.mean) / field.scale])
    doc = np.repeat(np.arange(len(docs)), counts)
    good = y[doc]
    inner = np.flatnonzero(doc[1:] == doc[:-1])
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) / np.maximum(counts, 1)
    for _ in range(rounds):
        seen = np.zeros((2, 2))
        np.add.at(seen, (good[inner].astype(int), good[inner + 1].astype(int)), weight[doc[inner]])
        w, ahead = np.zeros(width + 1), np.zeros(width + 1)
        pair, pair_ahead = np.zeros((2, 2)), np.zeros((2, 2))
        rate = 4.0 / (weight[doc] @ (x * x).sum(axis=1) + 4.0) * 4
        for step in range(steps):
            chance, pairs = marginals(x @ ahead, pair_ahead, counts)
            new = ahead + rate * (x.T @ (weight[doc] * (good - chance)) - 1e-4 * ahead)
            new_pair = pair_ahead + rate * (seen - np.tensordot(weight, pairs, 1) - 1e-3 * pair_ahead)
            momentum = step / (step + 3)
            ahead, pair_ahead = new + momentum * (new - w), new_pair + momentum * (new_pair - pair)
            w, pair = new, new_pair
        alone = x @ w > 0
        good = np.where(y[doc] == 1, 1.0, alone.astype(float))
        none_bad = np.bincount(doc, weights=1 - good, minlength=len(docs)) == 0
        good[(y[doc] == 0) & none_bad[doc]] = 0.0
    field.weights, field.pair = w, pair
    share = np.clip(good_share(field, docs), 1e-4, 1 - 1e-4)
    field.slope, field.offset = logistic_curve(np.log(share / (1 - share)), y)
    return field


def quality_scores(docs: DataFrame, field: LineField) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``quality`` (0 to 1, higher is better).

    One row per input row, repeated rows included. Null, empty and blank texts
    have no good line and get the lowest score. Other columns of ``docs`` are
    neither read nor returned.
    """
    shared = broadcast_value(docs.sparkSession, field)

    def score(batches):
        for batch in in_steps(batches, "text"):
            yield append(batch, ["doc_id"], quality=pa.array(document_scores(shared.value, texts(batch, "text"))))

    return map_text(docs.select("doc_id", "text"), score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality double")


def keep_good(docs: DataFrame, field: LineField, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose quality is at least ``least``."""
    shared = broadcast_value(docs.sparkSession, field)

    def kernel(batches):
        for batch in in_steps(batches, "text"):
            yield batch.filter(pa.array(document_scores(shared.value, texts(batch, "text")) >= least))

    return map_text(docs, kernel, docs.schema)
