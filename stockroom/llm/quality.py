"""Document quality by a conditional random field over lines.

Each line is good or bad. The field sees a line's features and those of the lines
before and after it, and how states follow each other. A document's figure is the
share of its text in good lines: forward-backward marginals weighted by line length.

Labels are known per document only. Lines of good documents are good. In bad ones the
field is fitted twice: first with every line bad, then with the lines bad that the first
field finds so, which frees ordinary lines between the bad ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stockroom.llm.batches import bounded_sample, pieces, texts_of
from stockroom.llm.toxicity import calibrate, logistic

# Documents of each label that the field is fitted on, at most about.
DOCS_PER_LABEL = 1500
STEPS = 150

SYMBOLS = re.compile(r"[^\w\s.,;:'’?-]")
FEATURES = ("words", "capitals", "symbols", "digits", "repeats", "word length", "ends a sentence",
            "seen before", "short")


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and lengths of the non-blank lines of a text."""
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    rows, seen = np.zeros((len(lines), len(FEATURES)), dtype=np.float32), set()
    for i, line in enumerate(lines):
        words, size = line.split(), len(line)
        count = len(words)
        rows[i] = (np.log1p(count) / 5, (line != (low := line.lower())) and
                   sum(map(str.isupper, line)) / size, len(SYMBOLS.findall(line)) / size,
                   sum(map(str.isdigit, line)) / size if not line.isalpha() else 0,
                   1 - len(set(words)) / count, min(size / count / 20, 2),
                   line.rstrip()[-1] in ".!?", low in seen, count < 4)
        seen.add(low)
    return rows, np.fromiter(map(len, lines), dtype=np.float64, count=len(lines))


def with_neighbours(rows: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines around it (0 at the ends) and a constant."""
    padded = np.pad(rows, ((1, 1), (0, 0)))
    return np.hstack([padded[1:-1], padded[:-2], padded[2:], np.ones((len(rows), 1), np.float32)])


def marginals(unary: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``unary`` holds the log-odds of "good" for all lines, chain after chain. ``change``
    is the 2 x 2 table of log-potentials. Returns each line's probability of being good and
    the expected number of each change of state, summed over all chains.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes, longest = lengths[order], int(lengths.max(initial=0))
    open_at = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(longest)]
    step = np.exp(change)
    emit = np.column_stack([np.exp(-np.maximum(unary, 0)), np.exp(np.minimum(unary, 0))])
    forward, backward = np.empty((len(unary), 2)), np.ones((len(unary), 2))
    for t, n in enumerate(open_at):
        here = starts[:n] + t
        state = emit[here] * (forward[here - 1] @ step if t else 1.0)
        forward[here] = state / state.sum(axis=1, keepdims=True)
    changes = np.zeros((2, 2))
    for t in range(longest - 2, -1, -1):
        here = starts[:open_at[t + 1]] + t
        after = emit[here + 1] * backward[here + 1]
        both = forward[here][:, :, None] * step * after[:, None, :]
        changes += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = after @ step.T
        backward[here] = back / back.sum(axis=1, keepdims=True)
    joint = forward * backward
    return joint[:, 1] / joint.sum(axis=1), changes


@dataclass
class LineField:
    """Weights of the field and the curve from the share of good text to a probability."""

    weights: np.ndarray
    change: np.ndarray
    slope: tuple[float, ...] = (8.0,)
    offset: float = -4.0

    def good_share(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted mean marginal per document; 0 for one without lines."""
        lengths = np.array([len(rows) for rows, _ in documents])
        share = np.zeros(len(documents))
        if lengths.sum():
            unary = np.concatenate([with_neighbours(rows) @ self.weights for rows, _ in documents])
            good, _ = marginals(unary, lengths, self.change)
            filled, sizes = lengths > 0, np.concatenate([size for _, size in documents])
            starts = (np.cumsum(lengths) - lengths)[filled]
            share[filled] = np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)
        return share

    def score(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return logistic(self.good_share(documents)[:, None] @ np.asarray(self.slope) + self.offset)


def fit_field(documents: list[np.ndarray], good: np.ndarray) -> LineField:
    """Fit the field by gradient steps on the likelihood of the lines' states."""
    documents, good = [d for d in documents if len(d)], good[[len(d) > 0 for d in documents]]
    lengths = np.array([len(d) for d in documents])
    inputs = np.concatenate([with_neighbours(d) for d in documents]).astype(np.float64)
    document_good = np.repeat(good, lengths).astype(np.float64)
    first = np.zeros(len(inputs), dtype=bool)
    first[np.cumsum(lengths) - lengths] = True
    states = document_good
    weights, change = np.zeros(inputs.shape[1]), np.zeros((2, 2))
    for _ in range(2):
        pairs = 2 * states[:-1] + states[1:]
        seen = np.bincount(pairs[~first[1:]].astype(int), minlength=4).reshape(2, 2)
        speed = [np.zeros_like(weights), np.zeros_like(change)]
        size = [np.zeros_like(weights), np.zeros_like(change)]
        for step in range(1, STEPS + 1):
            p, expected = marginals(inputs @ weights, lengths, change)
            slopes = (inputs.T @ (states - p) / len(inputs) - 1e-4 * weights,
                      (seen - expected) / len(inputs) - 1e-4 * change)
            for k, (value, slope) in enumerate(zip((weights, change), slopes, strict=True)):
                speed[k] = 0.9 * speed[k] + 0.1 * slope
                size[k] = 0.99 * size[k] + 0.01 * slope * slope
                value += 0.1 * (speed[k] / (1 - 0.9 ** step)) / (np.sqrt(size[k] / (1 - 0.99 ** step)) + 1e-8)
        p, _ = marginals(inputs @ weights, lengths, change)
        states = np.where(document_good > 0, 1.0, (p > 0.5).astype(float))
    return LineField(weights, change)


def fit_quality(labelled: DataFrame, label_col: str = "quality", text_col: str = "text",
                id_col: str = "doc_id", docs_per_label: int = DOCS_PER_LABEL) -> LineField:
    """Fit on about ``docs_per_label`` documents of each label at most, chosen by their ids.

    Only line features of those documents come to the driver. Four fifths fit the field,
    the rest the curve to probabilities. Rows with a null label are left out; without
    both labels the field stays neutral.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = [line_features(text) for text in texts_of(piece, "text")]
            yield pa.RecordBatch.from_arrays(
                [piece.column("good"), piece.column("place"),
                 pa.array([rows.tobytes() for rows, _ in found], pa.binary()),
                 pa.array([sizes.tobytes() for _, sizes in found], pa.binary())],
                names=["good", "place", "rows", "sizes"])

    sample = bounded_sample(labelled, label_col, id_col, docs_per_label)
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(5))
    known = sample.select((F.col(label_col) > 0).cast("int").alias("good"), place.alias("place"),
                          F.col(text_col).alias("text"), F.col(id_col).cast("string").alias("id"))
    found = (known.mapInArrow(describe, "good int, place long, rows binary, sizes binary")
             .toPandas().sort_values(["place", "good", "rows"]))
    documents = [(np.frombuffer(r, np.float32).reshape(-1, len(FEATURES)), np.frombuffer(s))
                 for r, s in zip(found["rows"], found["sizes"], strict=True)]
    good, fitted = found["good"].to_numpy(), (found["place"] > 0).to_numpy()
    if len(set(good[fitted])) < 2:
        return LineField(np.zeros(3 * len(FEATURES) + 1), np.zeros((2, 2)), (1.0,), -0.5)
    field = fit_field([d for (d, _), f in zip(documents, fitted, strict=True) if f], good[fitted])
    if len(set(good[~fitted])) == 2:
        rest = [d for d, f in zip(documents, fitted, strict=True) if not f]
        field.slope, field.offset = calibrate(field.good_share(rest)[:, None], good[~fitted])
    return field


def score_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Quality of every whole text: id, ``score`` (0 to 1) and ``predicted`` (score at least 0.5).

    A null, empty or blank text has no good line and scores as a text of bad lines does.
    Repeated rows get equal scores; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(field)
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = model.value.score([line_features(text) for text in texts_of(piece, "text")])
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(found)], names=["id", "score"])

    scored = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        score, f"id {id_type}, score double")
    return scored.select(F.col("id").alias(id_col), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
