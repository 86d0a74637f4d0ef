"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from stockroom.llm.batches import bounded_sample, pieces

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
# Labelled documents per language that the counts are taken from.
DOCS_PER_LANGUAGE = 5000
SMOOTHING = 0.5
UNDETERMINED = "und"

_MIX = np.uint32(0x9E3779B1)


# Between two texts lie so many blanks that no n-gram reaches from one into the other.
_APART = " " * max(ORDERS)


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points of all texts, blanks around each, and where each text's n-grams start."""
    lowered = pc.binary_join_element_wise(_APART, pc.utf8_lower(texts.fill_null("")), "")
    lengths = pc.utf8_length(lowered).to_numpy(zero_copy_only=False)
    codes = np.frombuffer(("".join(lowered.to_pylist()) + _APART[1:]).encode("utf-32-le"), dtype=np.uint32)
    return codes, np.concatenate([[0], np.cumsum(lengths[:-1], dtype=np.int64)])


def _buckets(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash bucket of the n-gram that ends at each character from the last blank before the first text."""
    mixed = codes * _MIX
    for back in range(1, order):
        mixed = (mixed ^ np.roll(codes, back)) * _MIX
    mixed ^= mixed >> np.uint32(15)
    return ((mixed * _MIX) >> np.uint32(16))[len(_APART) - 1:]


def count_ngrams(labelled: DataFrame, label_col: str, text_col: str) -> DataFrame:
    """Occurrences ``n`` of each n-gram bucket per label, summed over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for piece in pieces(batches, "text"):
            labels = piece.column("label").to_pylist()
            for label in set(labels):
                mine = piece.filter(pc.equal(piece.column("label"), label))
                codes, _ = _codes(mine.column("text"))
                total = totals.setdefault(label, np.zeros(BUCKETS, dtype=np.int64))
                for order in ORDERS:
                    total += np.bincount(_buckets(codes, order), minlength=BUCKETS)
        for label, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(used), pa.string()), pa.array(used, pa.int64()),
                 pa.array(total[used], pa.int64())], names=["label", "bucket", "n"])

    rows = labelled.select(labelled[label_col].cast("string").alias("label"),
                           labelled[text_col].alias("text"))
    counted = rows.mapInArrow(count, "label string, bucket long, n long")
    return counted.groupBy("label", "bucket").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame, label_col: str = "lang", text_col: str = "text",
                  id_col: str = "doc_id",
                  docs_per_language: int = DOCS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per bucket (buckets x languages).

    At most about ``docs_per_language`` documents of each language are counted, so
    the matrix and the work to fill it have a fixed size. Rows without a label are left out.
    """
    sample = bounded_sample(labelled, label_col, id_col, docs_per_language)
    counts = count_ngrams(sample, label_col, text_col).toArrow()
    languages = sorted(set(counts["label"].to_pylist()))
    matrix = np.full((BUCKETS, len(languages)), SMOOTHING)
    column = {name: i for i, name in enumerate(languages)}
    places = np.array([column[x] for x in counts["label"].to_pylist()], dtype=np.int64)
    matrix[counts["bucket"].to_numpy(), places] += counts["n"].to_numpy()
    return languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def identify_languages(docs: DataFrame, languages: list[str], log_probs: np.ndarray,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of every whole text and its posterior probability.

    Returns the id, ``lang_pred`` and ``score`` per row. A text that is null, empty or
    without a letter is ``und`` with score 0, and so is every text if no language was
    learned. Repeated rows get equal answers; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast((languages, log_probs))
    id_type = docs.schema[id_col].dataType.simpleString()

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = model.value
        for piece in pieces(batches, "text", 1 << 20):
            texts = piece.column("text")
            worded = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(
                zero_copy_only=False)
            if not names:
                worded = np.zeros(len(texts), dtype=bool)
            best, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
            if worded.any():
                codes, starts = _codes(texts)
                total = np.zeros((len(texts), len(names)))
                for order in ORDERS:
                    total += np.add.reduceat(table[_buckets(codes, order)], starts, axis=0,
                                             dtype=np.float64)
                best = total.argmax(axis=1)
                score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            labels = [names[b] if w else UNDETERMINED for b, w in zip(best, worded, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(labels, pa.string()), pa.array(score * worded)],
                names=["id", "lang_pred", "score"])

    found = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        identify, f"id {id_type}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)
