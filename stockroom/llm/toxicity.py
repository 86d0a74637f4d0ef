"""Toxicity by two Kneser-Ney word models, one of toxic and one of ordinary text.

In each model a word has its discounted share of the class's counts; the mass taken
away follows counts shared by both classes, so a rare expression is about as likely
under either model. A word too rare to have a share of its own is judged by its opening
letters, counted the Kneser-Ney way: by how many different words continue them. An
unseen inflection of an insult is so recognised by its stem.

A document is scored by two figures: the difference of its length-normalised
log-likelihoods under the two models, and the ratio of the single word that speaks most
for the toxic one, so that an insult in a long text counts as it does in a short one.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from stockroom.llm.batches import pieces, texts_of

WORD = re.compile(r"[^\W\d_]+")
# Large for a discount, as most words are rare: it keeps chance finds from speaking loudly.
DISCOUNT = 3.5
# Opening letters that a rare word is judged by, longest first.
STEMS = (6, 5, 4)
# A word needs this many documents, and a stem this many words, to count on its own.
LEAST_SEEN = 4
# Text split into words at once. Words as Python strings take many times the text's memory.
PIECE_BYTES = 1 << 20
CALIBRATION_DOCS = 20_000
REMEMBERED_WORDS = 300_000


def hashed(forms: list[str]) -> np.ndarray:
    """A 64-bit hash of each word or stem."""
    return np.frombuffer(b"".join(hashlib.blake2b(f.encode(), digest_size=8).digest() for f in forms), np.uint64)


@dataclass
class WordRatios:
    """Log-likelihood ratios (toxic to ordinary) of words and stems, and their calibration.

    ``forms`` holds the hashes of words and stems, ascending: 16 bytes for each with its ratio,
    so that a large vocabulary can be sent to every task whole.
    """

    forms: np.ndarray
    ratios: np.ndarray
    weights: tuple[float, float] = (1.0, 1.0)
    offset: float = -4.0
    _memory: dict[str, float] = field(default_factory=dict, repr=False)

    def of(self, words: list[str]) -> list[float]:
        """Ratio of each word, else of its longest known stem, else 0. Stems end in a hyphen."""
        found = np.full(len(words), np.nan)
        for letters in (0, *STEMS) if len(self.forms) else ():
            rest = [i for i in np.flatnonzero(np.isnan(found)).tolist() if len(words[i]) >= letters]
            keys = hashed([words[i][:letters] + "-" if letters else words[i] for i in rest])
            place = np.minimum(np.searchsorted(self.forms, keys), len(self.forms) - 1)
            found[rest] = np.where(self.forms[place] == keys, self.ratios[place], np.nan)
        return np.nan_to_num(found).tolist()

    def figures(self, texts: list[str]) -> np.ndarray:
        """Mean and highest log-ratio of each text's words; 0 for a text without words."""
        split = [WORD.findall(text.lower()) for text in texts]
        memory = self._memory
        if len(memory) > REMEMBERED_WORDS:
            memory.clear()
        new = list(set(itertools.chain.from_iterable(split)).difference(memory))
        memory.update(zip(new, self.of(new), strict=True))
        found = np.zeros((len(texts), 2))
        for i, words in enumerate(split):
            if words:
                ratios = [memory[word] for word in words]
                found[i] = sum(ratios) / len(ratios), max(ratios)
        return found

    def score(self, figures: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        return logistic(figures @ np.asarray(self.weights) + self.offset)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def count_documents(labelled: DataFrame, label_col: str, text_col: str) -> DataFrame:
    """In how many ``toxic`` and ``ordinary`` documents each word occurs."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(texts_of(piece, "text"), piece.column("toxic").to_pylist(),
                                   strict=True):
                for word in set(WORD.findall(text.lower())):
                    counts.setdefault(word, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts, pa.string()), pa.array([c[1] for c in counts.values()], pa.int64()),
                 pa.array([c[0] for c in counts.values()], pa.int64())],
                names=["word", "toxic", "ordinary"])

    rows = labelled.select(labelled[text_col].alias("text"),
                           (labelled[label_col] > 0).cast("int").alias("toxic"))
    return (rows.filter("toxic is not null").mapInArrow(split, "word string, toxic long, ordinary long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def fit_word_ratios(labelled: DataFrame, label_col: str = "toxic", text_col: str = "text") -> WordRatios:
    """Count words and stems over all labelled rows and compare the two models.

    The counting is a grouped aggregation. Every form seen often enough comes to the driver,
    so the model grows with the vocabulary. Rows with a null label are left out.
    Without rows of both classes every ratio is 0.
    """
    seen = [F.col(c) > 0 for c in ("toxic", "ordinary")]
    forms = [F.struct(F.lit(0).alias("letters"), F.col("word").alias("form"), "toxic", "ordinary")]
    forms += [F.struct(F.lit(n).alias("letters"),
                       F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("-")))
                       .alias("form"),
                       seen[0].cast("long").alias("toxic"), seen[1].cast("long").alias("ordinary"))
              for n in STEMS]
    counts = (count_documents(labelled, label_col, text_col).select(F.inline(F.array(*forms)))
              .filter("form is not null").groupBy("letters", "form")
              .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
              .persist(StorageLevel.DISK_ONLY))
    both = F.col("toxic") + F.col("ordinary")

    def hash_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hashed(batch.column("form").to_pylist()).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("ratio")], names=["form", "ratio"])

    try:
        levels = counts.groupBy("letters").agg(
            F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"),
            *[F.sum(F.least(c, F.lit(DISCOUNT))).alias(f"{c}_freed") for c in ("toxic", "ordinary")]).collect()
        levels = [level for level in levels if level.toxic and level.ordinary]
        ratio = F.lit(None).cast("double")
        for level in levels:
            shared = both / (level.toxic + level.ordinary)
            toxic = (F.greatest(F.col("toxic") - DISCOUNT, F.lit(0.0))
                     + level.toxic_freed * shared) / level.toxic
            ordinary = (F.greatest(F.col("ordinary") - DISCOUNT, F.lit(0.0))
                        + level.ordinary_freed * shared) / level.ordinary
            ratio = F.when(F.col("letters") == level.letters, F.log(toxic / ordinary)).otherwise(ratio)
        found = (counts.filter(both >= LEAST_SEEN).select("form", ratio.alias("ratio"))
                 .filter("ratio is not null").mapInArrow(hash_forms, "form long, ratio double").toArrow())
    finally:
        counts.unpersist()
    forms = found["form"].to_numpy().view(np.uint64)
    order = np.argsort(forms)
    return WordRatios(forms[order], found["ratio"].to_numpy()[order])


def _figures(docs: DataFrame, id_col: str, text_col: str, model, extra: list) -> DataFrame:
    """Per row the two figures and the score; ``extra`` columns are carried along."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = model.value
        for piece in pieces(batches, "text", PIECE_BYTES):
            figures = ratios.figures(texts_of(piece, "text"))
            yield (piece.drop_columns(["text"]).append_column("mean", pa.array(figures[:, 0]))
                   .append_column("highest", pa.array(figures[:, 1]))
                   .append_column("score", pa.array(ratios.score(figures))))

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), *extra)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(apply, f"{kept}, mean double, highest double, score double")


def calibrate(figures: np.ndarray, labels: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Weights and offset of the logistic curve from figures to probabilities.

    A small pull towards 0 keeps them finite where the labels separate cleanly.
    """
    inputs = np.column_stack([figures, np.ones(len(figures))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = logistic(inputs @ weights)
        slope = inputs.T @ (p - labels) + 0.01 * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return tuple(weights[:-1].tolist()), float(weights[-1])


def fit_toxicity(labelled: DataFrame, label_col: str = "toxic", text_col: str = "text",
                 id_col: str = "doc_id",
                 calibration_docs: int = CALIBRATION_DOCS) -> WordRatios:
    """Fit the word models and calibrate scores on labelled documents they have not seen.

    Nine tenths of the ids feed the counts. Of the rest, about ``calibration_docs``
    documents at most set the curve that turns figures into a probability.
    """
    share = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(10))
    model = fit_word_ratios(labelled.filter(share > 0), label_col, text_col)
    rest = labelled.filter((share == 0) & F.col(label_col).isNotNull())
    size = rest.count()
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("calibration")), F.lit(1 << 20))
    rest = rest.filter(place < int((1 << 20) * min(1.0, calibration_docs / max(size, 1))))
    shared = labelled.sparkSession.sparkContext.broadcast(model)
    known = _figures(rest, id_col, text_col, shared,
                     [rest[label_col].cast("double").alias("toxic")]).toArrow()
    toxic = known["toxic"].to_numpy()
    if 0 < toxic.sum() < len(toxic):
        figures = np.column_stack([known["mean"].to_numpy(), known["highest"].to_numpy()])
        model.weights, model.offset = calibrate(figures, toxic)
    return model


def score_toxicity(docs: DataFrame, model: WordRatios, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score every whole text: id, ``score`` (0 to 1) and ``predicted`` (score at least 0.5).

    A null or empty text has figures of 0 and gets the low score of neutral text. Repeated
    rows get equal scores; other columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _figures(docs, id_col, text_col, shared, []).select(
        F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: WordRatios, text_col: str = "text") -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_col, PIECE_BYTES):
            scores = shared.value.score(shared.value.figures(texts_of(piece, text_col)))
            yield piece.filter(pa.array(scores < 0.5))

    return docs.mapInArrow(keep, docs.schema)
