"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict rules find the plain cases. Looser generators propose further, overlapping spans,
such as the phone number in front of a card number, which the strict rules read as one
number that is too long. Boosted trees rate every proposal by its format and its context,
having learned from the spans the rules accept and those they refuse. A kind's threshold is
set on documents left out of the fit, so that nearly all of its accepted spans would pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stockroom.llm.batches import pieces, texts_of
from stockroom.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
# Share of accepted held-out spans that a threshold lets pass.
PASSING = 0.98

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")
DIGIT = re.compile(r"[0-9]")
# A match never starts inside a run of digits; saying so keeps long runs from being tried at each.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
GROUP = re.compile(r"[^ ]+")

Span = tuple[int, int, int]  # kind as a place in KINDS, start, end


def luhn(digits: str) -> bool:
    """Check digit of a card number."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _emails(text: str, domain: re.Pattern) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = domain.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield 0, start, end
        at = text.find("@", max(end, at + 1))


def accepted(kind: int, match: str) -> bool:
    """Whether a match passes its kind's check."""
    if kind == 1:
        numbers = [part.lstrip("0") or "0" for part in match.split(".")]
        return all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    digits = digits_of(match)
    if kind == 2:
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == 0 or 9 <= len(digits) <= 15


def strict_spans(text: str) -> list[Span]:
    """Spans the rules accept, leftmost and without overlap within a kind, by start and kind."""
    found = list(_emails(text, DOMAIN))
    if DIGIT.search(text):
        for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if accepted(kind, m.group())]
    return sorted(found, key=lambda span: (span[1], span[0]))


def proposals(text: str) -> list[Span]:
    """Everything that might be personal data; spans may overlap."""
    found = set(_emails(text, LOOSE_DOMAIN))
    if DIGIT.search(text):
        found.update((1, *m.span()) for m in IP.finditer(text))
        for kind, pattern, least in ((2, CARD, 10), (3, PHONE, 7)):
            for match in pattern.finditer(text):
                # Runs of blank-separated groups: a phone number starts at its plus, a card
                # number at any group. Twenty groups hold any number there is.
                groups = [g.span() for g in GROUP.finditer(match.group())]
                for i in range(len(groups) if kind == 2 else 1):
                    for _, stop in groups[i:i + 20]:
                        start, end = match.start() + groups[i][0], match.start() + stop
                        if least <= len(digits_of(text[start:end])) <= 20 and text[end - 1].isdigit():
                            found.add((kind, start, end))
    return sorted(found, key=lambda span: (span[1], span[0], span[2]))


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a proposal."""
    kind, start, end = span
    part = text[start:end]
    digits = digits_of(part)
    before, after = text[start - 1:start], text[end:end + 1]
    groups = re.findall(r"[0-9]+", part)
    return [kind == 0, kind == 1, kind == 2, kind == 3, end - start, len(digits), len(groups),
            max(map(len, groups), default=0), min(map(len, groups), default=0), part.count("."),
            part.count(" "), part.count("("), luhn(digits) if len(digits) > 1 else 0,
            kind == 1 and accepted(1, part), before.isalnum(), after.isalnum(),
            after == " " and text[end + 1:end + 2].isdigit(), before == " " and text[start - 2:start - 1].isdigit()]


@dataclass
class Redactor:
    """Fitted trees and the threshold of each kind; without trees only the rules speak."""

    trees: BoostedTrees | None = None
    thresholds: tuple[float, ...] = (1.0,) * len(KINDS)

    def spans(self, text: str) -> list[tuple[int, int, int, bool]]:
        """Accepted spans and added ones (kind, start, end, accepted), by start and kind.

        An added span overlaps no accepted one and no better-rated addition.
        """
        strict = strict_spans(text)
        found = [(*span, True) for span in strict]
        if self.trees is not None:
            taken = bytearray(len(text))
            for _, start, end in strict:
                taken[start:end] = b"\x01" * (end - start)
            rest = [p for p in proposals(text) if taken.find(1, p[1], p[2]) < 0]
            if rest:
                rated = self.trees.predict(np.array([describe(text, p) for p in rest], dtype=float))
                for rating, span in sorted(zip(rated, rest, strict=True), key=lambda r: (-r[0], r[1])):
                    if rating >= self.thresholds[span[0]] and taken.find(1, span[1], span[2]) < 0:
                        taken[span[1]:span[2]] = b"\x01" * (span[2] - span[1])
                        found.append((*span, False))
        return sorted(found, key=lambda span: (span[1], span[0], span[2]))


def fit_redactor(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Redactor:
    """Learn from the proposals in all documents.

    Proposals with equal features are counted where they are, so the driver gets each format and
    context once, however many documents have it. If the rules accept or refuse none of them
    there is nothing to learn, and the redactor applies the rules alone.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows, labels, held = [], [], []
            for text, out in zip(texts_of(piece, "text"), piece.column("held").to_pylist(), strict=True):
                strict = set(strict_spans(text))
                for span in proposals(text):
                    # Left out are parts of accepted spans, and what the rules would accept if it
                    # stood alone: whether that is personal data is what the trees are asked.
                    alone = (span[0], 0, span[2] - span[1]) in strict_spans(text[span[1]:span[2]])
                    if span in strict or not alone and all(span[2] <= a or span[1] >= b for _, a, b in strict):
                        rows.append([float(v) for v in describe(text, span)])
                        labels.append(span in strict)
                        held.append(out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.bool_()),
                 pa.array(held, pa.bool_())], names=["features", "accepted", "held"])

    place = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("personal")), F.lit(5))
    known = (docs.select((place == 0).alias("held"), docs[text_col].alias("text"))
             .mapInArrow(gather, "features array<double>, accepted boolean, held boolean")
             .groupBy("features", "accepted", "held").count().toPandas())
    if known.empty:
        return Redactor()
    rows = np.array(known["features"].tolist())
    # In a fixed order, so that a rerun adds up to the same trees.
    order = np.lexsort([known["held"], known["accepted"], *rows.T])
    rows, held, labels, times = (rows[order], known["held"].to_numpy()[order],
                                 known["accepted"].to_numpy(dtype=float)[order], known["count"].to_numpy()[order])
    if len(set(labels[~held])) < 2:
        return Redactor()
    trees = BoostedTrees().fit(rows[~held], labels[~held], times[~held])
    rated, thresholds = trees.predict(rows), []
    for kind in range(len(KINDS)):
        passing = held & (labels > 0) & (rows[:, kind] > 0)
        thresholds.append(max(0.5, float(np.quantile(rated[passing], 1 - PASSING, weights=times[passing],
                                                     method="inverted_cdf"))) if passing.any() else 0.9)
    return Redactor(trees, tuple(thresholds))


def find_personal_data(docs: DataFrame, redactor: Redactor, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """All spans of personal data per row: the id and ``spans`` by start, then kind.

    A span has its kind, start and end in characters, and whether the rules alone accept it.
    Null and empty texts have none; repeated rows get equal spans; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(redactor)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("accepted", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = [[{"kind": KINDS[k], "start": a, "end": b, "accepted": ok}
                      for k, a, b, ok in model.value.spans(text)] for text in texts_of(piece, "text")]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(found, pa.list_(span))], names=["id", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInArrow(find, f"id {id_type}, spans array<struct<kind:string,start:long,end:long,accepted:boolean>>")
            .withColumnRenamed("id", id_col))


def spans_as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, redactor: Redactor, text_col: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in ``<email>``.

    All other columns and null texts stay as they are. Of overlapping spans the first names
    the replacement, which covers them all.
    """
    model = docs.sparkSession.sparkContext.broadcast(redactor)

    def clean(text: str | None) -> str | None:
        kept, end = [], 0
        for kind, start, stop, _ in model.value.spans(text) if text else ():
            if start >= end:
                kept += [text[end:start], f"<{KINDS[kind]}>"]
            end = max(end, stop)
        return "".join([*kept, text[end:]]) if kept else text

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_col):
            place = piece.schema.get_field_index(text_col)
            texts = pa.array(map(clean, piece.column(place).to_pylist()), piece.column(place).type)
            yield piece.set_column(place, piece.schema.field(place), texts)

    return docs.mapInArrow(apply, docs.schema)
