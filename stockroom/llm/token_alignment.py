"""Alignment of two tokenizers over the same texts, to carry what is known per token from one to the other.

The first is a byte-level BPE of the ``tokenizers`` library, the second a ``sentencepiece``
model. Both report which characters a token spans; these spans are the coarse cuts. Where a
token ends inside a character (byte-level tokens of multibyte characters, byte-fallback
pieces) its own bytes tell how far it reaches. Offsets at which tokens of both end split a
text into groups, and tokens that share a byte are linked. How many documents hold a link
says how far it can be trusted.

Neither tokenizer lets a token reach across a blank between two words, so each distinct word
is aligned once and reused.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from stockroom.llm.batches import pieces, stored, texts_of

# A blank between two words: both tokenizers begin a token with it.
BETWEEN_WORDS = re.compile(r" (?=\S)(?<=\S )")
WORDS_AT_ONCE = 1000
CACHED_WORDS = 700_000
CACHED_WORD_CHARS = 64
# Links held by more than one in this many documents are sent to every task. A document holds
# few thousand links, so there are at most this many times that, however large the corpus.
FREQUENT_SHARE = 8192


def _byte_of_character() -> dict[str, int]:
    """The printable stand-in that byte-level vocabularies write for each byte."""
    printable = {b for b in range(256) if chr(b).isprintable() and not chr(b).isspace() and b != 0xAD}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    fallback = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(fallback[1]) if fallback else piece.replace("▁", " ").encode()


class WordAligner:
    """Aligned tokens of words, each worked out once.

    An alignment is (groups as text, links as bytes, tokens of the first, tokens of the second);
    it is None where the tokens do not spell the word. A link is a 64-bit number, the first
    tokenizer's id in its upper half.
    """

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self._byte_level = Tokenizer.from_str(byte_tokenizer)
        self._byte_level.encode_special_tokens = True
        self._pieces = SentencePieceProcessor(model_proto=piece_model)
        byte_of = _byte_of_character()
        self._a_bytes = {i: bytes(map(byte_of.__getitem__, token)) for token, i in
                         json.loads(byte_tokenizer)["model"]["vocab"].items()}
        self._b_bytes = [_piece_bytes(self._pieces.id_to_piece(i)) for i in range(self._pieces.get_piece_size())]
        self._known: dict[str, tuple | None] = {}

    def _byte_level_tokens(self, text: str, data: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and the byte at which each token ends."""
        encoded = self._byte_level.encode(text, add_special_tokens=False)
        own = [self._a_bytes[i] for i in encoded.ids]
        if b"".join(own) != data:
            return None
        spans = np.fromiter(itertools.chain.from_iterable(encoded.offsets), np.int64).reshape(-1, 2)
        if len(text) < len(data):
            begins = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
            spans = np.append(np.flatnonzero(begins), len(data))[spans]
        return np.array(encoded.ids), self._ends(spans, np.append(spans[1:, 0], len(data)) < spans[:, 1], own)

    def _piece_tokens(self, text: str, data: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """As ``_byte_level_tokens``; the model itself puts the leading blank before the text."""
        found = self._pieces.encode(text[1:], return_type="proto").pieces
        ids, begins, ends = (np.array(part) for part in (
            [p.id for p in found], [p.begin for p in found], [p.end for p in found]))
        own = [self._b_bytes[i] for i in ids.tolist()]
        if b"".join(own) != data:
            return None
        # All but the last piece of a character span nothing, as does a leading blank on its own.
        return ids, self._ends(np.stack([begins, ends], axis=1) + 1, begins == ends, own)

    @staticmethod
    def _ends(spans: np.ndarray, inside: np.ndarray, own: list[bytes]) -> np.ndarray:
        """Ends of spans; a token that ends ``inside`` a character reaches as far as its own bytes."""
        return np.where(inside, np.cumsum([len(token) for token in own]), spans[:, 1])

    def _align(self, words: list[str]) -> list[tuple | None]:
        """Alignments of words that follow each other, a blank before each."""
        text = " " + " ".join(words)
        data = text.encode()
        a, b = self._byte_level_tokens(text, data), self._piece_tokens(text, data)
        if a is None or b is None:
            return [None] if len(words) == 1 else [self._align([word])[0] for word in words]
        (a_ids, a_ends), (b_ids, b_ends) = a, b
        # Between two neighbouring cuts lies one token of each, so each stretch is one link.
        stretches, shared = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends)
        links = (a_ids[np.searchsorted(a_ends, stretches)].astype(np.uint64) << np.uint64(32)) | \
            b_ids[np.searchsorted(b_ends, stretches)].astype(np.uint64)
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        if not np.isin(word_ends, shared).all():
            raise ValueError("a token reaches across the blank between two words")
        a_text, b_text = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
        a_cuts, b_cuts = (np.searchsorted(e, shared, "right").tolist() for e in (a_ends, b_ends))
        groups = [",".join(a_text[i:j]) + "|" + ",".join(b_text[k:m]) for i, j, k, m in
                  zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts, strict=False)]
        cuts = [[0, *np.searchsorted(e, word_ends, "right").tolist()] for e in (shared, stretches, a_ends, b_ends)]
        return [(";".join(groups[g:g2]), links[s:s2].tobytes(), i2 - i, j2 - j) for (g, s, i, j), (g2, s2, i2, j2)
                in itertools.pairwise(zip(*cuts, strict=True))]

    def learn(self, words: set[str]) -> None:
        """Align the words not known yet; the oldest are forgotten for them."""
        new = [word for word in words if word not in self._known]
        for word in list(itertools.islice(self._known, max(0, len(self._known) + len(new) - CACHED_WORDS))):
            if word not in words:
                del self._known[word]
        # Only words without blanks at their ends can stand beside others.
        plain = [word for word in new if word and not word[0].isspace() and not word[-1].isspace()]
        for start in range(0, len(plain), WORDS_AT_ONCE):
            block = plain[start:start + WORDS_AT_ONCE]
            self._known.update(zip(block, self._align(block), strict=True))
        for word in set(new).difference(plain):
            self._known[word] = self._align([word])[0]

    def align(self, texts: list[str]) -> list[list[tuple] | None]:
        """The alignments of each text's words in order; None for a text that has no tokens."""
        split = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
        self.learn(set(itertools.chain.from_iterable(split)))
        found = [[self._known[word] for word in words] for words in split]
        for word in [w for w in itertools.chain.from_iterable(split) if len(w) > CACHED_WORD_CHARS]:
            self._known.pop(word, None)
        return [words if words and None not in words else None for words in found]


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: bytes) -> WordAligner:
    """One aligner for all tasks of a Python worker."""
    return WordAligner(byte_tokenizer, piece_model)


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str = "doc_id",
                text_col: str = "text", digest: bool = False) -> DataFrame:
    """Align the tokens of every text, one row per document.

    ``byte_tokenizer`` is the content of a ``tokenizers`` file, ``piece_model`` that of a
    sentencepiece model. Both read a blank and then the text. Returns ``row`` (a number of its
    own for each row), ``id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2``, or with ``digest`` the SHA-256 of that text in hexadecimal), and the
    distinct ``links`` with the ``times`` each occurs, as little-endian bytes.

    A null or empty text has no tokens, nor has one that either tokenizer's tokens do not spell:
    counts are 0 and ``groups`` is empty. Repeated rows and null ids stay; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    vocabularies = context.broadcast((byte_tokenizer, piece_model))
    kind = docs.schema[id_col].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*vocabularies.value)
        row = TaskContext.get().partitionId() << 36
        for piece in pieces(batches, "text", 1 << 20):
            out = []
            for words in aligner.align(texts_of(piece, "text")):
                if words is None:
                    out.append((0, 0, 0, "", b"", b""))
                    continue
                texts, links, n_a, n_b = zip(*words, strict=True)
                groups = ";".join(texts)
                found, times = np.unique(np.frombuffer(b"".join(links), "<u8"), return_counts=True)
                out.append((sum(n_a), sum(n_b), groups.count(";") + 1,
                            hashlib.sha256(groups.encode()).hexdigest() if digest else groups,
                            found.tobytes(), times.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(out)), pa.int64()), piece.column("id"),
                 *[pa.array(c, t) for c, t in zip(zip(*out, strict=True), [
                     pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary()], strict=True)]],
                names=["row", "id", "n_a", "n_b", "n_groups", "groups", "links", "times"])
            row += len(out)

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        align, f"row long, id {kind}, n_a long, n_b long, n_groups long, groups string, links binary, times binary")


def count_links(aligned: DataFrame) -> DataFrame:
    """How many documents hold each link: ``a`` and ``b`` ids, ``link``, ``documents``, and whether
    no other link of the same ``a`` is held by more (``best``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            links, documents = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_pydict({"link": links.view(np.int64), "documents": documents})

        for batch in batches:
            waiting.append(np.frombuffer(b"".join(batch.column("links").to_pylist()), "<u8"))
            if sum(map(len, waiting)) > 1 << 22:
                yield flush()
        if waiting:
            yield flush()

    counted = (aligned.select("links").mapInArrow(count, "link long, documents long")
               .groupBy("link").agg(F.sum("documents").alias("documents")))
    a, b = F.shiftright("link", 32), F.col("link").bitwiseAND(F.lit((1 << 32) - 1))
    return counted.select("link", a.cast("int").alias("a"), b.cast("int").alias("b"), "documents").withColumn(
        "best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def support_of_links(aligned: DataFrame, counts: DataFrame, frequent_share: int = FREQUENT_SHARE) -> DataFrame:
    """How well the corpus supports each document's links: ``row``, ``n_links``, ``n_best``, ``count_sum``.

    ``n_best`` counts the links that are the ``best`` of their first token, and ``count_sum`` adds
    up their documents. Links that more than one in ``frequent_share`` documents hold are looked
    up in every task; there can be only that many times the links of a document. The others
    are joined, and none of them has many rows.
    """
    frequent = counts.filter(F.col("documents") * frequent_share > aligned.count())
    table = frequent.select("link", "documents", "best").toArrow().sort_by("link")
    # A last entry that no link equals ends the search.
    known = aligned.sparkSession.sparkContext.broadcast(tuple(
        np.append(table.column(c).to_numpy().astype(t), t(-1)) for c, t in
        (("link", np.int64), ("documents", np.int64), ("best", np.int64))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_links, documents, best = known.value
        sorted_links = all_links[:-1]
        for batch in batches:
            parts = [np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("links", "<i8"), ("times", "<u4"))]
            links, times = parts[0], parts[1].astype(np.int64)
            ends = np.cumsum([len(x) // 8 for x in batch.column("links").to_pylist()])
            at = np.searchsorted(sorted_links, links)
            found = all_links[at] == links
            sums = [np.concatenate([[0], np.cumsum(v)])[np.append(0, ends)] for v in (
                times, times * best[at] * found, times * documents[at] * found, ~found)]
            n_links, n_best, count_sum, _ = map(np.diff, sums)
            offsets = pa.array(sums[3], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n_links), pa.array(n_best), pa.array(count_sum),
                 pa.ListArray.from_arrays(offsets, pa.array(links[~found])),
                 pa.ListArray.from_arrays(offsets, pa.array(times[~found]))],
                names=["row", "n_links", "n_best", "count_sum", "rare", "rare_times"])

    looked_up = stored(aligned.select("row", "links", "times").mapInArrow(
        look_up, "row long, n_links long, n_best long, count_sum long, rare array<long>, rare_times array<long>"), "links")
    rare = looked_up.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("r")).select(
        "row", F.col("r.rare").alias("link"), F.col("r.rare_times").alias("times"))
    joined = rare.join(counts.select("link", "documents", "best"), "link").select(
        "row", F.lit(0).cast("long").alias("n_links"), (F.col("times") * F.col("best").cast("long")).alias("n_best"),
        (F.col("times") * F.col("documents")).alias("count_sum"))
    sums = ["n_links", "n_best", "count_sum"]
    return (looked_up.select("row", *sums).unionByName(joined)
            .groupBy("row").agg(*[F.sum(c).alias(c) for c in sums]))


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str = "doc_id",
                    text_col: str = "text", digest: bool = True) -> DataFrame:
    """Token groups of every document and how well the corpus supports its links.

    Returns id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and
    ``groups``; see ``align_texts`` and ``support_of_links``. An empty table gives no rows.
    """
    aligned = stored(align_texts(docs, byte_tokenizer, piece_model, id_col, text_col, digest), "aligned-texts")
    counts = stored(count_links(aligned), "link-counts")
    return aligned.drop("links", "times").join(support_of_links(aligned, counts), "row").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
