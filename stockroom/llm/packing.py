"""Cost-balanced packing of tokenised documents into fixed-length training sequences.

Attention makes a piece of ``n`` tokens cost ``linear * n + quadratic * n * n``.
Packing by cost keeps sequences, and so the devices that train on them, equally
busy: documents are taken longest first, and each goes to the cheapest sequence
that still has room for it.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stockroom.llm.batches import pieces, texts_of

# Tokens packed together in one task. A block of this size fills 256 sequences of
# 4096, enough choice for balance, and takes a few megabytes.
BLOCK_TOKENS = 1 << 20
# Text split into words at once. Words as Python strings take many times the text's memory.
PIECE_BYTES = 1 << 20
CACHED_WORDS = 1_000_000
CACHED_WORD_CHARS = 64


class TextEncoder:
    """Token ids of texts, encoding each distinct word once.

    No token reaches across a blank, so the ids of a text are those of its words in order. Latin
    words are lower-cased and cut further, by the vocabulary's own pattern; others are left to the
    tokenizer whole, as Unicode has more than one way to lower them. Ids come as little-endian
    uint32 bytes.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = json.loads(tokenizer_json)
        self._words = regex.compile(vocabulary["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        # Characters up to Latin Extended-A but the dotted capital I, whose lower case is two
        # characters, and none of the strings that stand for a token of their own.
        added = "|".join(re.escape(token["content"]) for token in vocabulary["added_tokens"]) or "(?!)"
        self._latin = re.compile(f"(?is:(?!.*(?:{added})))[\\x00-\\u012f\\u0131-\\u017f]*").fullmatch
        self._known: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        if self._latin(text):
            return self._words(text.lower())
        return [part for word in text.replace("\n", " ").split(" ")
                for part in (self._words(word.lower()) if self._latin(word) else (word,))]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._split(text) for text in texts]
        needed = set(itertools.chain.from_iterable(split))
        known = self._known
        missing = list(needed.difference(known))
        # The oldest words make room for new ones.
        for word in list(itertools.islice(known, max(0, len(known) + len(missing) - CACHED_WORDS))):
            if word not in needed:
                del known[word]
        encoded = self._tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        known.update((word, np.asarray(item.ids, dtype="<u4").tobytes())
                     for word, item in zip(missing, encoded, strict=True))
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in missing:
            if len(word) > CACHED_WORD_CHARS:
                del known[word]
        return ids


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder, with the words it knows, for all tasks of a Python worker."""
    return TextEncoder(tokenizer_json)


def pack_block(lengths: list[int], seq_len: int, linear: float,
               quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts into sequences without padding.

    Returns (document, start, length, sequence, offset) per piece. The block fills
    whole sequences of ``seq_len``; what is left over fills shorter ones whose
    lengths are powers of two. Documents longer than ``seq_len`` are cut into full
    sequences first. A piece that fits nowhere is cut to the room of the cheapest
    sequence, and its rest is placed the same way.
    """
    full, rest = divmod(sum(lengths), seq_len)
    tail = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    capacity = np.array([seq_len] * full + tail, dtype=np.int64)
    room, cost = capacity.copy(), np.zeros(len(capacity))
    todo = []
    for doc, length in enumerate(lengths):
        todo += [(min(seq_len, length - start), doc, start) for start in range(0, length, seq_len)]
    todo.sort(key=lambda piece: (-piece[0], piece[1], piece[2]))
    placed = []
    for length, doc, start in todo:
        while length:
            fits = room >= length
            open_to = fits if fits.any() else room > 0
            seq = int(np.where(open_to, cost, np.inf).argmin())
            taken = min(length, int(room[seq]))
            placed.append((doc, start, taken, seq, int(capacity[seq] - room[seq])))
            room[seq] -= taken
            cost[seq] += linear * taken + quadratic * taken * taken
            start, length = start + taken, length - taken
    return placed


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                   text_col: str = "text", seq_len: int = 4096, end_id: int = 2,
                   linear: float = 1.0, quadratic: float = 1 / 4096,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and pack all into sequences.

    ``tokenizer_json`` is the content of a tokenizers vocabulary file that lower-cases
    texts and cuts them into words by a pattern. Returns one row per piece: the id, ``start`` and ``length`` in
    the document's tokens, the piece's ``ids`` (little-endian uint32), the
    document's ``doc_tokens``, and where the piece lies (``sequence_id``, ``offset``).

    Each task packs its own rows in blocks, so nothing is shuffled and memory
    holds one block. A null or empty text is a document of the end token alone; a
    null id stays null; repeated rows are packed as often as they occur; other
    columns are ignored; an empty table gives no rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_col].dataType
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        sequences = TaskContext.get().partitionId() << 36
        ids: list = []
        tokens: list[bytes] = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequences, waiting
            counts = [len(t) // 4 for t in tokens]
            rows = pack_block(counts, seq_len, linear, quadratic)
            out = pa.RecordBatch.from_arrays([
                pa.array([ids[r[0]] for r in rows], type=id_array_type),
                pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[2] for r in rows], pa.int64()),
                pa.array([tokens[r[0]][4 * r[1]:4 * (r[1] + r[2])] for r in rows], pa.binary()),
                pa.array([counts[r[0]] for r in rows], pa.int64()),
                pa.array([sequences + r[3] for r in rows], pa.int64()),
                pa.array([r[4] for r in rows], pa.int64()),
            ], names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequences += max((r[3] for r in rows), default=-1) + 1
            ids.clear()
            tokens.clear()
            waiting = 0
            return out

        id_array_type = None
        for piece in pieces(batches, "text", PIECE_BYTES):
            id_array_type = piece.column("id").type
            for doc_id, encoded in zip(piece.column("id").to_pylist(),
                                       encoder.encode(texts_of(piece, "text")), strict=True):
                ids.append(doc_id)
                tokens.append(encoded + end)
                waiting += len(encoded) // 4 + 1
                if waiting >= block_tokens:
                    yield flush()
        if tokens:
            yield flush()

    packed = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        pack, f"id {id_type.simpleString()}, start long, length long, ids binary, "
              "doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
