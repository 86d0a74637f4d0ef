"""Benchmark decontamination: passages of test questions found in training documents.

Benchmark texts and documents are compared as words (ASCII letters lower-cased,
digits and every non-ASCII character kept, anything else a separator). Each run of
13 benchmark words is a pattern of one Aho-Corasick automaton over word numbers,
which reads a document's words once and reports every occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stockroom.llm.batches import pieces, texts_of

WINDOW = 13
# Patterns in one automaton; a larger benchmark is scanned for in several blocks.
BLOCK_WINDOWS = 200_000

# Where those words lie in the original text.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Bytes of UTF-8 text as the word rule sees them: A-Z lower-cased, digits, a-z and
# bytes of non-ASCII characters kept, all else a blank.
NORMALISED = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256))


def words_of(text: str) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return text.encode().translate(NORMALISED).split()


def benchmark_windows(text: str | None, window: int = WINDOW) -> set[tuple[bytes, ...]]:
    """Every run of ``window`` words; a shorter text is one run, one without words none."""
    words = words_of(text or "")
    return {tuple(words[i:i + window]) for i in range(max(1, len(words) - window + 1))} if words else set()


class WindowScanner:
    """Aho-Corasick automaton over word numbers; words outside the benchmark are 0."""

    def __init__(self, windows: list[tuple[tuple[bytes, ...], list[str]]]):
        import ahocorasick
        self._numbers: dict[bytes, int] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, items in windows:
            key = tuple(self._numbers.setdefault(w, len(self._numbers) + 1) for w in window)
            self._automaton.add_word(key, (len(window), items))
        self._automaton.make_automaton()

    def scan(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, end word, benchmark items) of each occurrence."""
        number = self._numbers.get
        numbers = tuple([number(w, 0) for w in words])
        if any(numbers):
            for last, (length, items) in self._automaton.iter(numbers):
                yield last + 1 - length, last + 1, items


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int,
            block_windows: int) -> Iterator[list]:
    """The benchmark's distinct windows with their items, in blocks of bounded size."""
    found: dict[tuple[bytes, ...], set[str]] = {}
    rows = benchmark.select(benchmark[item_col].cast("string"), benchmark[text_col].cast("string"))
    for item, text in rows.toLocalIterator():
        for words in benchmark_windows(text, window):
            found.setdefault(words, set()).update([] if item is None else [item])
        if len(found) >= block_windows:
            yield [(words, sorted(items)) for words, items in found.items()]
            found = {}
    yield [(words, sorted(items)) for words, items in found.items()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = WINDOW,
                       words_per_hit: int = 20,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Mark the benchmark passages in every document.

    Returns per row of ``docs``: the id, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (sorted ids of benchmark items found), ``passages`` (start and
    end of each merged occurrence, in characters of the original text) and
    ``contaminated`` (at least one word in ``words_per_hit`` is hit).

    The benchmark is a query set scanned for in blocks: one block unless it has more
    than ``block_windows`` distinct windows, then one scan per block within the same
    pass over the documents. Nothing is shuffled. A null or empty text has no words
    and is never contaminated; a benchmark row with a null id marks words but
    names no item; repeated rows are judged each; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in
              _blocks(benchmark, item_col, item_text_col, window, block_windows)]
    id_type = docs.schema[id_col].dataType.simpleString()
    hits_type = "hits array<struct<first:int,last:int,items:array<string>>>"
    hits_arrow = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()),
                                     ("items", pa.list_(pa.string()))]))

    def scan_for(block):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scanner = WindowScanner(block.value)
            for piece in pieces(batches, "text"):
                hits = []
                for text, before in zip(texts_of(piece, "text"), piece.column("hits").to_pylist(),
                                        strict=True):
                    found = [{"first": a, "last": b, "items": items}
                             for a, b, items in scanner.scan(words_of(text))]
                    hits.append((before or []) + found)
                yield piece.set_column(2, "hits", pa.array(hits, hits_arrow))
        return scan

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WindowScanner(blocks[-1].value)
        for piece in pieces(batches, "text"):
            out: dict[str, list] = {k: [] for k in ("n_words", "n_hit", "items", "passages")}
            for text, before in zip(texts_of(piece, "text"), piece.column("hits").to_pylist(),
                                    strict=True):
                words = words_of(text)
                runs = [(h["first"], h["last"], h["items"]) for h in before or []]
                runs += scanner.scan(words)
                merged: list[list[int]] = []
                for first, last, _ in sorted(runs, key=lambda run: run[:2]):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], last)
                    else:
                        merged.append([first, last])
                out["n_words"].append(len(words))
                out["n_hit"].append(sum(last - first for first, last in merged))
                out["items"].append(sorted({i for run in runs for i in run[2]}))
                spans = [m.span() for m in WORD.finditer(text)] if merged else []
                out["passages"].append([{"start": spans[a][0], "end": spans[b - 1][1]}
                                        for a, b in merged])
            yield pa.RecordBatch.from_arrays([
                piece.column("id"), pa.array(out["n_words"], pa.int64()),
                pa.array(out["n_hit"], pa.int64()), pa.array(out["items"], pa.list_(pa.string())),
                pa.array(out["passages"], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ], names=["id", "n_words", "n_hit", "items", "passages"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"),
                       F.lit(None).cast(hits_type.split(" ", 1)[1]).alias("hits"))
    for block in blocks[:-1]:
        rows = rows.mapInArrow(scan_for(block), f"id {id_type}, text string, {hits_type}")
    judged = rows.mapInArrow(
        judge, f"id {id_type}, n_words long, n_hit long, items array<string>, "
               "passages array<struct<start:int,end:int>>")
    enough = words_per_hit * F.col("n_hit") >= F.col("n_words")
    return (judged.withColumn("contaminated", (F.col("n_hit") > 0) & enough)
            .withColumnRenamed("id", id_col))


def items_digest(items: str = "items"):
    """SHA-256 of the comma-joined item ids, as lower-case hex."""
    return F.sha2(F.array_join(F.col(items), ","), 256)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_text_col: str = "text", window: int = WINDOW,
                      words_per_hit: int = 20) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    numbered = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text_col].alias("text"))
    found = find_contamination(numbered, benchmark, "row", "text", benchmark.columns[0], item_text_col,
                               window, words_per_hit)
    return found.filter(~F.col("contaminated")).select("row.*")
