"""Near-duplicate documents: HyperMinHash bands and rare shingles propose pairs, full shingle sets decide.

Documents with equal shingle sets form a class, of which one stands for all. The classes'
registers are banded; texts that share a band are candidates. Short texts fill too few registers
for that. Their rarest shingles serve as bands, so many that near copies always share one. Candidates that the
registers rate far below the threshold are left out, the rest is compared on its full
sets, and linked classes are joined into components.

Links matter only for what they connect. So first every text is compared with its likeliest
partner, and after that only candidates that are still in different components. In bands
shared by many texts, a first link goes to the band's centre; all pairs that are still apart
are then compared block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stockroom.llm import hyperminhash
from stockroom.llm.batches import pieces, stored, texts_of
from stockroom.llm.components import components
from stockroom.llm.shingles import shingle_sets
from stockroom.operators.lookup import broadcast_if_small

# Texts that share a band become candidate pairs up to this many; more crowded bands are
# compared with a centre first and then in blocks.
PAIRED = 32
# Texts and characters per block, about.
BLOCK_TEXTS = 1000
BLOCK_CHARS = 8 << 20
# Sets below this size are banded by their rarest shingles, which are no more than the bands
# of registers would be.
SMALL = 200
# Counters for the frequency of shingles, which share them by their hash. Frequency orders the
# shingles of a set; any order finds all pairs, but rare shingles first propose the fewest.
COUNTER_BITS = 18
# Text hashed at once. The arrays behind it take up to a hundred times its memory.
PIECE_BYTES = 512 << 10
# Standard deviations by which registers may underrate a pair that is still compared.
LENIENCE = 5


def counters_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def is_small(size: int, percent: int) -> bool:
    """Whether a set is banded by its rarest shingles. A small set's near copy can be a little larger than small."""
    return 0 < percent * size <= 100 * SMALL


def shingle_counts(texts: DataFrame, percent: int) -> np.ndarray:
    """Each counter's number of shingles over the small sets of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << COUNTER_BITS, np.int64)
        for piece in pieces(batches, "text", PIECE_BYTES):
            small = [s for s in shingle_sets(texts_of(piece, "text")) if is_small(len(s), percent)]
            if small:
                held += np.bincount(counters_of(np.concatenate(small)), minlength=len(held))
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["counter", "n"])

    found = (texts.select("text").mapInArrow(count, "counter long, n long")
             .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest(shingles: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """So many of a set's rarest shingles that two sets which agree by ``percent`` have one in common."""
    needed = len(shingles) - -(-percent * len(shingles) // 100) + 1
    return shingles[np.lexsort((shingles, counts[counters_of(shingles)]))[:needed]].view(np.int64)


def _sketches(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """Per row: set size, digest of the shingle set, registers and band keys; null without words."""
    id_type = docs.schema[id_col].dataType.simpleString()
    series = hyperminhash.series_for(percent / 100)
    counts = docs.sparkSession.sparkContext.broadcast(
        shingle_counts(docs.select(docs[text_col].alias("text")), percent))

    def keys_of(shingles: np.ndarray, banded: Iterator[np.ndarray]) -> np.ndarray | None:
        keys = [next(banded)] if len(shingles) >= SMALL else []
        if is_small(len(shingles), percent):
            keys.append(rarest(shingles, percent, counts.value))
        return np.concatenate(keys) if keys else None

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            sets = shingle_sets(texts_of(piece, "text"))
            sizes = np.array([len(s) for s in sets])
            rows = hyperminhash.registers(sets)
            banded = iter(np.hstack([hyperminhash.band_keys(rows[sizes >= SMALL], i) for i in range(series)]))
            bands = [keys_of(s, banded) for s in sets]
            some = [bool(n) for n in sizes]
            yield pa.RecordBatch.from_arrays([
                piece.column("id"), pa.array(sizes, pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if f else None
                          for s, f in zip(sets, some, strict=True)], pa.binary()),
                pa.array([r.tobytes() if f else None for r, f in zip(rows, some, strict=True)], pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ], names=["id", "n_shingles", "digest", "registers", "bands"])

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        sketch, f"id {id_type}, n_shingles long, digest binary, registers binary, bands array<long>")


def _paired(banded: DataFrame) -> DataFrame:
    """All pairs within bands of at most ``PAIRED`` texts: a bounded number per text."""
    sizes = banded.groupBy("band").count().filter(F.col("count").between(2, PAIRED))
    small = banded.join(sizes.select("band"), "band")
    other = small.select("band", F.col("id").alias("other"))
    return small.join(other, "band").filter("id < other").select(
        F.col("id").alias("a"), F.col("other").alias("b"))


def _stars(crowded: DataFrame) -> DataFrame:
    """Each text of a crowded band with the band's centre, the text in the most crowded bands.

    Copies resemble their common source most, so its bands are the most crowded.
    """
    popular = crowded.groupBy("id").agg(F.sum("count").alias("popularity"))
    crowded = crowded.join(popular, "id")
    central = F.struct("popularity", F.xxhash64("id", "band"), "id")
    centres = crowded.groupBy("band").agg(F.max_by("id", central).alias("centre"))
    return (crowded.join(centres, "band").filter("id <> centre")
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")))


def common_counts(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For every two sets the number of common elements, and the size of each set."""
    sizes = np.array([len(s) for s in sets])
    elements, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Elements of one set only are in no intersection.
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[places]
    row = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for start in range(0, int((counts > 1).sum()), width):
        first, last = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[row[first:last], column[first:last] - start] = 1
        common += held @ held.T
    return common.astype(np.int64), sizes


def _joining_links(sets: list[np.ndarray], component: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets that join all components which any link joins, without spare ones."""
    common, sizes = common_counts(sets)
    linked = (common > 0) & (100 * common >= percent * (sizes[:, None] + sizes - common))
    component, links = component.copy(), []
    for i, row in enumerate(linked):
        near = np.flatnonzero(row & (component != component[i]))
        for j in near[np.unique(component[near], return_index=True)[1]]:
            links.append((i, int(j)))
            component[component == component[j]] = component[i]
    return links


def _crowded_links(crowded: DataFrame, found: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links that join whatever is still apart in crowded bands, from comparing all such pairs.

    A band's texts are dealt into blocks, and every two blocks are compared by one task. The
    band's largest component has blocks of its own, which are not compared with each other.
    """
    members = (crowded.join(found, F.col("id") == F.col("node"), "left")
               .select("id", "band", F.coalesce("component", "id").alias("component")))
    mixed = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    members = members.join(mixed.filter("low <> high").select("band"), "band")
    sizes = texts.groupBy("id").agg(F.sum(F.length("text")).alias("chars"))
    members = stored(members.join(sizes, "id"), "members")
    # Only texts of such bands are shuffled.
    texts = texts.join(broadcast_if_small(members.select("id").distinct()), "id", "left_semi")
    whole = members.groupBy("band", "component").agg(F.count("id").alias("n"), F.sum("chars").alias("chars"))
    whole = whole.groupBy("band").agg(F.max(F.struct("n", "component", "chars")).alias("main"),
                                      F.sum("n").alias("n"), F.sum("chars").alias("chars"))

    def blocks(n: Column, chars: Column) -> Column:
        return F.greatest(F.ceil(n / BLOCK_TEXTS), F.ceil(chars / BLOCK_CHARS), F.lit(1)).cast("int")

    whole = whole.select("band", F.col("main.component").alias("main"),
                         blocks(F.col("main.n"), F.col("main.chars")).alias("main_blocks"),
                         blocks(F.col("n") - F.col("main.n"), F.col("chars") - F.col("main.chars")).alias("blocks"))
    drawn, is_main = F.xxhash64("id", F.lit("block")), F.col("component") == F.col("main")
    dealt = members.join(whole, "band").select(
        "id", "band", "component", "blocks", "main_blocks",
        F.when(is_main, F.col("blocks") + F.pmod(drawn, "main_blocks")).otherwise(F.pmod(drawn, "blocks"))
        .cast("int").alias("block"))
    last = F.col("blocks") - 1 + F.when(F.col("block") < F.col("blocks"), F.col("main_blocks")).otherwise(0)
    dealt = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0), last))).select(
        "id", "band", "component", F.least("block", "partner").alias("one"),
        F.greatest("block", "partner").alias("other"))

    def compare(rows: pa.Table) -> pa.Table:
        sets = [s for piece in pieces(rows.to_batches(), "text", PIECE_BYTES)
                for s in shingle_sets(texts_of(piece, "text"))]
        component = rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        links = np.array(_joining_links(sets, component, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": rows["id"].take(pa.array(links[:, 0])), "b": rows["id"].take(pa.array(links[:, 1]))})

    kind = texts.schema["id"].dataType.simpleString()
    return (dealt.join(texts, "id").groupBy("band", "one", "other")
            .applyInArrow(compare, f"a {kind}, b {kind}").distinct())


def _promising(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Pairs that the registers rate near or above ``threshold``, with the rating."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16)
                          .reshape(-1, hyperminhash.BUCKETS) for c in ("registers_a", "registers_b"))
            rating, used = hyperminhash.similarity(one, other)
            slack = LENIENCE * np.sqrt(threshold * (1 - threshold) / np.maximum(used, 1))
            yield (batch.select(["a", "b"]).append_column("rating", pa.array(rating))
                   .filter(pa.array(rating >= threshold - slack)))

    sides = [sketches.select(F.col("id").alias(s), F.col("registers").alias(f"registers_{s}"),
                             F.col("n_shingles").alias(f"n_{s}")) for s in ("a", "b")]
    sized = (pairs.join(sides[0], "a").join(sides[1], "b")
             .filter(F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b") - 1e-6))
    kind = pairs.schema["a"].dataType.simpleString()
    return sized.select("a", "b", "registers_a", "registers_b").mapInArrow(
        rate, f"a {kind}, b {kind}, rating double")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets share at least ``percent`` of their union."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text_a", PIECE_BYTES):
            ones, others = (shingle_sets(texts_of(piece, c)) for c in ("text_a", "text_b"))
            linked = []
            for one, other in zip(ones, others, strict=True):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(shared > 0 and 100 * shared >= percent * (len(one) + len(other) - shared))
            yield piece.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    sides = [texts.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}")) for s in ("a", "b")]
    return (pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(confirm, f"a {kind}, b {kind}"))


def _first_links(candidates: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Confirm the likeliest partner of each text, then all candidates still apart."""
    both = candidates.unionByName(candidates.select(F.col("b").alias("a"), F.col("a").alias("b"), "rating"))
    best = both.groupBy("a").agg(F.max_by("b", "rating").alias("b"))
    best = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    first = stored(_confirmed(best, texts, percent), "links")
    joined = components(first)
    for side in ("a", "b"):
        own = joined.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
        candidates = candidates.join(own, side, "left")
    apart = F.coalesce("component_a", "a") != F.coalesce("component_b", "b")
    rest = candidates.filter(apart).join(best, ["a", "b"], "left_anti")
    return first.unionByName(stored(_confirmed(rest, texts, percent), "links"))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   percent: int = 85) -> DataFrame:
    """Group documents whose five-word shingles agree by at least ``percent``.

    Returns per row: the id, ``n_shingles`` (distinct shingles), ``component_id`` (the least
    id that can be reached over links) and ``kept`` (true for that document). Texts with
    fewer than five words are one shingle; null and blank texts have none and stay alone.

    Rows that share an id count as one document with all their texts, and stay or go together.
    A row without an id is kept unless its text repeats another. Other columns are ignored.
    """
    named = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sketches = stored(_sketches(named, "id", "text", percent), "sketches")
    classes = stored(sketches.filter("digest is not null and id is not null")
                     .groupBy("digest").agg(F.min("id").alias("id")), "classes")
    ids = classes.select("id").distinct()
    banded = sketches.select("id", F.explode("bands").alias("band")).join(ids, "id")
    crowds = banded.groupBy("band").count().filter(F.col("count") > PAIRED)
    crowded = stored(banded.join(crowds, "band"), "crowded")
    texts = named.filter("id is not null")
    pairs = _paired(banded).unionByName(_stars(crowded)).distinct()
    links = _first_links(stored(_promising(pairs, sketches, percent / 100), "candidates"), texts, percent)
    found = components(links)
    if crowded.take(1):
        rest = stored(_crowded_links(crowded, found, texts, percent), "links")
        found = components(links.unionByName(rest))

    placed = (classes.join(found, F.col("id") == F.col("node"), "left")
              .select("digest", F.coalesce("component", "id").alias("component_id")))
    own = F.coalesce("component_id", "id")
    return (sketches.select("id", "n_shingles", "digest").join(placed, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"),
                    F.col("id").eqNullSafe(own).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 85) -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    linked = link_documents(docs, id_col, text_col, percent)
    gone = linked.filter(~F.col("kept") & F.col(id_col).isNotNull()).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
