"""Near-duplicate groups against pairwise comparison of plain shingle sets."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from stockroom.llm import hyperminhash, near_duplicates, shingles
from stockroom.llm.batches import pieces, texts_of
from stockroom.llm.components import components


def plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts, percent=85):
    """Least id reachable over links between any two texts."""
    sets = {i: plain_shingles(t) for i, t in texts.items()}
    least = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i, one in sets.items():
            for j, other in sets.items():
                if least[i] < least[j] and one and 100 * len(one & other) >= percent * len(one | other):
                    least[j], changed = least[i], True
    return least


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def sample_texts():
    """Made-up texts: copies, chains of edits, a crowded group, short and odd ones."""
    rng = random.Random(3)
    texts = ["", None, "  \n ", "one", "ONE", "one two three", "one two  three", "one two three four five"]
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([12, 60, 300]))]
        texts += [" ".join(words), " ".join(words).upper().lower()]
        for _ in range(3):
            text = edited(words, rng, max(1, len(words) // 80))
            texts.append(text)
            words = text.split(" ")
    source = [f"s{rng.randrange(5000)}" for _ in range(200)]
    texts += [edited(source, rng, rng.randrange(1, 9)) for _ in range(60)] + [" ".join(source)]
    return dict(enumerate(texts))


def test_shingles_of_all_texts_are_counted(spark):
    texts = spark.range(20_000).selectExpr("concat('one two three four w', id) AS text")
    assert near_duplicates.shingle_counts(texts, 85).sum() == 20_000


def test_groups_equal_pairwise_comparison(spark):
    texts = sample_texts()
    docs = spark.createDataFrame(
        [(i, t, "x", 1, "y") for i, t in texts.items()], "doc_id long, text string, component string, a int, band string")
    found = {r.doc_id: r for r in near_duplicates.link_documents(docs).collect()}
    expected = brute_components(texts)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(plain_shingles(t)) for i, t in texts.items()}
    assert all(r.kept == (i == expected[i]) for i, r in found.items())
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def family(light):
    """Made-up edits of one text. Two have 8 edits, of which they share one at most, and are too far apart.

    Only the two texts of ``light``, with 6 edits in different places, are near copies.
    """
    texts = {}
    for i in range(300):
        words = [f"s{n}" for n in range(764)]
        for group in range(6 if i in light else 8):
            words[5 * (19 * group + (i + i // 19 * group) % 19) + 4] = f"edit{i}"
        texts[i] = " ".join(words)
    return texts


def test_single_link_in_a_crowded_family(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 100)
    texts = family((190, 197))
    expected = {i: i for i in texts} | {197: 190}
    one, other = plain_shingles(texts[190]), plain_shingles(texts[197])
    assert 100 * len(one & other) >= 85 * len(one | other)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.link_documents(docs).collect()} == expected


def test_training_data_keeps_no_copies_above_four_fifths(spark):
    """Made-up pairs that share 80 to 85 of 100 shingles."""
    rng, texts = random.Random(8), {}
    for i in range(0, 80, 2):
        words = [f"w{rng.random()}" for _ in range(504)]
        texts[i], copy = " ".join(words), list(words)
        for place in range(10, 500, 50):
            copy[place] = "edit"
        texts[i + 1] = " ".join(copy)
    one, other = plain_shingles(texts[0]), plain_shingles(texts[1])
    assert 80 <= 100 * len(one & other) / len(one | other) < 85
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == set(range(0, 80, 2))
    assert [hyperminhash.series_for(s) for s in (1.0, 0.85, 0.8)] == [1, 1, 2]


def test_short_near_copies_are_all_found(spark):
    """Made-up texts of 10 words, each with a copy that has one word more."""
    rng, texts = random.Random(9), {}
    for i in range(0, 6000, 2):
        texts[i] = " ".join(f"w{rng.random()}" for _ in range(10))
        texts[i + 1] = texts[i] + " more"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.link_documents(docs).filter("kept").select("doc_id").collect()
    assert {r.doc_id for r in found} == set(range(0, 6000, 2))


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame(
        [(None, "a b c d e f"), (None, None), (4, "a b c d e f"), (4, "a b c d e f"), (9, "u v w x y z")],
        "doc_id long, text string")
    found = sorted(near_duplicates.link_documents(docs).collect(), key=str)
    assert [(r.doc_id, r.kept) for r in found if r.doc_id] == [(4, True), (4, True), (9, True)]
    assert sorted(r.kept for r in found if r.doc_id is None) == [False, True]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.link_documents(docs).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == ["doc_id", "text"]


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(links.unionByName(spark.createDataFrame([(500, 600)], "a long, b long"))).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 301)} | {600: 500}


def test_similarity_estimate():
    rng = np.random.default_rng(0)
    for share in (0.3, 0.6, 0.9):
        ratings = []
        for _ in range(50):
            hashes = rng.integers(0, 1 << 63, 1000, dtype=np.uint64) * np.uint64(2)
            common = int(1000 * share)
            half = (1000 - common) // 2
            one, other = np.sort(hashes[:common + half]), np.sort(np.delete(hashes, slice(common, common + half)))
            rows = hyperminhash.registers([one, other])
            ratings.append(hyperminhash.similarity(rows[:1], rows[1:])[0][0])
        assert abs(np.mean(ratings) - share) < 0.02


def test_shingles_of_texts_processed_together():
    texts = ["a b c d e f", "", "A\tb\nc d  e f ", "é b", "é b"]
    together = shingles.shingle_sets(texts)
    for text, found in zip(texts, together, strict=True):
        assert found.tolist() == shingles.shingle_sets([text])[0].tolist()
    assert together[0].tolist() == together[2].tolist()
    assert together[3].tolist() != together[4].tolist()


def test_hashing_memory_does_not_follow_the_batch():
    # Made-up text of 4 MB in one batch.
    batch = pa.record_batch({"text": [" ".join(f"w{i}x{j}" for j in range(1000)) for i in range(500)]})
    tracemalloc.start()
    for piece in pieces([batch], "text", near_duplicates.PIECE_BYTES):
        shingles.shingle_sets(texts_of(piece, "text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
