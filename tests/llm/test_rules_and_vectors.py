"""Voting rules, centroid clustering and token alignment against plain versions.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stockroom.llm import centroids, jobs, rule_votes, token_alignment

BLANKS = " \t\n\x0b\f\r"
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a b c a b c\na b c a b c\n\n \n x | y"), (4, "Same id"), (None, "No id"),
       (7, "over and over " * 5000), (8, "é\xa0è ÉÈ\x85x <|endoftext|> 100% #1 日本 \U0001F600!"), (9, "x y x y x y x"), (2, "")]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(BLANKS)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_signals_equal_plain_counts(documents):
    rng = random.Random(3)
    texts = ODD + [(20 + i, "".join(rng.choices("ab|# \n\t", k=rng.randint(0, 200)))) for i in range(200)]
    found = rule_votes.text_signals(documents(texts)).collect()
    counts = Counter((r.id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert counts == Counter((i, *plain_counts(t)) for i, t in texts)


def test_votes_part_prose_from_junk(documents, prose):
    rng = random.Random(4)
    good = [prose(rng, ["ta", "lo", "mi", "ren", "su", "ka"], 12).capitalize() + ". " for _ in range(4000)]
    junk = {0: lambda t: t.replace(" ", "%%% "), 1: lambda t: t.upper().replace(" ", "!! "),
            2: lambda t: t.replace(" ", " | ")}
    texts = [(i, "".join(good[10 * i:10 * i + 10])) for i in range(400)]
    texts = [(i, junk[i % 3](t) if i % 10 == 0 else t) for i, t in texts]
    judged = rule_votes.judge_documents(documents([*texts, (1000, "Too short.")])).collect()
    kept = {r.doc_id for r in judged if r.kept}
    assert kept == {i for i, _ in texts if i % 10}
    assert [r.base_failed for r in judged if r.doc_id == 1000] == [True]
    assert rule_votes.judge_documents(documents([])).count() == 0


def test_votes_learn_which_rule_to_trust(spark):
    rng = random.Random(5)
    # Two rules that see most bad rows, and one that objects at random.
    rows = []
    for _ in range(5000):
        bad = rng.random() < 0.2
        rows.append(([-1 if rng.random() < (0.8 if bad else 0.01) else 0 for _ in range(2)] + [-rng.randint(0, 1)],))
    model = rule_votes.fit_votes(spark.createDataFrame(rows, "votes array<int>"), 3)
    good, bad = model.rates[2][-1]
    assert abs(good - bad) < 0.1
    assert all(rates[-1][1] > 20 * rates[-1][0] for rates in model.rates[:2])
    assert abs(model.prior - 0.8) < 0.03


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centers))

    for _ in range(rounds):
        of = defaultdict(list)
        for _, v in kept:
            of[nearest(v)[1]].append(v)
        for k, vs in of.items():
            centers[k] = [sum(part) // len(vs) for part in zip(*vs, strict=True)]
    placed = [(i, *reversed(nearest(v))) for i, v in kept]
    sums = Counter()
    for _, cluster, distance in placed:
        sums[cluster] += distance
    return Counter((i, c, d, sums[c], sum(sums.values()), tuple(centers[c])) for i, c, d in placed)


@pytest.mark.parametrize("count", [0, 3, 300])
def test_clusters_equal_plain_version(spark, count):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(i % 3, 0.3) for _ in range(4)]) for i in range(count)]
    if count == 300:
        rows += [rows[0], (None, [0.5] * 4), (301, None), (302, [1.0]), (303, [1.0, None, 1.0, 1.0]),
                 (304, [math.nan] * 4), (305, [math.inf] * 4), *[(400 + i, [-0.01] * 4) for i in range(50)]]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows],
                                  "vec_id long, embedding array<double>, id string, cluster int")
    found = centroids.cluster_vectors(table.repartition(3), clusters=5, dimensions=4).collect()
    assert Counter((*r[:5], tuple(r[5])) for r in found) == plain_clusters(rows, 5, 3)


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def plain_alignment(text, aligner):
    """Groups and links of a whole text, token by token."""
    if not text:
        return None
    whole = f" {text}".encode()
    a = [(i, aligner._a_bytes[i]) for i in aligner._byte_level.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, aligner._b_bytes[i]) for i in aligner._pieces.encode(text)]
    if any(b"".join(data for _, data in tokens) != whole for tokens in (a, b)):
        return None
    owners = [[i for i, (_, data) in enumerate(tokens) for _ in data] for tokens in (a, b)]
    links = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(*owners, strict=True)))]
    groups, start = [], 0
    for end in range(1, len(whole) + 1):
        if end == len(whole) or all(own[end] != own[end - 1] for own in owners):
            groups.append("|".join(",".join(str(tokens[i][0]) for i in sorted(set(own[start:end])))
                                   for tokens, own in zip((a, b), owners, strict=True)))
            start = end
    return len(a), len(b), groups, links


@pytest.mark.parametrize("share", [1, 8192])
def test_alignment_equals_plain_version(documents, vocabularies, share):
    texts = ODD + [(30, "a▁b never spelt"), (31, "ﬁ①  two  blanks "), (32, "\r\nnul\x00 <0x41></s>"), (33, " ")]
    aligner = token_alignment.WordAligner(*vocabularies)
    plain = [plain_alignment(t, aligner) for _, t in texts]
    held = Counter(link for found in plain if found for link in set(found[3]))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = Counter()
    for (i, _), found in zip(texts, plain, strict=True):
        n_a, n_b, groups, links = found or (0, 0, [], [])
        expected[i, n_a, n_b, len(groups), ";".join(groups), len(links), sum(held[p] == most[p[0]] for p in links),
                 sum(held[p] for p in links)] += 1
    aligned = token_alignment.stored(token_alignment.align_texts(documents(texts), *vocabularies), "aligned")
    support = token_alignment.support_of_links(aligned, token_alignment.count_links(aligned), share)
    rows = aligned.drop("links", "times").join(support, "row").collect()
    assert Counter((r.id, r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows) == expected
    assert token_alignment.align_documents(documents([]), *vocabularies).count() == 0


def test_jobs_return_digests(spark, small_dir):
    vectors = jobs.clustered_embeddings(spark, small_dir).collect()
    assert len(vectors) == spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    assert all(len(r.centroid_sha256) == 64 for r in vectors)
    count = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    tokens = jobs.aligned_tokens(spark, small_dir).collect()
    assert len(tokens) == count == jobs.documents_by_rules(spark, small_dir).count()
    assert all(len(r.groups_sha256) == (64 if r.n_a else 0) for r in tokens)
