"""Toxicity, quality and language: accuracy on documents left out of the fit, and odd rows.

All texts and insults are made up for these tests.
"""

from __future__ import annotations

import itertools
import random

import numpy as np

from stockroom.llm import language, quality, toxicity

SYLLABLES = {"aa": ["ka", "to", "mi", "re", "lu"], "bb": ["sch", "ung", "ein", "ö", "tz"]}
ODD = [(1, None), (2, ""), (3, "  \n "), (3, "  \n "), (None, "kato"), (5, "12 34 !!"), (6, "mi " * 200_000)]


def labelled(spark, rows, label):
    return spark.createDataFrame(rows, f"doc_id long, text string, {label} int")


def toxic_rows(prose, start, count, seed):
    rng, rows = random.Random(seed), []
    for i in range(start, start + count):
        words = prose(rng, SYLLABLES["aa"], 80).split()
        toxic = i % 4 == 0
        if toxic:
            # An insult, or an inflection of one that may never have been seen.
            words[rng.randrange(80)] = rng.choice(["blurgo", "snark" + "".join(rng.choices("abcdefgh", k=4))])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_on_unseen_documents(spark, prose, documents):
    model = toxicity.fit_toxicity(labelled(spark, toxic_rows(prose, 0, 900, 1) + [(9999, "kato", None)], "toxic"))
    unseen = toxic_rows(prose, 1000, 200, 2)
    docs = documents([r[:2] for r in unseen])
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([found[i] == y for i, _, y in unseen]) > 0.95
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, p in found.items() if not p}
    odd = toxicity.score_toxicity(documents(ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_rare_insult_counts_in_a_large_vocabulary(spark):
    """Made-up texts: an insult as rare as 320,000 ordinary words."""
    letters = str.maketrans("0123456789", "abcdefghij")
    ordinary = " ".join(str(n).translate(letters) for n in range(100_000, 420_000))
    rows = [(i, ordinary, 0) for i in range(4)] + [(i, "zukato", 1) for i in range(4, 8)]
    model = toxicity.fit_word_ratios(labelled(spark, rows, "toxic"))
    insult, word, unknown = model.of(["zukato", "bcdefg", "yyyyyy"])
    assert insult > 1 > 0 > word and unknown == 0


def test_toxicity_without_labels_is_neutral(spark, documents):
    model = toxicity.fit_toxicity(labelled(spark, [(1, "a b", 0)], "toxic"))
    assert [r.predicted for r in toxicity.score_toxicity(documents([(1, "a b")]), model).collect()] == [0]


def quality_rows(prose, start, count, seed):
    rng, rows = random.Random(seed), []
    for i in range(start, start + count):
        lines = [prose(rng, SYLLABLES["aa"], 12).capitalize() + "." for _ in range(6)]
        good = i % 3 > 0
        if not good:
            lines[2:] = [(line.upper() + "!! ") * 2 for line in lines[2:]]
        rows.append((i, "\n".join(lines), int(good)))
    return rows


def test_quality_on_unseen_documents(spark, prose, documents):
    field = quality.fit_quality(labelled(spark, quality_rows(prose, 0, 300, 1), "quality"))
    unseen = quality_rows(prose, 1000, 100, 2)
    found = {r.doc_id: r.predicted for r in quality.score_quality(documents([r[:2] for r in unseen]), field).collect()}
    assert np.mean([found[i] == y for i, _, y in unseen]) > 0.95
    odd = quality.score_quality(documents(ODD), field).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_quality_learns_from_late_lines(spark, documents):
    """Made-up long documents that differ only after 200 lines."""
    good, bad = ["The cat sat on the old mat."] * 260, ["The cat sat on the old mat."] * 205 + ["$$ ## 99 %%"] * 55
    rows = [(i, "\n".join(bad if i % 2 else good), 1 - i % 2) for i in range(40)]
    field = quality.fit_quality(labelled(spark, rows, "quality"))
    docs = documents([(1, "\n".join(good)), (2, "\n".join(bad))])
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, field).collect()}
    assert scores[1] > scores[2] + 0.2


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    lengths = np.array([3, 0, 5, 1])
    unary, change = rng.normal(size=9), rng.normal(size=(2, 2))
    good, changes = quality.marginals(unary, lengths, change)
    expected, pairs, place = [], np.zeros((2, 2)), 0
    for length in lengths:
        states = list(itertools.product((0, 1), repeat=int(length)))
        weights = np.array([np.exp(sum(unary[place + t] * s[t] for t in range(length))
                                   + sum(change[a, b] for a, b in itertools.pairwise(s))) for s in states])
        weights /= weights.sum()
        expected += [sum(w for w, s in zip(weights, states, strict=True) if s[t]) for t in range(length)]
        for w, s in zip(weights, states, strict=True):
            for a, b in itertools.pairwise(s):
                pairs[a, b] += w
        place += length
    assert np.allclose(good, expected)
    assert np.allclose(changes, pairs)


def test_language_of_unseen_documents(spark, prose, documents):
    rng = random.Random(5)
    rows = [(i, prose(rng, SYLLABLES[name], 20), name) for i in range(60) for name in SYLLABLES]
    known = spark.createDataFrame([*rows[:80], (999, "?", None)], "doc_id long, text string, lang string")
    languages, log_probs = language.fit_languages(known)
    assert languages == ["aa", "bb"]
    docs = documents([(i, text) for i, (_, text, _) in enumerate(rows[80:])])
    found = {r.doc_id: r for r in language.identify_languages(docs, languages, log_probs).collect()}
    assert all(found[i].lang_pred == name for i, (_, _, name) in enumerate(rows[80:]))
    odd = language.identify_languages(documents(ODD), languages, log_probs).collect()
    assert [r.lang_pred for r in odd] == ["und"] * 4 + ["aa", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in odd)
    assert language.identify_languages(documents(ODD), *language.fit_languages(known.limit(0))).count() == len(ODD)
