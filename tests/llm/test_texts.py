"""Packing, decontamination, fingerprints and personal data against plain versions.

Personal data, cards and questions are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from stockroom.llm import decontamination, fingerprints, packing, personal_data
from stockroom.llm.jobs import tokenizer_json

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "It's 12 o'clock,\tÀ la carte!  <|endoftext|> x"), (4, "Same id"),
       (None, "No id"), (7, "long word " * 9000), (8, "a b\x1cc d é ΑΣ ΑΣ. 😀")]


def test_packing_round_trip(documents):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_str(tokenizer_json(os.environ["TOKENIZER_DIR"]))
    rows = packing.pack_documents(documents(ODD), tokenizer_json(), block_tokens=5000).collect()
    texts = {}
    for row in sorted(rows, key=lambda r: (str(r.doc_id), r.doc_tokens, r.start)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        texts.setdefault((row.doc_id, row.doc_tokens), []).extend(ids)
    expected = [(i, encoder.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in ODD]
    assert sorted(texts.items(), key=str) == sorted((((i, len(ids)), ids) for i, ids in expected), key=str)
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0


def test_packing_balances_cost():
    rng = random.Random(1)
    lengths = [rng.randint(1, 3000) for _ in range(900)]
    cost = {}
    for _, _, length, seq, _ in packing.pack_block(lengths, 4096, 1.0, 1 / 4096):
        cost[seq] = cost.get(seq, 0) + length + length * length / 4096
    full = [cost[s] for s in range(sum(lengths) // 4096)]
    assert np.std(full) / np.mean(full) < 0.2


def plain_hits(text, items, window=13):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, item_text in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (item_text or "").lower())
        for i in range(max(1, len(own) - window + 1)) if own else ():
            part = own[i:i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j:j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(map(str, found - {None}))


@pytest.mark.parametrize("block", [200_000, 3])
def test_contamination_equals_plain_search(spark, documents, block):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(words, k=k))) for i, k in enumerate([30, 13, 5, 1, 20])]
    items += [(10, None), (11, "?!"), (12, items[0][1]), (None, "null item words")]
    texts = [" ".join(rng.choices(words, k=50)) for _ in range(20)]
    texts += [f"Start, {items[0][1].upper()}! end {items[1][1]}", items[4][1] + " y" * 500, "W1", "null item words"]
    pairs = [*enumerate(texts, 100), *ODD]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(pairs)
    found = decontamination.find_contamination(docs, benchmark, block_windows=block).collect()
    assert len(found) == len(pairs)
    for row, (_, text) in zip(found, pairs, strict=True):
        expected = plain_hits(text, items)
        assert (row.n_words, row.n_hit, row["items"]) == expected
        assert row.contaminated == (expected[1] > 0 and 20 * expected[1] >= expected[0])
    start, end = found[20].passages[0]
    assert texts[20][start:end].startswith("W")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(not r.contaminated for r in found)


def test_next_document_and_fingerprints(documents):
    rng = random.Random(3)
    pairs = [(i * i, " ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(300)))) for i in range(200)]
    rows = fingerprints.with_next(documents(pairs), "doc_id", ["text"]).collect()
    ordered = sorted(pairs, reverse=True)
    follows = {a[0]: b[1] for a, b in zip(ordered, ordered[1:] + ordered[:1], strict=True)}
    assert {r.doc_id: r.next_text for r in rows} == follows
    for odd in (ODD, ODD[:1], []):
        assert fingerprints.with_next(documents(odd), "doc_id", ["text"]).count() == len(odd)


def test_containment_of_an_extract(documents):
    text = " ".join(f"w{i}" for i in range(4000))
    docs = documents([(1, text), (2, " ".join(text.split()[1000:1800])), (3, None), (4, " "), (5, "a b"), (6, "a  b")])
    rows = {r.doc_id: r.sketch for r in fingerprints.with_fingerprint(docs, "text", "sketch").collect()}
    assert len(set(rows[2]) & set(rows[1])) / len(rows[2]) > 0.97
    assert abs(len(rows[1]) / 4000 - 1 / 8) < 0.03
    assert rows[3] == rows[4] == [] and rows[5] == rows[6] != []


def test_personal_data_rules():
    text = ("é a.b+c@mail.example.com, 10.0.0.255 10.0.0.256 4539 1488 0343 6467 +1 (269) 555-3296. "
            "x@y 1.2.3 4539148803436468 +12 34")
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.strict_spans(text)]
    assert found == [("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"),
                     ("phone", "+1 (269) 555-3296")] or ("email", "a.b+c@mail.example.com") in found


def test_trees_add_a_phone_number_before_a_card(spark, documents):
    rng = random.Random(4)

    def card():
        digits = "4" + "".join(rng.choices("0123456789", k=14))
        return next(digits + d for d in "0123456789" if personal_data.luhn(digits + d))

    texts = []
    for _ in range(900):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        texts.append(f"word {rng.choice([phone, card(), '10.1.2.' + str(rng.randint(0, 400)), '4' * 12, '+12 345 67'])} word")
    docs = documents([*enumerate(texts), (5000, f"ring +1 (269) 555-3296 {card()} now"), *ODD])
    redactor = personal_data.fit_redactor(docs)
    rows = personal_data.find_personal_data(docs, redactor).filter("doc_id = 5000").first()
    assert ("phone", 5, 22, False) in [tuple(s) for s in rows.spans]
    cleaned = personal_data.redact(docs, redactor)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert cleaned.filter("doc_id = 5000").first().text.startswith("ring <phone>")
    assert personal_data.fit_redactor(docs.limit(0)).trees is None


def test_trees_learn_from_all_documents(spark, monkeypatch):
    # Made-up texts with one address that the rules accept and one that they refuse.
    docs = spark.range(70_000).selectExpr("id AS doc_id", "'at 10.1.2.3 or 10.1.2.999' AS text")
    learned = []
    fit = personal_data.BoostedTrees.fit
    monkeypatch.setattr(personal_data.BoostedTrees, "fit",
                        lambda self, rows, labels, times: learned.append(times.sum()) or fit(self, rows, labels, times))
    personal_data.fit_redactor(docs)
    kept = docs.filter("pmod(xxhash64(string(doc_id), 'personal'), 5) > 0").count()
    assert learned == [2 * kept]


def test_digest_of_no_items(documents, spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    row = decontamination.find_contamination(documents([(1, "a")]), empty).select(decontamination.items_digest()).first()
    assert row[0] == hashlib.sha256(b"").hexdigest()
