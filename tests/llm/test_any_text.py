"""Answers that depend on a text alone, and texts that once ended or stalled a job.

All texts and numbers are made up for these tests.
"""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from stockroom.llm import language, packing, personal_data
from stockroom.llm.jobs import tokenizer_json


def test_language_counts_ignore_the_neighbours():
    def ngrams(*texts):
        codes, starts = language._codes(pa.array(texts, pa.string()))
        return [np.add.reduceat(language._buckets(codes, order).astype(np.int64), starts).tolist() for order in language.ORDERS]

    texts = ["aa", "i", "", None, "ÉÈ \U0001F600", "i"]
    alone = [[order[0] for order in ngrams(text)] for text in texts]
    assert [list(sums) for sums in zip(*ngrams(*texts), strict=True)] == alone


@pytest.mark.parametrize("zeros", [1, 5000])
def test_address_with_leading_zeros(zeros):
    text = f"at {'0' * zeros}10.1.2.3 and {'0' * zeros}999.1.2.3"
    assert (1, 3, 3 + zeros + 8) in personal_data.strict_spans(text)
    assert sum(span[0] == 1 for span in personal_data.strict_spans(text)) == 1


def test_long_digit_runs_take_no_longer_in_proportion():
    def seconds(size):
        start = time.perf_counter()
        personal_data.strict_spans("7" * size)
        return time.perf_counter() - start

    seconds(1000)
    # A thousand times the digits in the time that a square of it would need for thirty times.
    assert seconds(1_000_000) < 1000 * max(seconds(1000), 0.01)


def test_word_cache_gives_the_plain_ids(monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)
    content = tokenizer_json(os.environ["TOKENIZER_DIR"])
    plain, encoder = Tokenizer.from_str(content), packing.TextEncoder(content)
    rng = random.Random(7)
    texts = ["a<|endoftext|>b <|STARTOFTEXT|> x", "It's 'song''s ΣΑΣ İI ﬁ é ½²", "", "\n"]
    texts += ["".join(rng.choices("'sStTreVvMmlLdD é\n.1İΣ́", k=60)) for _ in range(500)]
    for start in range(0, len(texts), 20):
        part = texts[start:start + 20]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(part)] == [
            e.ids for e in plain.encode_batch(part, add_special_tokens=False)]
