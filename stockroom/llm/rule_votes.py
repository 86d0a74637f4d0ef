"""Document quality from simple rules that vote, by weak supervision.

No single rule decides. Each votes for or against a document, or abstains where it has
nothing to say. How far each vote is to be trusted is estimated from the agreement of the
rules over the whole corpus, by expectation-maximisation, with no labels. The result is each
document's probability of being good. Everything here is a DataFrame expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from stockroom.llm.batches import stored

BLANK = r"[ \t\n\x0B\f\r]"
WORD_CHARACTER = r"[^ \t\n\x0B\f\r]"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3

VOTES = AGAINST, ABSTAINED, FOR = -1, 0, 1


def _matches(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern)).cast("long")


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a window found twice or more, given each window's hash in text order."""
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(ordered: Column) -> Column:
        """Start of each window that equals the one before or after it in hash order."""
        found = F.transform(ordered, lambda w, k: F.when(
            (w["h"] == F.get(ordered, k - 1)["h"]) | (w["h"] == F.get(ordered, k + 1)["h"]), w["i"]))
        return F.sort_array(F.array_compact(found))

    def covered(starts: Column) -> Column:
        """Words under all windows; a window gives only those before the next one."""
        return F.aggregate(F.transform(starts, lambda at, k: F.coalesce(
            F.least(F.get(starts, k + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
            F.lit(0).cast("long"), lambda total, part: total + part)

    def bound(value: Column, use) -> Column:
        """``use(value)`` with ``value`` worked out once: a lambda over an array of one."""
        return F.get(F.transform(F.array(value), use), 0)

    return bound(ranked, lambda ordered: bound(places(ordered), covered))


def text_signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules look at, one row per document.

    A word is a run of characters other than ASCII blanks. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in three-word windows that the
    text holds twice or more. A null text has no words. Repeated rows and null ids stay as they
    are; other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    words = F.filter(F.split("text", BLANK + "+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(WORD_CHARACTER)))
    rows = rows.select(
        "id", F.transform(words, lambda w: F.xxhash64(w)).alias("words"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
        (F.length("text") - _matches(BLANK)).alias("word_chars"), _matches(SYMBOL).alias("n_symbols"),
        _matches(r"\p{Lu}").alias("n_capitals"), _matches("[!?]{2}").alias("n_shouts"),
        _matches(r"[.,;:!?][ \n]").alias("n_stops"), _matches(r" [^\p{L}\p{N} ]+ ").alias("n_bare_marks"))
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.withColumn("windows", windows)
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return rows.select(
        "id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _repeated_words(F.col("windows"))).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        "n_capitals", "n_shouts", "n_stops", "n_bare_marks")


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def default_rules() -> dict[str, tuple[Column, Column]]:
    """Rules over ``text_signals``: when each votes for a document, and when against it.

    Where neither holds the rule abstains. Most rules know one kind of junk, so its absence
    says little and they vote for a text only on a clear sign of ordinary prose.
    """
    words = F.col("n_words")
    capitals, stops = _share("n_capitals", "word_chars"), _share("n_stops", "n_words")
    repeated, varied = _share("n_repeat_words", "n_words"), _share("n_distinct_words", "n_words")
    length, never = _share("word_chars", "n_words"), F.lit(False)
    return {
        "symbols": (never, _share("n_symbols", "n_words") > 0.1),
        "bare_marks": (never, _share("n_bare_marks", "n_words") > 0.1),
        "capitals": (capitals.between(0.002, 0.1), capitals > 0.3),
        "shouts": (never, _share("n_shouts", "n_words") > 0.05),
        "sentences": (stops.between(0.04, 0.3), (words >= 50) & ((stops < 0.03) | (stops > 0.5))),
        "repetition": (never, repeated > 0.3),
        "variety": (never, (words < 1000) & (varied < 0.15)),
        "repeated_lines": (never, _share("n_dup_lines", "n_lines") > 0.5),
        "word_length": (never, ~length.between(2.5, 15.0)),
        "length": (never, words < 20),
    }


def cast_votes(signals: DataFrame, rules: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Add ``votes``, an array in the order of the rules: 1 for the document, -1 against it, 0 abstained."""
    return signals.withColumn("votes", F.array(*[
        F.when(against, AGAINST).when(good, FOR).otherwise(ABSTAINED) for good, against in rules.values()]))


@dataclass(frozen=True)
class VoteModel:
    """What the votes of each rule say.

    prior   share of good documents.
    rates   for each rule and vote: its share among good documents, and among bad ones.
    """

    prior: float
    rates: list[dict[int, tuple[float, float]]]

    def probability(self) -> Column:
        """Posterior probability that a document with these ``votes`` is good."""
        # An array keeps the numbers out of the generated code, which is compiled once for all rounds.
        weights = F.lit([math.log(good / bad) for rule in self.rates for good, bad in map(rule.get, VOTES)])
        said = F.transform("votes", lambda vote, rule: F.get(weights, len(VOTES) * rule + vote + 1))
        odds = F.aggregate(said, F.lit(math.log(self.prior / (1 - self.prior))), Column.__add__)
        return 1 / (1 + F.exp(-odds))


# Shares of each vote among good and bad documents, as taken before any data: an objection is
# nearly always right, and most bad documents meet only few.
FIRST_RATES = {AGAINST: (0.002, 0.2), ABSTAINED: (0.4, 0.3), FOR: (0.6, 0.5)}


def fit_votes(voted: DataFrame, rules: int, rounds: int = 50, tolerance: float = 1e-3) -> VoteModel:
    """Estimate the trust in each of ``rules`` rules from all documents' ``votes``.

    Documents with the same votes are alike to the model, so they are counted first; there are
    at most three to the power of the number of rules such patterns, whatever the corpus. Each
    round weighs the patterns by the model so far and reads off new shares; one row for each
    rule and vote reaches the caller. One imagined document of each vote and class keeps shares
    above 0. With no documents the first guess stays.
    """
    patterns = stored(voted.groupBy("votes").count().coalesce(1), "vote-patterns")
    model = VoteModel(0.8, [FIRST_RATES] * rules)
    for _ in range(rounds):
        said = patterns.select("count", (F.col("count") * model.probability()).alias("good"), F.posexplode("votes"))
        sums = {(r[0], r[1]): (r[2], r[3] - r[2]) for r in
                said.groupBy("pos", "col").agg(F.sum("good"), F.sum("count")).collect()}
        if not sums:
            break
        n_good, n_bad = (sum(sums.get((0, vote), (0, 0))[k] for vote in VOTES) for k in (0, 1))
        rates = [{vote: tuple((part + 1) / (whole + len(VOTES)) for part, whole in
                              zip(sums.get((rule, vote), (0, 0)), (n_good, n_bad), strict=True))
                  for vote in VOTES} for rule in range(rules)]
        moved = max(abs(new - old) for fresh, known in zip(rates, model.rates, strict=True)
                    for vote in VOTES for new, old in zip(fresh[vote], known[vote], strict=True))
        model = VoteModel((n_good + 1) / (n_good + n_bad + 2), rates)
        if moved < tolerance:
            break
    return model


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    rules: dict[str, tuple[Column, Column]] | None = None,
                    least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Signals, votes and probability of being good of every document, and whether to keep it.

    Documents of fewer than ``least_words`` words, or with more than ``most_repeated`` of 100
    words repeated, have ``base_failed`` and are never kept; the others are kept from a
    probability of one half. An empty table gives no rows.
    """
    rules = rules or default_rules()
    voted = stored(cast_votes(text_signals(docs, id_col, text_col), rules), "rule-votes")
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = voted.withColumn("probability", fit_votes(voted, len(rules)).probability()).withColumn("base_failed", failed)
    return (judged.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5))
            .withColumnRenamed("id", id_col))
