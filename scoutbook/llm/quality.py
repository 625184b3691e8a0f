"""Document quality by weak supervision.

Simple rules look at a document and vote good, bad, or abstain.  None has to be right always:
expectation maximisation over all documents' votes estimates how often each rule votes what on good
and on bad documents, and a document is judged by the resulting probability of being good.
Everything runs as Spark expressions; the model sees only counts of vote patterns, of which there
are at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutbook.llm.tables import materialise

WHITE_SPACE = r"\x20\x09-\x0D"
#: Words of a window whose repetition is counted.
REPEAT_WINDOW = 8
#: Documents below this many words, or with more than this percentage of repeated words, fail outright.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: A document goes when its probability of being good is below this: only on clear evidence.
LEAST_GOOD = 0.1

#: Rules by name: (is bad, is good) for a struct of measures; a rule abstains where neither holds.
RULES: dict[str, tuple[Callable[[Column], Column], Callable[[Column], Column]]] = {
    "symbols": (lambda m: m.n_symbols > 0.1 * m.n_words, lambda m: m.n_symbols <= 0.02 * m.n_words),
    "symbol_words": (lambda m: m.n_symbol_words > 0.1 * m.n_words, lambda m: m.n_symbol_words <= 0.02 * m.n_words),
    "sentences": (lambda m: (m.n_ends < 0.01 * m.n_words) & (m.n_words > 50),
                  lambda m: m.n_ends.between(0.02 * m.n_words, 0.5 * m.n_words)),
    "repetition": (lambda m: m.n_repeat_words > 0.2 * m.n_words, lambda m: m.n_repeat_words <= 0.05 * m.n_words),
    "repeated_lines": (lambda m: m.n_dup_lines > 0.3 * m.n_lines,
                       lambda m: (m.n_lines > 2) & (m.n_dup_lines <= 0.1 * m.n_lines)),
    "capitals": (lambda m: m.n_capitals > 0.4 * m.word_chars, lambda m: m.n_capitals <= 0.15 * m.word_chars),
    "word_length": (lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words),
                    lambda m: m.word_chars.between(3 * m.n_words, 12 * m.n_words)),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once, however often body uses it and wherever Spark moves it."""
    return F.transform(F.array(value), body)[0]


def count_of(text: Column, pattern: str) -> Column:
    """Characters left when everything that matches pattern is removed."""
    return F.length(F.regexp_replace(text, pattern, ""))


def repeated_words(words: Column) -> Column:
    """Words inside windows of REPEAT_WINDOW words that occur at least twice in the text."""
    def covered(windows: Column) -> Column:
        def positions(ranked: Column) -> Column:
            twice = F.transform(ranked, lambda w, i: F.when(
                (F.get(ranked, i - 1)["hash"] == w["hash"]) | (F.get(ranked, i + 1)["hash"] == w["hash"]), w["at"]))
            return F.sort_array(F.filter(twice, lambda p: p.isNotNull()))

        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        start = F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).alias("total"))
        total = F.aggregate(let(ranked, positions), start, lambda a, p: F.struct(
            p.alias("last"), (a["total"] + F.least(F.lit(REPEAT_WINDOW), p - a["last"])).alias("total")))["total"]
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(total)

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (REPEAT_WINDOW - 1)),
                           lambda i: F.xxhash64(F.slice(hashes, i, REPEAT_WINDOW)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(let(let(hashes, windows), covered))


def measures(text: Column) -> Column:
    """Struct of counts over the whole text; a null text counts as empty."""
    def of_words(text: Column, words: Column) -> Column:
        def of_lines(lines: Column) -> Column:
            return F.struct(F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("repeated"))

        lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")), of_lines)
        counts = {
            "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_of(text, "[^#*$%&|<>]+"), "n_repeat_words": repeated_words(words),
            "n_symbol_words": F.regexp_count(text, F.lit(r"[#*$%&|<>]+")), "n_capitals": count_of(text, "[^A-Z]+"),
            "n_ends": F.regexp_count(text, F.lit(rf"[.!?](?=[{WHITE_SPACE}]|$)"))}
        return let(lines, lambda found: F.struct(
            *[c.cast("long").alias(n) for n, c in counts.items()],
            found["n"].cast("long").alias("n_lines"), found["repeated"].cast("long").alias("n_dup_lines")))

    return let(F.coalesce(text, F.lit("")), lambda t: let(
        F.array_remove(F.split(t, f"[{WHITE_SPACE}]+"), ""), lambda words: of_words(t, words)))


def votes(m: Column) -> Column:
    """Votes of all rules on a struct of measures, in the order of RULES: -1 bad, 1 good, 0 abstain."""
    return F.array(*[F.when(bad(m), -1).when(good(m), 1).otherwise(0) for bad, good in RULES.values()])


def base_failed(m: Column) -> Column:
    return (m.n_words < LEAST_WORDS) | (100 * m.n_repeat_words > MOST_REPEATED * m.n_words)


class VoteModel:
    """What each rule's votes say about a document, learned from how often the votes go together."""

    #: Start: log odds of a good document, and what a good and a bad vote add to them.  Most documents
    #: get mostly good votes, so these tell little and a bad vote tells much.
    BIAS, VOTE = 1.4, {-1: -3.0, 0: 0.0, 1: 0.4}
    #: Passes over the patterns.
    PASSES = 50

    def __init__(self, patterns: list[tuple[list[int], int]]):
        """patterns: every vote pattern and the number of documents that have it."""
        rules = range(len(RULES))
        self.bias = self.BIAS
        self.weights = [dict(self.VOTE) for _ in rules]
        for _ in range(self.PASSES if patterns else 0):
            # Ten imagined documents keep every share above 0; and every vote leans its own way.
            good, bad = 10.0, 10.0
            seen = [{-1: [2.0, 8.0], 1: [8.0, 2.0]} for _ in rules]
            for pattern, n in patterns:
                p = self.probability(pattern)
                good, bad = good + n * p, bad + n * (1 - p)
                for r in rules:
                    if pattern[r]:
                        seen[r][pattern[r]][0] += n * p
                        seen[r][pattern[r]][1] += n * (1 - p)
            self.bias = math.log(good / bad)
            for r in rules:
                on_good, on_bad = (seen[r][-1][k] + seen[r][1][k] for k in (0, 1))
                for vote in (-1, 1):
                    self.weights[r][vote] = math.log(seen[r][vote][0] / on_good) - math.log(seen[r][vote][1] / on_bad)

    def probability(self, pattern: list[int]) -> float:
        total = self.bias + sum(w[v] for w, v in zip(self.weights, pattern))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))

    def good_probability(self, votes: Column) -> Column:
        total = F.lit(self.bias)
        for r, w in enumerate(self.weights):
            total = total + F.when(votes[r] == 1, w[1]).when(votes[r] == -1, w[-1]).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(measured: DataFrame) -> VoteModel:
    """Model of the votes on all rows of a table with a struct column m of measures."""
    patterns = measured.select(votes(F.col("m")).alias("votes")).groupBy("votes").count().collect()
    return VoteModel([(r["votes"], r["count"]) for r in sorted(patterns, key=lambda r: r["votes"])])


def judge(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, measures, base_failed, good_probability, kept), one for each row of documents.

    documents: doc_id, text and any other columns, which are ignored.  A null or empty text has no
    words and fails; rows that repeat are judged each.
    """
    measured = materialise(documents.select("doc_id", measures(F.col("text")).alias("m")), "text-measures")
    model = fit(measured)
    m = F.col("m")
    judged = measured.select("doc_id", "m.*", base_failed(m).alias("base_failed"),
                             model.good_probability(votes(m)).alias("good_probability"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= LEAST_GOOD))


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of documents that judge keeps, with all their columns; texts are not shuffled."""
    model = fit(materialise(documents.select(measures(F.col("text")).alias("m")), "text-measures"))
    return documents.where(let(measures(F.col("text")), lambda m: ~base_failed(m) & let(
        votes(m), lambda v: model.good_probability(v) >= LEAST_GOOD)))
