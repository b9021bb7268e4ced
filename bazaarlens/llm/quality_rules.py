"""Quality rules that vote, with accuracies learned without labels.

Each rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0). How accurate each rule is on good and on bad texts isn't known.
Expectation-maximisation finds the rates under which the votes of all texts are
most likely: it guesses each text's class from the votes, recounts how each rule
votes on either class, and repeats. A text's posterior probability of being good
then replaces the demand that every rule be passed.

Texts with equal votes are alike to the model, so each round only reads a table
of at most 3 ** rules vote patterns. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.storage import stored

WINDOW = 8
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Frequent function words of English, German, French and Spanish; running text holds several of them.
FUNCTION_WORDS = ("the of and to in is that it for was with as are this by from "
                  "der die das und ist nicht ein eine mit von zu auf für den "
                  "le la les de des et est un une dans que qui pour pas "
                  "el los las del en y por con para una se no").split()


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda word: word != "")


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """How many of the words lie in a run of ``width`` words that the text holds more than once."""

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        places = _with(by_hash, lambda runs: F.sort_array(F.transform(F.filter(
            runs, lambda run, n: (F.get(runs, n - 1)["h"].eqNullSafe(run["h"])) | (F.get(runs, n + 1)["h"].eqNullSafe(run["h"]))),
            lambda run: run["at"])))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(places, start, lambda seen, at: F.struct(
            (at + width).alias("end"), (seen["total"] + at + width - F.greatest(at, seen["end"])).alias("total")))["total"]

    def counted(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(words) - width + 1), lambda at: F.xxhash64(F.slice(words, at, width)))
        repeats = _with(runs, lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0))
        return F.when(F.size(words) >= width, repeats).otherwise(0)

    return _with(words, counted)


def text_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and what the rules look at, all counted over the whole text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    without = lambda pattern: F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        known = F.array_distinct(words)
        return F.struct(F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"),
                        F.size(known).alias("n_distinct"), F.size(F.filter(words, lambda w: w.rlike(r"[.,;:!?]\z"))).alias("n_ends"),
                        F.size(F.array_intersect(known, F.lit(FUNCTION_WORDS))).alias("n_function_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    counts = docs.select(F.col(key), _with(words_of(F.col(text)), of_words).alias("w"), _with(lines, of_lines).alias("l"),
                         (F.length(whole) - without(SPACE)).alias("word_chars"), without(SYMBOLS).alias("n_symbols"),
                         without(r"\p{Lu}").alias("n_capitals"))
    counts = counts.select(key, "w.*", "l.*", "word_chars", "n_symbols", "n_capitals")
    return counts.select(key, *[F.col(name).cast("long").alias(name) for name in counts.columns[1:]])


def _vote(good: Column | None, bad: Column) -> Column:
    vote = F.when(bad, -1)
    return (vote if good is None else vote.when(good, 1)).otherwise(0)


def votes() -> dict[str, Column]:
    """Each rule's vote, from the columns of :func:`text_counts`.

    Only properties that junk of every kind lacks speak for a text. To pass a
    rule that looks for one kind of junk says nothing about the others.
    """
    n, c = F.col("n_words"), F.col
    variety = c("n_distinct") / F.sqrt(F.greatest(n, F.lit(1)))  # hardly depends on a text's length
    return {
        "function_words": _vote(c("n_function_words") >= 3, (c("n_function_words") < 2) & (n >= 20)),
        "sentence_ends": _vote((50 * c("n_ends") >= n) & (3 * c("n_ends") <= n), (2 * c("n_ends") > n) | (100 * c("n_ends") < n)),
        "symbols": _vote(None, 10 * c("n_symbols") > n),
        "capitals": _vote(None, 10 * c("n_capitals") > 3 * c("word_chars")),
        "repeated_runs": _vote(None, 10 * c("n_repeat_words") > 2 * n),
        "repeated_lines": _vote(None, 10 * c("n_dup_lines") > 4 * c("n_lines")),
        "variety": _vote(None, (n >= 50) & (variety < 3)),
        "word_length": _vote(None, (c("word_chars") < 3 * n) | (c("word_chars") > 12 * n)),
    }


@dataclass
class VoteModel:
    """``share_good`` of all texts are good. ``on_good[j]`` and ``on_bad[j]``: how often rule j
    votes bad, abstains and votes good on texts of either kind."""

    share_good: float
    on_good: list[list[float]]
    on_bad: list[list[float]]

    def posterior(self, votes: Column) -> Column:
        """Probability that a text with these votes is good."""
        weights = F.lit([[math.log(good / bad) for good, bad in zip(*rule, strict=True)]
                         for rule in zip(self.on_good, self.on_bad, strict=True)])
        start = F.lit(math.log(self.share_good / (1 - self.share_good)))
        return 1 / (1 + F.exp(-F.aggregate(F.zip_with(votes, weights, lambda vote, weight: weight[vote + 1]), start,
                                           lambda total, x: total + x)))


def fit(patterns: DataFrame, rules: int, rounds: int = 50, settled: float = 1e-3) -> VoteModel:
    """Expectation-maximisation over ``patterns`` (votes, n), until no rate moves by more than ``settled``.

    It starts from rules that rarely blame a good text and find a third of the
    bad ones, which tells good from bad; ten imagined texts of each kind that
    voted so keep all rates off 0.
    """
    first = [0.01, 0.39, 0.6], [0.35, 0.5, 0.15]
    model = VoteModel(0.8, [first[0]] * rules, [first[1]] * rules)
    for _ in range(rounds):
        n, good = F.col("n"), F.col("n") * F.col("good")
        sums = [F.sum(good), F.sum(n)]
        for j in range(rules):
            for vote in (-1, 0, 1):
                sums += [F.sum(F.when(F.col("votes")[j] == vote, x)) for x in (good, n)]
        total = [x or 0.0 for x in patterns.withColumn("good", model.posterior(F.col("votes"))).agg(*sums).first()]
        all_good, every = total[:2]
        on_good, on_bad = [], []
        for at in range(2, len(total), 6):
            good_votes, votes = total[at:at + 6:2], total[at + 1:at + 6:2]
            on_good.append([(g + 10 * f) / (all_good + 10) for g, f in zip(good_votes, first[0], strict=True)])
            on_bad.append([(v - g + 10 * f) / (every - all_good + 10) for g, v, f in zip(good_votes, votes, first[1], strict=True)])
        after = VoteModel((all_good + 8) / (every + 10), on_good, on_bad)
        moved = max(abs(a - b) for new, old in zip(on_good + on_bad, model.on_good + model.on_bad, strict=True)
                    for a, b in zip(new, old, strict=True))
        model = after
        if moved <= settled:
            break
    return model


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 20, most_repeated: int = 30,
          least_good: float = 0.5) -> DataFrame:
    """Per row of ``docs``: ``key``, the counts of :func:`text_counts`, base_failed, good, kept.

    A text of fewer than ``least_words`` words, or with more than
    ``most_repeated`` percent of them in repeated runs, fails at once; null and
    empty texts do so. Of the others those whose probability ``good`` reaches
    ``least_good`` are kept. Repeated rows, texts and ids are judged row by row.
    """
    rules = votes()
    counts = stored(text_counts(docs, key, text).withColumn("votes", F.array(*rules.values())), "rule_counts")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    patterns = stored(counts.groupBy("votes").agg(F.count("*").alias("n")), "rule_patterns")
    model = fit(patterns, len(rules))
    good = model.posterior(F.col("votes"))
    return (counts.withColumn("base_failed", failed).withColumn("good", good)
            .withColumn("kept", ~F.col("base_failed") & (F.col("good") >= least_good)))
