"""Quality rules kept as a ledger: measure once, store one failure bit per rule, decide later.

``rule_ledger`` reads every text once.  A policy is then only a bit mask, so a
new policy version, or the question what each rule of a policy costs, never
reads a text again.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\r\x0b\x0c"
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))
_ASCII = bytes(range(128))
# Characters of scripts that put no spaces between words, with their punctuation: Thai, Lao, Tibetan, Burmese, Khmer, Tai,
# Balinese, Javanese, Chinese, Japanese and Yi.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\u2e80-\u312f\u3190-\ua4cf"
                       "\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff\ufe30-\ufe4f\uff00-\uff9f\U0001b000-\U0001b16f"
                       "\U00020000-\U0003ffff]")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals",
            "n_echoes", "n_unspaced", "n_spaced_words")


def _half_words(m):
    """Twice the number of words; scripts without spaces count two characters as a word."""
    return 2 * m["n_words"] + m["n_unspaced"]


# Rule name -> whether a text with measures ``m`` fails it.  A rule's position is
# its bit, so new rules are only ever appended.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > _half_words(m),
    "capitals": lambda m: 2 * m["n_capitals"] > m["n_letters"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "echoes": lambda m: 100 * m["n_echoes"] > 30 * m["n_words"],
    "long_words": lambda m: m["word_chars"] - m["n_unspaced"] > 30 * m["n_spaced_words"],
    "short_text": lambda m: _half_words(m) < 40,
}

# Versioned policies: the rules that reject a document.  The second one judges length fairly in every script, the third
# one not at all, as short texts may be good ones.
POLICIES = {
    "v1": ("few_words", "repeated_passages"),
    "v2": tuple(name for name in RULES if name != "few_words"),
    "v3": tuple(name for name in RULES if name not in ("few_words", "short_text")),
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words covered by a run of ``window`` words that occurs at least twice.

    Runs are compared exactly: runs of one word get numbers, and numbers of two
    neighbouring runs make the number of a run twice as long.
    """
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    runs = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    length = 1
    while length < window:
        step = min(length, window - length)
        pairs = runs[:-step] * (int(runs.max()) + 1) + runs[step:]
        runs = np.unique(pairs, return_inverse=True)[1]
        length += step
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one whole text; a null text measures like an empty one."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    others = raw.translate(None, _ASCII).decode()
    kinds = Counter()
    for char, n in Counter(others).items():
        kinds[unicodedata.category(char)] += n
    spaced, n_unspaced = _UNSPACED.subn(" ", text) if _UNSPACED.search(others) else (text, 0)
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words),
            len(raw) - len(raw.translate(None, _LETTERS)) + sum(n for kind, n in kinds.items() if kind[0] == "L"),
            len(raw) - len(raw.translate(None, _UPPER)) + kinds["Lu"], sum(map(eq, words, words[1:])), n_unspaced,
            len(spaced.encode().split()) if n_unspaced else len(words))


def measures(text: Column) -> Column:
    """Struct of the ``MEASURES`` of a text column."""
    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES), dtype="int64")

    return of(text)


def _bits(rules) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def fails(policy: str, bits: Column) -> Column:
    """Whether failure bits break any rule of the policy."""
    return bits.bitwiseAND(F.lit(_bits(POLICIES[policy]))) != 0


def with_ledger(docs: DataFrame, text: str = "text", into: str = "ledger") -> DataFrame:
    """``docs`` with one struct column holding the measures and ``fail_bits`` (bit i set: rule i failed).

    Every input row stays, repeated rows included.  Null and empty texts have no
    words and fail ``few_words`` and ``short_text``.  A column named like ``into`` is replaced.
    """
    m = F.col(into)
    bits = sum((F.when(failed(m), F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(RULES.values())),
               F.lit(0)).cast("long")
    return docs.withColumn(into, measures(F.col(text))).withColumn(into, m.withField("fail_bits", bits))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measures and ``fail_bits``."""
    return with_ledger(docs.select("doc_id", "text")).select("doc_id", "ledger.*")


def ablations(ledger: DataFrame) -> DataFrame:
    """What each rule of each policy costs: documents kept with it and without it.

    Ledger rows are first counted by their failure bits, so at most one row per
    combination of rules meets the policies, however many documents there are.
    An empty ledger gives no rows.
    """
    cases = F.array(*[
        F.struct(F.lit(version).alias("policy"), F.lit(rule).alias("rule"), F.lit(_bits(rules)).alias("mask"),
                 F.lit(_bits(rules) & ~_bits((rule,))).alias("without"))
        for version, rules in POLICIES.items() for rule in rules])
    counts = ledger.groupBy("fail_bits").agg(F.count("*").alias("n"))
    return (counts.select("fail_bits", "n", F.explode(cases).alias("c"))
            .groupBy("c.policy", "c.rule")
            .agg(F.sum(F.when(F.col("fail_bits").bitwiseAND(F.col("c.mask")) == 0, F.col("n")).otherwise(0)).alias("kept"),
                 F.sum(F.when(F.col("fail_bits").bitwiseAND(F.col("c.without")) == 0, F.col("n")).otherwise(0))
                 .alias("kept_without_rule")))
