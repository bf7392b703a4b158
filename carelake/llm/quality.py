"""Document quality as a sparse ensemble of readable rules.

A random forest over a few text statistics proposes rules: every path from a
root to a node is a conjunction of comparisons. Logistic regression with an L1
penalty then weighs the rules and leaves most of them out. What remains is
compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from dataclasses import dataclass
from operator import eq

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources import workspace

STATISTICS = ("words", "word_length", "distinct_words", "top_word", "doubled_words", "bare_symbols",
              "symbols", "capitals", "digits", "distinct_lines", "line_words")
SAMPLE_ROWS = 20_000
TREES = 20
DEPTH = 3
PENALTY = 0.002

_SYMBOLS = string.punctuation.encode()
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_STEP = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def text_statistics(text: str) -> tuple[float, ...]:
    """The values of STATISTICS for one whole text; all zero without words."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, raw = len(words), text.encode("utf-8", "replace")
    size = len(raw)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]

    def share(characters: bytes) -> float:
        return (size - len(raw.translate(None, characters))) / size

    return (float(n), sum(map(len, words)) / n, len(counts) / n, max(counts.values()) / n,
            sum(map(eq, words, words[1:])) / n,
            sum(c for w, c in counts.items() if not any(map(str.isalnum, w))) / n,
            share(_SYMBOLS), share(_CAPITALS), share(_DIGITS), len(set(lines)) / len(lines), n / len(lines))


def statistics_column(text: Column) -> Column:
    """A struct of STATISTICS over the whole of ``text``; null counts as empty."""

    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS, dtype="float64")

    return measure.asNondeterministic()(F.coalesce(text, F.lit("")))  # measured once, however often it is used


Rule = tuple[tuple[int, str, float], ...]


def tree_rules(description: str) -> list[Rule]:
    """Every root-to-node path in the printed form of a tree or forest."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[int, str, float]]] = []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        elif step := _STEP.match(line):
            depth = len(step[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(step[2]), step[3], float(step[4])))]
            rules[tuple(sorted({p[1] for p in path}))] = None
    return list(rules)


def _holds(rule: Rule, statistics: str) -> Column:
    out = F.lit(True)
    for feature, sign, bound in rule:
        value = F.col(f"{statistics}.{STATISTICS[feature]}")
        out = out & (value <= bound if sign == "<=" else value > bound)
    return out


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` compiles them into a probability column."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...] = ()

    def score(self, statistics: str = "statistics") -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(_holds(rule, statistics), weight).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _constant(share: float) -> RuleEnsemble:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return RuleEnsemble(math.log(share / (1 - share)))


def fit_rules(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
              label: str = "quality", rows: int = SAMPLE_ROWS, trees: int = TREES, depth: int = DEPTH,
              penalty: float = PENALTY) -> RuleEnsemble:
    """Learn from at most ``rows`` labelled documents, chosen by a hash of their id.

    Labels are 0 or 1; others and nulls are ignored. With no usable label every
    text scores 0.5, and with one class only its share.
    """
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("labelled_id"), F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows))
    sample = (docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
              .join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))
              .select("label", statistics_column(F.col("text")).alias("statistics"))
              .repartition(4).checkpoint())
    count, share = sample.agg(F.count("*"), F.avg("label")).first()
    if not count or share in (0.0, 1.0):
        return _constant(0.5 if not count else share)
    table = sample.select("label", array_to_vector(F.array("statistics.*")).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=7).fit(table)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return _constant(share)
    held = sample.select("label", array_to_vector(F.array(
        *[_holds(r, "statistics").cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=30, tol=1e-4).fit(held)
    weights = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w]
    return RuleEnsemble(float(lasso.intercept), tuple(weights))


def score_quality(docs: DataFrame, model: RuleEnsemble, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id and score (0 to 1, higher is better) for every row of ``docs``.

    Null and empty texts are scored like any other, by statistics that are all zero.
    """
    return (docs.select(docs[doc_id].alias("doc_id"), statistics_column(docs[text]).alias("statistics"))
            .select("doc_id", model.score().alias("score"), "statistics"))


def keep_good(docs: DataFrame, model: RuleEnsemble, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    return (docs.select(F.struct("*").alias("row"), statistics_column(docs[text]).alias("statistics"))
            .where(model.score() >= least).select("row.*"))
