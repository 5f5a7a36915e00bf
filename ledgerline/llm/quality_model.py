"""A quality classifier made of sparse rules.

Shallow trees are grown over text statistics; each path from a root is a rule, a conjunction of a few
comparisons. A lasso logistic regression on these rules keeps the useful ones, and the result is compiled
into one Spark column expression, so scoring needs neither a model server nor Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.llm.text import unit_hash, words

#: Rows that a fit uses at most, drawn evenly by a hash of their id.
MAX_TRAINING_ROWS = 20_000
ACCEPTED_SCORE = 0.3

Condition = tuple[str, str, float]


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it, also below a filter."""
    return F.transform(F.array(value), then)[0]


def text_statistics(text: Column) -> Column:
    """The statistics named in ``STATISTICS``, as a struct; a null or empty text has 0 in each."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))

    def share_of(kind: str) -> Column:
        return (F.char_length(text) - F.char_length(F.regexp_replace(text, kind, ""))) / chars

    def measured(words_: Column) -> Column:
        n_words = F.greatest(F.size(words_), F.lit(1))
        return F.struct(
            F.size(words_).cast("double").alias("n_words"),
            (F.char_length(text) / n_words).alias("chars_per_word"),
            (F.size(F.array_distinct(words_)) / n_words).alias("distinct_share"),
            (F.char_length(F.regexp_replace(text, r"[^A-Z]+", "")) / chars).alias("capital_share"),
            share_of(r"[0-9]").alias("digit_share"),
            share_of(r"[!?]").alias("mark_share"),
            share_of(r"[#*$%&|<>@^~=+\\/{}\[\]_]").alias("symbol_share"),
            share_of(r"\n").alias("line_share"),
        )

    return once(words(text), measured)


STATISTICS = (
    "n_words", "chars_per_word", "distinct_share", "capital_share", "digit_share", "mark_share", "symbol_share", "line_share",
)


def tree_rules(tree_text: str, names: tuple[str, ...]) -> set[tuple[Condition, ...]]:
    """Every path from the root of a printed decision tree, as a sorted tuple of conditions."""
    rules, path = set(), []
    for line in tree_text.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.add(tuple(sorted(condition for _, condition in path)))
    return rules


def holds(rule: tuple[Condition, ...], statistics: Column) -> Column:
    result = F.lit(True)
    for name, sign, value in rule:
        result = result & (statistics[name] <= value if sign == "<=" else statistics[name] > value)
    return result


class RuleModel:
    """Weighted rules; ``score`` is the column expression for the probability of good quality."""

    def __init__(self, intercept: float, weights: dict[tuple[Condition, ...], float]):
        self.intercept, self.weights = intercept, weights

    def score(self, statistics: Column) -> Column:
        def logistic(s: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.weights.items():
                total = total + F.when(holds(rule, s), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        return once(statistics, logistic)


def fit_rules(labelled: DataFrame, label: str = "quality", trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Fit on rows of ``statistics`` and a 0/1 label. Without both labels the score is constant."""
    rows, good = labelled.agg(F.count("*"), F.coalesce(F.sum(label), F.lit(0))).first()
    if good in (0, rows):
        return RuleModel(0.0 if not rows else 4.0 if good else -4.0, {})
    data = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(
        labelled.select("statistics", "statistics.*", F.col(label).cast("double").alias("label"))
    ).cache()
    forest = RandomForestClassifier(
        featuresCol="features", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7
    ).fit(data)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, STATISTICS) for t in forest.trees)))
    flags = data.select("label", *[holds(r, F.col("statistics")).cast("double").alias(f"rule_{i}") for i, r in enumerate(rules)])
    flags = VectorAssembler(inputCols=flags.columns[1:], outputCol="rules").transform(flags).select("label", "rules")
    lasso = LogisticRegression(
        featuresCol="rules", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60
    ).fit(flags)
    data.unpersist()
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}
    return RuleModel(float(lasso.intercept), weights)


def train_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RuleModel:
    """Fit on about ``max_rows`` of ``labels`` (doc_id, quality) at most; rows with a null label are left out.

    The drawn labels are few enough to broadcast, so only their texts are measured.
    """
    known = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    share = max_rows / max(known.count(), 1)
    drawn = known.filter(unit_hash(F.lit("train"), "doc_id") < share)
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return fit_rules(staged(texts.select("quality", text_statistics(F.col("text")).alias("statistics"))))


def score_documents(documents: DataFrame, model: RuleModel) -> DataFrame:
    """Every row of ``documents`` as ``document``, with ``score`` (0 to 1) and ``predicted``.

    ``predicted`` is 1 if the score reaches ``ACCEPTED_SCORE``. Null and empty texts are scored like any
    other, from statistics that are 0; repeated rows score alike; no rows give no rows.
    """
    score = model.score(text_statistics(F.col("text")))
    scored = documents.select(F.struct("*").alias("document"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def accepted_documents(documents: DataFrame, model: RuleModel) -> DataFrame:
    """The rows of ``documents`` that the model accepts."""
    return score_documents(documents, model).filter("predicted = 1").select("document.*")
