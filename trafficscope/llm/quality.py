"""Document quality by a sparse ensemble of rules over text statistics.

A small random forest is grown on the statistics of labelled documents.  Every
path from a root to a node is a rule, a conjunction of comparisons; a lasso
logistic regression gives most rules the weight zero.  What remains is compiled
into one Spark column expression.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from trafficscope.llm import words as w
from trafficscope.llm.frames import fold, free_name, sample, stored
from trafficscope.sources.tables import read_table

#: At most so many labelled rows fit the rules, those with the lowest id hashes.
TRAINING_ROWS = 20_000
TREES, DEPTH = 12, 3
LASSO = 0.001
THRESHOLD = 0.3

STATISTICS = ["log_words", "word_length", "distinct_words", "repeated_neighbours", "upper", "digits",
              "symbols", "bars", "sentence_marks", "blanks", "line_words", "capitalised"]


def _bytes(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[*characters]] = True
    return table


_UPPER, _DIGIT = _bytes(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes(b"0123456789")
_SYMBOL, _BAR = _bytes(b"!#$%&*+/<=>@[\\]^_`{}~"), _bytes(b"|")
_MARK, _BLANK, _LINE = _bytes(b".,;:?"), _bytes(b" \t\r"), _bytes(b"\n")


def _statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = w.buffer(pc.fill_null(texts, ""))
    size = np.diff(offsets) - 1.0

    def count(table):
        return np.diff(np.concatenate(([0], np.cumsum(table[data], dtype=np.int64)))[offsets]).astype(float)

    found = w.words(texts)
    n = np.bincount(found.row, minlength=len(texts)).astype(float)
    some, length = np.maximum(n, 1), np.maximum(size, 1)
    same = found.row[1:] == found.row[:-1]
    neighbours = np.bincount(found.row[1:][same & (found.hash[1:] == found.hash[:-1])], minlength=len(texts))
    pairs = np.sort((found.row.astype(np.uint64) << np.uint64(40)) | (found.hash >> np.uint64(24)))
    new = np.ones(len(pairs), dtype=bool)
    new[1:] = pairs[1:] != pairs[:-1]
    distinct = np.bincount((pairs[new] >> np.uint64(40)).astype(np.int64), minlength=len(texts))
    start, _ = w.bounds(data)
    capital = np.bincount(np.searchsorted(offsets, start[_UPPER[data[start]]], side="right") - 1, minlength=len(texts))
    return np.stack([
        np.log1p(n), np.bincount(found.row, found.end - found.start, len(texts)) / some,
        # Heaps' law: longer texts repeat more words, so the count is set against a power of the length
        distinct / some**0.8, neighbours / some, count(_UPPER) / length, count(_DIGIT) / length,
        count(_SYMBOL) / length, count(_BAR) / length, count(_MARK) / some, (count(_BLANK) - 1) / length,
        np.log1p(n / (count(_LINE) + 1)), capital / some,
    ], axis=1)


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The values of ``STATISTICS`` for each whole text; a null text counts as empty."""
    rows = [_statistics(part) for _, part in w.chunks(texts)]
    values = np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))
    offsets = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))


Rule = tuple[tuple[int, bool, float], ...]


def tree_rules(tree) -> set[Rule]:
    """All paths of a fitted tree as conjunctions of (statistic, at most?, bound)."""
    rules, open_nodes = set(), [(tree._call_java("rootNode"), {})]
    while open_nodes:
        node, path = open_nodes.pop()
        if path:
            rules.add(tuple(sorted((i, low, bound) for (i, low), bound in path.items())))
        if node.subtreeDepth():
            i, bound = node.split().featureIndex(), node.split().threshold()
            below, above = path.get((i, True), bound), path.get((i, False), bound)
            open_nodes += [(node.leftChild(), path | {(i, True): min(below, bound)}),
                           (node.rightChild(), path | {(i, False): max(above, bound)})]
    return rules


def rule_column(rule: Rule, statistics: Column) -> Column:
    """The rule as a Spark condition on an array of statistics."""
    condition = F.lit(True)
    for i, at_most, bound in rule:
        condition &= statistics[i] <= bound if at_most else statistics[i] > bound
    return condition


class RuleEnsemble:
    """Weighted rules; :meth:`score` compiles them into a column."""

    def __init__(self, intercept: float, rules: list[tuple[Rule, float]]):
        self.intercept, self.rules = intercept, rules

    def score(self, statistics: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.when(rule_column(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame) -> RuleEnsemble:
    """Fit the ensemble to rows of (doc_id, statistics, quality).

    At most ``TRAINING_ROWS`` rows are used.  With a single class, or no rows,
    the ensemble is the constant share of good documents, smoothed.
    """
    spark = labelled.sparkSession
    rows = (sample(labelled.where("quality IS NOT NULL"), TRAINING_ROWS)
            .select("statistics", F.col("quality").cast("double").alias("label")).collect())
    good = sum(r["label"] for r in rows)
    if good in (0, len(rows)):
        share = (good + 0.5) / (len(rows) + 1)
        return RuleEnsemble(float(np.log(share / (1 - share))), [])
    train = spark.createDataFrame(rows, "statistics array<double>, label double").coalesce(2).select(
        "label", "statistics", array_to_vector("statistics").alias("features")).cache()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird",
                                    subsamplingRate=0.7, seed=7).fit(train)
    rules = sorted(set().union(*(tree_rules(t) for t in forest.trees)))
    held = F.array(*(rule_column(r, F.col("statistics")).cast("double") for r in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=30).fit(
        train.select("label", array_to_vector(held).alias("features")))
    train.unpersist()
    return RuleEnsemble(float(lasso.intercept),
                        [(r, float(x)) for r, x in zip(rules, lasso.coefficients.toArray()) if x])


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; a higher score is likelier a good document.

    ``labels`` has doc_id and quality (0 or 1; null rows are left out).  Null
    and empty texts share one score.  Repeated rows are scored alike, further
    columns are ignored, and an empty table gives no rows.
    """
    measured = stored(docs.select("doc_id", text_statistics("text").alias("statistics")), "text-statistics")
    model = fit_rules(measured.join(labels.select("doc_id", "quality"), "doc_id"))
    return measured.select("doc_id", model.score(F.col("statistics")).alias("score"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with their columns unchanged."""
    known = sample(labels.where("quality IS NOT NULL"), TRAINING_ROWS).select("doc_id", "quality")
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    model = fit_rules(labelled.select("doc_id", "quality", text_statistics("text").alias("statistics")))
    name = free_name(docs, "statistics")
    return (docs.withColumn(name, text_statistics("text")).where(model.score(F.col(name)) >= threshold).drop(name))


def learning_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality labels of the four fifths of ids that classifiers may learn from."""
    return read_table(spark, data_dir, "labels").select("doc_id", "quality").where(fold(F.col("doc_id"), 5) != 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored document for quality; a fifth of the ids is held out from learning."""
    scored = score_documents(read_table(spark, data_dir, "documents"), learning_labels(spark, data_dir))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
