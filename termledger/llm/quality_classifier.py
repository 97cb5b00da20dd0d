"""A quality classifier of boosted trees over statistics of documents.

Spark trains the trees on histograms of the statistics, over all labelled
documents. The trees are then flattened into arrays, so that scoring a batch is
one numpy step per tree level for all documents and trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termledger.llm.quality_rules import statistics_of
from termledger.llm.text_arrays import Texts, repeated, slices
from termledger.sources.store import stage, work_folder

FEATURES = [
    "n_bytes", "n_words", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "digits", "full_stops", "exclamations",
    "bars", "white_space", "line_words", "words_seen_once", "other_punctuation", "brackets", "non_ascii", "markup",
]
TREES = 20
DEPTH = 4
BINS = 32
THRESHOLD = 0.3


def features_of(texts: Texts) -> np.ndarray:
    """One row of `FEATURES` per text: sizes as they are, counts as shares of the bytes or words."""
    counts = statistics_of(texts)
    size = np.diff(texts.offsets)
    by_size, words = np.maximum(size, 1), np.maximum(counts["n_words"], 1)
    lines = texts.count_bytes(b"\n") + 1
    of = np.repeat(np.arange(len(texts)), np.diff(texts.word_offsets))
    again = repeated(texts.word_hashes ^ (of.astype(np.uint64) << np.uint64(40)))
    once = np.bincount(of[~again], minlength=len(texts))
    return np.stack(
        [
            size,
            counts["n_words"],
            counts["word_chars"] / words,
            counts["n_symbols"] / by_size,
            counts["n_dup_lines"] / lines,
            counts["n_repeat_words"] / words,
            texts.count_bytes(bytes(range(65, 91))) / by_size,
            texts.count_bytes(b"0123456789") / by_size,
            texts.count_bytes(b".") / by_size,
            texts.count_bytes(b"!?") / by_size,
            texts.count_bytes(b"|") / by_size,
            texts.count_bytes(b" \t\n\v\f\r") / by_size,
            counts["n_words"] / lines,
            once / words,
            texts.count_bytes(b",;:'\"-") / by_size,
            texts.count_bytes(b"()[]{}") / by_size,
            texts.count_bytes(bytes(range(128, 256))) / by_size,
            texts.count_bytes(b"<>=/\\_") / by_size,
        ],
        axis=1,
    ).astype(np.float64)


def document_features(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id` and `FEATURES` of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                found = features_of(texts)
                yield pa.record_batch([part.column("id"), *(pa.array(found[:, k]) for k in range(len(FEATURES)))], names=["id", *FEATURES])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} double" for c in FEATURES))


@dataclass
class FlatTrees:
    """Boosted trees as arrays with one entry per node, all trees end to end.

    A leaf points at itself, so every document takes the same number of steps.
    """

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    constant: float = 0.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        at = np.tile(self.roots, (len(rows), 1))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[row, self.feature[at]] <= self.limit[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * (self.constant + self.value[at].sum(axis=1))))


def constant_trees(rate: float) -> FlatTrees:
    """No trees: every document gets the same chance."""
    none = np.zeros(0, dtype=np.int64)
    rate = min(max(rate, 1e-6), 1 - 1e-6)
    return FlatTrees(none, none.astype(float), none, none, none.astype(float), none, 0, 0.5 * float(np.log(rate / (1 - rate))))


def flatten_trees(spark: SparkSession, model, depth: int) -> FlatTrees:
    """The trees of a trained model, read from the node table that Spark saves with it.

    Its size is fixed by the number of trees and their depth.
    """
    path = work_folder(spark, "quality-model")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    weights = model.treeWeights
    first = {}
    for k, n in enumerate(nodes):
        first.setdefault(n["treeID"], k)
    leaf = [n["leftChild"] < 0 for n in nodes]
    return FlatTrees(
        feature=np.array([0 if end else n["split"]["featureIndex"] for n, end in zip(nodes, leaf)]),
        limit=np.array([0.0 if end else n["split"]["leftCategoriesOrThreshold"][0] for n, end in zip(nodes, leaf)]),
        left=np.array([k if end else first[n["treeID"]] + n["leftChild"] for k, (n, end) in enumerate(zip(nodes, leaf))]),
        right=np.array([k if end else first[n["treeID"]] + n["rightChild"] for k, (n, end) in enumerate(zip(nodes, leaf))]),
        value=np.array([n["prediction"] * weights[n["treeID"]] for n in nodes]),
        roots=np.array([first[t] for t in sorted(first)]),
        depth=depth,
    )


def train(features: DataFrame, labels: DataFrame, label_column: str, trees: int = TREES, depth: int = DEPTH) -> FlatTrees:
    """Train on the rows of `features` that `labels` (`id` and a 0/1 column) marks.

    Without labelled rows every score is 0.5; with one class only, it is near
    that class.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select("id", F.col(label_column).cast("double").alias("label"))
    marked = stage(features.join(known, "id"), "quality-training")
    n, positive = marked.agg(F.count("*"), F.sum("label")).first()
    if not n or positive in (0, n):
        return constant_trees(positive / n if n else 0.5)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(marked).select("features", "label")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=BINS, stepSize=0.3, seed=7).fit(assembled)
    return flatten_trees(marked.sparkSession, model, depth)


def score_documents(features: DataFrame, trees: FlatTrees) -> DataFrame:
    """`id` and `score` for every row of `features`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in FEATURES], axis=1)
            yield pa.record_batch([batch.column("id"), pa.array(trees.score(rows))], names=["id", "score"])

    return features.select("id", *FEATURES).mapInArrow(run, f"id {features.schema['id'].dataType.simpleString()}, score double")


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, folds: int = 5) -> DataFrame:
    """Every document's quality score, learnt from the labels outside the held-out fold.

    `docs`: `doc_id`, `text`; `labels`: `doc_id`, `quality`. A document is held
    out if the CRC-32 of its id in decimals is divisible by `folds`. Scores use
    the text alone. Null and empty texts are scored as empty. Documents without
    an id are scored and never learnt from. Repeated rows are each returned.
    """
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string")) % folds == 0, F.lit(False))
    features = stage(document_features(docs), "quality-features")
    trees = train(features, labels.select(F.col("doc_id").alias("id"), "quality").where(~held_out("id")).dropDuplicates(["id"]), "quality")
    return score_documents(features, trees).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of every document of `documents`, learnt from `labels`."""
    return classify_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
