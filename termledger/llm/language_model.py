"""Language-model scores by stupid backoff over word n-grams, for corpora of any size.

A document is scored by how often its n-grams occur in all other documents, so
a text can't vouch for itself. An n-gram seen elsewhere, even once, scores its
count over that of the n-gram without its last word; only one with a count of
zero falls back to a fixed share of the score of the n-gram without its first word.

N-grams are 64-bit hashes, and their counts are a table dealt out by hash.
Documents are scored in groups. Each group sends every part of the table the
distinct n-grams that belong there with its own counts. The part adds up what
all groups sent and answers each with the totals, in the order in which it was
asked, so n-grams travel once and only numbers come back.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termledger.llm.text_arrays import Texts, mix, texts_of

ORDER = 2
BACKOFF = 0.4
GROUP_BYTES = 6 << 20
PART_BYTES = 16 << 20
LEAST_PARTS = 512
_NO_WORDS = np.zeros(1, np.uint64)


def grams(texts: Texts, order: int) -> list[np.ndarray]:
    """For each length up to `order`, the n-gram that ends at each word; 0, the n-gram of no words, where the text has too few before it."""
    words = texts.word_hashes
    place = np.arange(len(words)) - np.repeat(texts.word_offsets[:-1], np.diff(texts.word_offsets))
    found = [words]
    for k in range(1, order):
        longer = np.zeros_like(words)
        longer[1:] = mix(mix(found[-1][:-1] + np.uint64(k)) ^ words[1:])
        longer[place < k] = 0
        found.append(longer)
    return found


def _packed(parts: Iterable[np.ndarray]) -> pa.Array:
    """Each array of 64-bit numbers as one binary value: all first bytes, then all second bytes, and so on, which compresses well."""
    return pa.array([part.view(np.uint8).reshape(-1, 8).T.tobytes() for part in parts], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.ascontiguousarray(np.frombuffer(value, np.uint8).reshape(8, -1).T).view(kind).ravel() for value in column.to_pylist()]


def _own_counts(found: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in its own text."""
    _, place, n = np.unique(mix(found ^ mix(text.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
    return n[place]


def word_scores(texts: Texts, order: int, backoff: float, known: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The logarithm of the score of each word after those before it; `totals` are the corpus counts of the n-grams `known`, in ascending order."""
    words = np.diff(texts.word_offsets)
    text = np.repeat(np.arange(len(texts)), words)
    # The n-gram of no words occurs at every word. A corpus of one text has no other words.
    before = np.maximum(totals[0] - words[text], 1)
    score = -np.log(before)
    for k, found in enumerate(grams(texts, order)):
        n = totals[np.searchsorted(known, found)] - _own_counts(found, text)
        seen = (found != 0) & (n > 0)
        shorter = np.where(found != 0, score + np.log(backoff), score)
        score = np.where(seen, np.log(np.where(seen, n, 1) / np.where(seen, before, 1)), shorter)
        # The first words of the next longer n-gram are this one, a word earlier.
        before = np.concatenate([[1], n[:-1]]) if len(n) else n
    return score


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """Every document with `n_words`, `log_score`, the sum over its words, and `mean_score` per word.

    The model is counted over all other rows of `docs`. Scores are negative or
    zero; the higher the mean, the more a text is like the rest. A word that no
    other document has scores `backoff` times one occurrence. Texts without a
    word, null ones included, have sum 0 and a null mean. Repeated rows count
    for each other and are returned each time. Other columns of `docs` are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    bits = (max(LEAST_PARTS, size // PART_BYTES) - 1).bit_length()
    # Both readers take the same columns, so that Spark deals the texts out once.
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("id", F.length("text")), F.lit(groups))).repartition("group")

    def distinct(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        found, n = np.unique(np.concatenate([_NO_WORDS, *grams(texts, order)]), return_counts=True)
        n[0] = len(texts.words[0])
        return found, n

    def ask(table: pa.Table) -> pa.Table:
        found, n = distinct(texts_of(table["text"]))
        part, starts = np.unique(found >> np.uint64(64 - bits), return_index=True)
        group = pa.array(np.full(len(part), table["group"][0].as_py()))
        return pa.table({"part": part.astype(np.int64), "group": group, "grams": _packed(np.split(found, starts[1:])), "n": _packed(np.split(n, starts[1:]))})

    def answer(table: pa.Table) -> pa.Table:
        asked = _unpacked(table["grams"], np.uint64)
        _, place = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(place, np.concatenate(_unpacked(table["n"], np.int64))).astype(np.int64)[place]
        return pa.table({"group": table["group"], "part": table["part"], "n": _packed(np.split(totals, np.cumsum([len(a) for a in asked])[:-1]))})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts_of(table["text"])
        known, _ = distinct(texts)
        totals = np.concatenate(_unpacked(answers.sort_by("part")["n"], np.int64))
        sums = np.concatenate([[0.0], np.cumsum(word_scores(texts, order, backoff, known, totals))])[texts.word_offsets]
        words, total = np.diff(texts.word_offsets), np.diff(sums)
        mean = pa.array(total / np.maximum(words, 1), mask=words == 0)
        return pa.table({id_column: table["id"], "n_words": words, "log_score": total, "mean_score": mean})

    asked = grouped.groupBy("group").applyInArrow(ask, "part long, group long, grams binary, n binary")
    answers = asked.groupBy("part").applyInArrow(answer, "group long, part long, n binary")
    kind = rows.schema["id"].dataType.simpleString()
    return grouped.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(score, f"`{id_column}` {kind}, n_words long, log_score double, mean_score double")


def document_language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document of `documents`."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
