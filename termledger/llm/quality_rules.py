"""Quality rules for documents, with a second look at whole hosts.

Each document is judged by rules on its own words and lines. Then the failures
are added up by host. A host's failure rate is shrunk towards the rate of all
hosts by a beta prior fitted to them, so a host with three documents is not
condemned for two bad ones. Documents of a host whose shrunk rate is above the
limit are rejected with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termledger.llm.text_arrays import Texts, mix, repeated, slices
from termledger.sources.store import stage

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5
# The prior counts as this many documents at least, as a uniform one does.
MIN_PRIOR_DOCUMENTS = 2.0

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(texts: Texts, window: int = 3) -> np.ndarray:
    """Per text, the words that lie in a run of `window` words found at least twice in that text."""
    hashes, offsets = texts.word_hashes, texts.word_offsets
    of = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(len(texts), dtype=np.int64)
    key = mix(of[:n] + np.uint64(1))
    for k in range(window):
        key = mix(key * np.uint64(3) + hashes[k : k + n])
    whole = np.flatnonzero(of[:n] == of[window - 1 :])
    hits = whole[repeated(key[whole])]
    inside = np.zeros(len(hashes), dtype=bool)
    for k in range(window):
        inside[hits + k] = True
    total = np.concatenate([[0], np.cumsum(inside)])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated_lines(texts: Texts) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of that text."""
    starts, ends, of = texts.lines
    total = np.concatenate([[0], np.cumsum(texts.is_word_byte)])
    filled = total[ends] > total[starts]
    starts, ends, of = starts[filled], ends[filled], of[filled]
    key = mix(texts.strong_hashes(starts, ends) ^ mix(of.astype(np.uint64) + np.uint64(1)))
    _, first = np.unique(key, return_index=True)
    return np.bincount(of, minlength=len(texts)) - np.bincount(of[first], minlength=len(texts))


def statistics_of(texts: Texts) -> dict[str, np.ndarray]:
    """The word and line counts that the rules use, for each text."""
    return {
        "n_words": np.diff(texts.word_offsets),
        "word_chars": texts.per_text(texts.is_word_byte & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.count_bytes(SYMBOLS),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(texts),
    }


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """`id`, `host` and the counts of `STATISTICS` for every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                counts = statistics_of(texts)
                yield pa.record_batch(
                    [part.column("id"), part.column("host"), *(pa.array(counts[c].astype(np.int64)) for c in STATISTICS)],
                    names=["id", "host", *STATISTICS],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(host_column).cast("string").alias("host"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, host string, " + ", ".join(f"{c} long" for c in STATISTICS))


def base_failure(min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT) -> Column:
    """True for a document that is too short or repeats itself too much."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """Each host's failure rate, shrunk by a beta prior fitted to all hosts.

    The prior's mean is the failure rate over all documents. Its strength comes
    from how much more the hosts' rates differ than chance alone explains (the
    method of moments). If they differ no more than that, or there is one host,
    every host gets the overall rate.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    totals = hosts.agg(F.sum("n").alias("all_n"), F.sum("failed").alias("all_failed"), F.count("*").alias("hosts"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    mean = F.col("all_failed") / F.col("all_n")
    spread = hosts.crossJoin(F.broadcast(totals)).groupBy("all_n", "all_failed", "hosts", "squares").agg(
        F.sum(F.col("n") * F.pow(F.col("failed") / F.col("n") - mean, 2)).alias("between")
    )
    # Between-host sum of squares = chance part + variance of the true rates * (N - sum n^2 / N).
    chance = mean * (1 - mean)
    effective = F.col("all_n") - F.col("squares") / F.col("all_n")
    variance = F.when(effective > 0, (F.col("between") - (F.col("hosts") - 1) * chance) / F.when(effective > 0, effective))
    prior = spread.select(mean.alias("mean"), F.when(variance > 0, F.greatest(chance / F.when(variance > 0, variance) - 1, F.lit(MIN_PRIOR_DOCUMENTS))).alias("strength"))
    shrunk = F.when(F.col("strength").isNull(), F.col("mean")).otherwise(
        (F.col("failed") + F.col("strength") * F.col("mean")) / (F.col("n") + F.col("strength"))
    )
    # Both broadcast sides are a single row of totals.
    return hosts.crossJoin(F.broadcast(prior)).select("host", shrunk.alias("host_failure_rate"))


def judge_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """One row per document with its counts, `base_failed`, `host_failure_rate` and `kept`.

    A null text counts as empty and fails. Documents without a host form one
    host of their own. Repeated rows are judged and counted one by one. Other
    columns of `docs` are ignored, whatever their names.
    """
    judged = stage(document_statistics(docs, id_column, text_column, host_column).withColumn("base_failed", base_failure()), "quality-rules")
    rates = host_failure_rates(judged)
    joined = judged.alias("d").join(rates.alias("h"), F.col("d.host").eqNullSafe(F.col("h.host")), "left")
    return joined.select(
        F.col("d.id").alias(id_column), *STATISTICS, "base_failed", (~F.col("base_failed") & (F.col("host_failure_rate") <= max_host_failure_rate)).alias("kept"), "host_failure_rate"
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that the rules keep, with all their columns.

    A row without a `doc_id` can't be matched to its verdict and stays.
    """
    rejected = judge_documents(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on every document of `documents`, taking its source as its host."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
