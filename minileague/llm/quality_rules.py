"""Quality rules for documents, backed by the record of the host they come from.

Each document is measured against simple rules. The failures are then summed
by host, each host's failure rate is shrunk towards what is usual among all
hosts, and a host whose pages nearly always fail takes its remaining documents
with it. Shrinking keeps a host with few documents from being judged by them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minileague.runtime import materialize

#: A document needs this many words and may repeat this share of them in windows of five.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A host is rejected if its shrunk failure rate is above this.
MAX_HOST_FAILURE_RATE = 0.9
WINDOW = 5
#: Parts that the documents of each host are dealt into when they meet its record; one host may hold much of the corpus.
HOST_PARTS = 32
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_BLANKS = str.maketrans("", "", " \t\n\x0b\x0c\r")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of consecutive words occurring twice or more, the first included."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple[bytes, ...], int] = {}
    covered = bytearray(len(words))
    for at, key in enumerate(windows):
        start = first.setdefault(key, at)
        if start != at:
            covered[at : at + window] = covered[start : start + window] = b"\x01" * window
    return covered.count(1)


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text (null: none)."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeats += 1
        elif line.translate(_BLANKS):
            seen.add(line)
    return len(words), len(text.translate(_BLANKS)), len(_SYMBOLS.findall(text)), repeats, repeated_words(words)


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, host`` and the measures of each document; host is ``source``, empty if null."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            measured = pd.DataFrame([measure(t) for t in batch["text"]], columns=names, dtype="int64")
            yield pd.concat([batch[["doc_id", "host"]].reset_index(drop=True), measured], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), "text")
    return columns.mapInPandas(run, f"doc_id {kind}, host string, " + ", ".join(f"{n} bigint" for n in names))


def fails_rules(min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """``host, n_docs, n_failed, failure_rate``: each host's failure rate under an empirical beta prior.

    The prior has the mean of all hosts' rates and a weight, in documents,
    from how far the rates spread beyond what chance explains (method of
    moments). With fewer than two hosts, or no such spread, the prior weighs
    as much as an average host.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(
        F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("n_docs")).alias("inverse"), F.avg("n_docs").alias("usual"),
    )
    noise = F.col("mean") * (1 - F.col("mean"))
    between = F.col("spread") - noise * F.col("inverse")
    prior = moments.select("mean", F.when(between > 0, F.greatest(noise / between - 1, F.lit(1.0))).otherwise(F.col("usual")).alias("weight"))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    # The prior is a single row.
    return hosts.join(F.broadcast(prior)).select("host", "n_docs", "n_failed", shrunk.alias("failure_rate"))


def judge_documents(docs: DataFrame, max_host_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Measures and verdict of each document.

    ``base_failed``: the document breaks a rule itself; ``host_failure_rate``:
    its host's shrunk rate; ``kept``: neither the document nor its host fails.
    Documents of a null source are judged as one host. Repeated rows are
    judged, and returned, as often as they are given.
    """
    measured = materialize(measure_documents(docs).withColumn("base_failed", fails_rules()))
    hosts = host_failure_rates(measured).select("host", F.col("failure_rate").alias("host_failure_rate"))
    hosts = hosts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    dealt = measured.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(HOST_PARTS)).cast("int"))
    return dealt.join(hosts, ["host", "part"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("host_failure_rate") <= max_host_failure_rate)).alias("kept"),
        "host", "host_failure_rate",
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the rules or their host's record reject.

    If a doc_id is given with several texts, all must be kept for its rows to stay.
    """
    rejected = judge_documents(docs).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
