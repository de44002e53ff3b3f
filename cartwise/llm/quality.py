"""Document quality from the text and from the site it comes from.

A classifier gives each document's evidence.  Sites are judged by hierarchical
empirical Bayes: a host's rate of good documents is drawn towards the global
rate, and a path's rate towards its host's, the more so the fewer documents they have.
How strongly is estimated from how much the groups really differ.  A document's
posterior adds its site's log-odds to its own evidence.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.frames import small_or_shuffled, written

WORD = re.compile(r"[^\W\d_]+")
SLOTS = 1 << 16


@functools.lru_cache(maxsize=1 << 18)
def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % SLOTS


def text_slots(text: str | None) -> np.ndarray:
    """Hashed features of a whole text: its words, and its shape in coarse steps.

    The shape is the share of words in capitals and of signs, how varied the words
    are and how long.  Every text has at least the shape's slots.
    """
    runs = (text or "").split()
    words = WORD.findall(text or "")
    size, n = max(1, sum(map(len, runs))), max(1, len(runs))
    shape = {
        "capitals": 20 * sum(map(str.isupper, runs)) / n,
        "signs": 20 * (size - sum(map(len, words))) / size,
        "variety": 2 * len(set(runs)) / n ** 0.5,
        "word length": min(25.0, size / n),
    }
    features = set(map(str.lower, set(words))) | {f"{name} {value:.0f}" for name, value in shape.items()}
    return np.unique(np.fromiter(map(_slot, features), "i4", len(features)))


def fit_weights(texts: list[np.ndarray], good: np.ndarray, passes: int = 12, batch: int = 64, rate: float = 0.1) -> np.ndarray:
    """Weight of every slot in a logistic regression on texts given by their slots.

    Each slot's input is the log ratio of its frequency in good texts to that in others
    (Wang and Manning, 2012), so that rare telling words are learned from few texts.
    """
    sizes = np.array([len(slots) for slots in texts])
    ends = np.cumsum(sizes)
    flat = np.concatenate(texts)
    in_good = np.bincount(flat, np.repeat(good, sizes), SLOTS)
    in_other = np.bincount(flat, minlength=SLOTS) - in_good
    ratio = np.log((in_good + 1) / (good.sum() + 2)) - np.log((in_other + 1) / ((1 - good).sum() + 2))
    ratio[in_good + in_other == 0] = 0
    weights, moved = np.zeros(SLOTS), np.full(SLOTS, 1e-2)
    for _ in range(passes):
        for first in range(0, len(texts), batch):
            own = slice(first, first + batch)
            start = ends[first] - sizes[first]
            part = flat[start:ends[own][-1]]
            found = _probability(np.add.reduceat((weights * ratio)[part], ends[own] - sizes[own] - start))
            error = (found - good[own]) / len(found)
            gradient = ratio * np.bincount(part, np.repeat(error, sizes[own]), SLOTS)
            moved += gradient ** 2
            weights -= rate * gradient / np.sqrt(moved)
    return weights * ratio


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))


def train_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_labels: int = 12_000) -> np.ndarray | None:
    """Weights of a text classifier, learned from a bounded sample of labelled documents.

    ``labels`` has the id and ``good``; up to ``max_labels`` documents are used.
    An id with contradicting labels is not good, and null labels are left out.
    Returns None unless both kinds occur.
    """
    known = labels.where("good is not null").groupBy(F.col(id_col).alias("_labelled")).agg(F.min("good").alias("_good"))
    known = known.orderBy(F.xxhash64("_labelled"), "_labelled").limit(max_labels)
    # The sample is bounded by max_labels rows of two numbers.
    rows = docs.select(id_col, text_col).join(F.broadcast(known), F.col(id_col) == F.col("_labelled")).select(
        F.xxhash64("_labelled").alias("place"), F.col("_good").cast("double").alias("good"), F.col(text_col).cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = pa.array([text_slots(text.as_py()) for text in batch["text"]], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["place"], batch["good"], slots], ["place", "good", "slots"])

    sample = rows.mapInArrow(hashed, "place long, good double, slots array<int>").limit(max_labels).toPandas()
    if sample["good"].nunique() < 2:
        return None
    sample = sample.sort_values("place", kind="stable")
    return fit_weights(list(sample["slots"]), sample["good"].to_numpy())


def text_evidence(rows: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``rows`` with the text replaced by ``p``, its probability of being good.

    Null and blank texts have 0; without weights every other text has 0.5.
    """
    others = [name for name in rows.columns if name != "text"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() for text in batch["text"])
            odds = [-np.inf if not (text or "").strip() else 0.0 if weights is None else weights[text_slots(text)].sum()
                    for text in texts]
            p = np.where(np.isneginf(odds), 0.0, _probability(np.array(odds)))
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in others), pa.array(p, pa.float64())], [*others, "p"])

    kept = rows.select(*others)
    return rows.mapInArrow(judge, kept.withColumn("p", F.lit(0.0)).schema)


def _strength(groups: DataFrame, rate: str, prior: Column) -> float:
    """How many documents a group's prior counts for, from the spread of the groups' rates.

    The rates' variance beyond what groups of their size show by chance is the real
    difference between groups; the smaller it is, the stronger the prior.
    """
    chance = prior * (1 - prior)
    excess = F.sum(F.col("n") * (F.pow(F.col(rate) - prior, F.lit(2)) - chance / F.col("n"))) / F.sum("n")
    spread, typical = groups.where("n > 1").agg(excess, F.avg(chance)).first()
    if not typical:
        return 1.0
    return min(1e6, max(1.0, typical / max(spread or 0.0, typical * 1e-6) - 1))


def site_quality(evidence: DataFrame) -> DataFrame:
    """Posterior rate of good documents of every (host, path) of ``evidence`` (host, path, p).

    Returns host, path, n, total (the sum of p), host_rate and strength, from which
    the posterior without any one document follows.
    """
    paths = written(evidence.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("total")), "site-paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    hosts = written(hosts.withColumn("rate", F.col("total") / F.col("n")), "site-hosts")
    n, total = hosts.agg(F.sum("n"), F.sum("total")).first()
    mean = F.lit((total or 0.0) / n if n else 0.5)
    strength = _strength(hosts, "rate", mean)
    hosts = hosts.select("host", ((F.col("total") + strength * mean) / (F.col("n") + strength)).alias("host_rate"))
    placed = written(paths.join(hosts, "host").withColumn("rate", F.col("total") / F.col("n")), "site-rates")
    return placed.select("host", "path", "n", "total", "host_rate").withColumns(
        {"strength": F.lit(_strength(placed, "rate", F.col("host_rate"))), "mean": mean})


def _log_odds(p: Column) -> Column:
    inside = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(inside / (1 - inside))


def document_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id",
                     text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Quality of every document: id, host, path, evidence, site_rate, quality and keep.

    ``evidence`` is the classifier's probability from the text alone, ``site_rate``
    the path's posterior from its other documents, and ``quality`` both combined.
    One row for each row in.  A null host or path is the site ''.  Null and blank texts have
    evidence 0.  Without labels of both kinds every other text's evidence is 0.5.
    """
    weights = train_classifier(docs, labels, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                       F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.col(text_col).cast("string").alias("text"))
    evidence = written(text_evidence(rows, weights), "evidence")
    sites = small_or_shuffled(written(site_quality(evidence), "sites"))
    site_rate = (F.col("total") - F.col("p") + F.col("strength") * F.col("host_rate")) / (F.col("n") - 1 + F.col("strength"))
    joined = evidence.join(sites, ["host", "path"]).withColumn("site_rate", site_rate)
    odds = _log_odds(F.col("p")) + _log_odds(F.col("site_rate")) - _log_odds(F.col("mean"))
    quality = F.when(F.col("p") == 0, 0.0).otherwise(1 / (1 + F.exp(-odds)))
    return joined.withColumn("quality", quality).select(
        F.col("id").alias(id_col), "host", "path", F.col("p").alias("evidence"), "site_rate", "quality",
        (F.col("quality") >= threshold).alias("keep"))
