"""Quality classifier trained without labels.

Several rough heuristics vote on every document.  Expectation maximisation
estimates how far each can be trusted, and so how likely each pattern of votes
is to come from a good document.  These posterior labels train a linear scorer
on hashed features of how the text is written, which then judges every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import settled

BUCKETS = 1 << 12
# The scorer is fitted on about this many documents at most, chosen by a hash
# of their text; votes, accuracies and scores cover every document.
SAMPLE_DOCS = 20_000
# What is believed of a labeller before any data: it looks for one defect, so it
# rarely blames a good document but misses most bad ones.  Rows are bad and good
# documents; columns are the votes bad, good, silent.  The belief weighs as much
# as this share of the documents and keeps the classes apart in a clean corpus.
BELIEF = np.array([[0.3, 0.6, 0.1], [0.02, 0.88, 0.1]])
PRIOR_SHARE = 0.05
PRIOR_GOOD = 0.8

BAD, GOOD, SILENT = 0, 1, 2

# Letters become a or A, digits 0, other ASCII stays, and beyond ASCII counts as a letter.
_SHAPES = bytes(97 if c >= 128 or 97 <= c <= 122 else 65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c
                for c in range(256))
_REPEATS = re.compile(rb"(.)\1+", re.S)
_SYMBOLS = b"#*$%&|<>{}[]\\^~=_"


def describe(text: bytes) -> dict[str, float]:
    """The measures that the labellers look at; shares are between 0 and 1."""
    words = text.split()
    n = max(1, len(words))
    letters = max(1, len(text.translate(_SHAPES, bytes(c for c in range(128) if not chr(c).isalpha()))))
    lines = [x for x in text.split(b"\n") if x.strip()]
    return {
        "words": len(words),
        "symbols": (len(text) - len(text.translate(None, _SYMBOLS))) / max(1, len(text)),
        "capitals": (len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / letters,
        "echoes": sum(map(bytes.__eq__, words, words[1:])) / n,
        "variety": np.log(1 + len(set(words))) / np.log(1 + n),
        "bare": sum(1 for w in words if not w.translate(_SHAPES).strip(_PUNCTUATION)) / n,
        "exclaims": text.count(b"!") / n,
        "letters": letters / max(1, sum(map(len, words))),
        "marked": sum(1 for w in words if w[-1] in _SYMBOLS) / n,
        "repeated_lines": 1 - len(set(lines)) / max(1, len(lines)),
    }


_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())

# Each labeller: the measure, up to where it votes good and from where it votes
# bad.  In between it has no opinion.  Where the first bound is higher,
# more is better.
LABELLERS = [("symbols", 0.005, 0.02), ("capitals", 0.2, 0.5), ("echoes", 0.03, 0.2),
             ("variety", 0.75, 0.6), ("bare", 0.03, 0.15), ("exclaims", 0.1, 0.3),
             ("repeated_lines", 0.1, 0.3), ("letters", 0.9, 0.8), ("marked", 0.03, 0.2)]


def votes(measures: dict[str, float]) -> list[int]:
    """One vote per labeller; all are silent on a text without words."""
    if not measures["words"]:
        return [SILENT] * len(LABELLERS)
    out = []
    for name, good, bad in LABELLERS:
        x = measures[name]
        sign = 1 if good < bad else -1
        out.append(GOOD if sign * x <= sign * good else BAD if sign * x >= sign * bad else SILENT)
    return out


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features: shares of word shapes (runs shortened), of echoed words, and a constant."""
    words = text.split()
    shapes = Counter(_REPEATS.sub(rb"\1", text.translate(_SHAPES)).split())
    if echoes := sum(map(bytes.__eq__, words, words[1:])):
        shapes[b"\x00echo"] = echoes
    shapes[b"\x00repeat"] = len(words) - len(set(words))
    n = max(1, len(words))
    at = np.fromiter((xxhash.xxh32_intdigest(s) % (BUCKETS - 1) + 1 for s in shapes), np.int64, len(shapes))
    return np.r_[0, at], np.r_[1.0, np.sqrt(np.fromiter(shapes.values(), float, len(shapes)) / n)]


def vote_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each pattern of votes comes from a good document.

    Expectation maximisation over vote patterns weighted by their counts.  Each
    labeller has its own chance of each vote for good and for bad documents.
    """
    total = counts.sum()
    onehot = np.eye(3)[patterns]
    prior = PRIOR_SHARE * total
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        chance = np.einsum("cp,pkv->ckv", weight, onehot) + prior * BELIEF[:, None]
        chance /= chance.sum(axis=2, keepdims=True)
        share = (weight.sum(axis=1) + prior * np.array([1 - PRIOR_GOOD, PRIOR_GOOD])) / (total + prior)
        log = np.log(share)[:, None] + np.einsum("pkv,ckv->cp", onehot, np.log(chance))
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return good


def _fit_scorer(row: np.ndarray, at: np.ndarray, value: np.ndarray, target: np.ndarray,
                steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on sparse rows with soft targets, by Adam."""
    w, m, v = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
    for step in range(1, steps + 1):
        score = np.bincount(row, w[at] * value, minlength=len(target))
        miss = (1 / (1 + np.exp(-score)) - target) / len(target)
        slope = np.bincount(at, miss[row] * value, minlength=BUCKETS) + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def fit_quality_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weights of the hashed scorer, learned from the documents' own votes."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [votes(describe(t or b"")) for t in batch.column(0).cast(pa.binary()).to_pylist()]
            code = np.array(found, np.int64).reshape(-1, len(LABELLERS)) @ 3 ** np.arange(len(LABELLERS))
            yield pa.record_batch({"votes": pa.array(code), "pick": batch.column(1)})

    picked = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("pick"))
    voted = settled(picked.mapInArrow(vote, "votes long, pick long"), "quality-votes")
    # Patterns of nine three-way votes: 19,683 rows at most.
    tally = voted.groupBy("votes").count().collect()
    if not tally:
        return np.r_[1.0, np.zeros(BUCKETS - 1)]
    code, counts = np.array([tuple(r) for r in tally], np.int64).T
    patterns = code[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = vote_posteriors(patterns, counts.astype(float))
    posterior = dict(zip(map(tuple, patterns.tolist()), good))

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()]
            found = [features(t) for t in texts]
            yield pa.record_batch({
                "target": pa.array([posterior[tuple(votes(describe(t)))] for t in texts], pa.float64()),
                "at": pa.array([f[0] for f in found], pa.list_(pa.int64())),
                "value": pa.array([f[1] for f in found], pa.list_(pa.float64()))})

    # Equal texts share a hash, so the share is taken over distinct texts and
    # each is used once: no group of copies can crowd the sample.
    distinct = voted.select("pick").distinct()
    share = min(1.0, SAMPLE_DOCS / max(1, distinct.count()))
    chosen = picked.where(F.pmod("pick", F.lit(1 << 30)) < int(share * (1 << 30))).dropDuplicates(["pick"])
    sample = chosen.select("text").mapInArrow(
        represent, "target double, at array<long>, value array<double>").toArrow()
    at, value = (sample.column(c).combine_chunks() for c in ("at", "value"))
    row = np.repeat(np.arange(len(at)), np.diff(at.offsets.to_numpy()))
    return _fit_scorer(row, at.flatten().to_numpy(), value.flatten().to_numpy(),
                       sample.column("target").to_numpy())


def with_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text",
                 name: str = "quality_score") -> DataFrame:
    """``docs`` with the chance that each text is a good document; 0 for a text without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = (features(t) if t and not t.isspace() else None for t in texts.cast(pa.binary()).to_pylist())
        return pa.array([1 / (1 + np.exp(-float(weights[f[0]] @ f[1]))) if f else 0.0 for f in found], pa.float64())

    return docs.withColumn(name, score(F.col(text_col)))
