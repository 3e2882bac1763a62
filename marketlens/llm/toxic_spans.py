"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Documents come labelled as a whole, so the words to blame are found first: word
forms and word beginnings that occur in toxic documents and hardly elsewhere,
chosen until they explain every toxic document several times over.  Tokens that
match are the labelled tokens of the model.  Words that ordinary documents use,
too, are cleared first, so that one of them doesn't clear all words that begin
alike.  It has two states, hashed features
of each word and weights for the steps between states.  A document's score
grows with the number of toxic tokens that the marginal probabilities let
expect, as ordinary texts can hold one such word, too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import text_runs

# The model is fitted on a sample: so many labelled documents of each class at most, chosen by a hash of the id.
SAMPLE_TOXIC, SAMPLE_CLEAN = 1_500, 4_500
# What tells toxic documents: their share with it is so many times that of clean ones, and their number
# so many standard deviations above chance.
TELLING, MIN_SURPRISE = 3.0, 3.5
# Tokens that are toxic with a smaller chance say nothing about their document.
FAIR_CHANCE = 0.1
# Longer runs of words are cut, so that chains of a batch have similar lengths.
CHAIN_TOKENS = 64
# Tokens whose chains are worked on at once; every round goes over all batches.
BATCH_TOKENS = 200_000
BUCKETS = 1 << 18
CACHED_WORDS = 200_000

# A-Z in lower case; sentence ends, line breaks and bars end a chain; other ASCII marks part words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum()
               else 124 if chr(c) in ".!?\n|" else 32 for c in range(256))
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+|\|")
_FORMS = 5


def word_features(word: bytes) -> list[int]:
    """Hashed features: the word, its first 6, 5 and 4 bytes, and its last 4; the remainder tells the kind."""
    parts = (word, word[:6], word[:5], word[:4], word[-4:])
    return [xxhash.xxh32_intdigest(p, k) % (BUCKETS // _FORMS) * _FORMS + k for k, p in enumerate(parts)]


def tokens(text: bytes) -> list[bytes]:
    """Lower-case words, with ``|`` where a chain ends."""
    return text.translate(_PLAIN).replace(b"|", b" | ").split()


@dataclass
class ToxicityModel:
    """Feature weights, the bias, log weights of steps between states, and the scale of document scores."""

    weights: np.ndarray
    bias: float
    steps: np.ndarray
    slope: float
    shift: float

    def score(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.shift, -30, 30))))


def _pass(odds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """One step along the chain, in log odds of the toxic state."""
    return np.logaddexp(steps[0, 1], odds + steps[1, 1]) - np.logaddexp(steps[0, 0], odds + steps[1, 0])


def chain_marginals(own: np.ndarray, chain: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, ...]:
    """Forward odds, backward odds of the next token, and marginal log odds per token.

    ``own`` holds each token's own log odds and ``chain`` the number of its
    chain.  All chains advance together, longest first, one token at a time.
    """
    starts = np.flatnonzero(np.r_[True, chain[1:] != chain[:-1]]) if len(chain) else np.arange(0)
    size = np.diff(np.r_[starts, len(chain)])
    order = np.argsort(-size, kind="stable")
    starts, size = starts[order], size[order]
    ahead, behind = own.astype(float), np.zeros(len(own))
    alive = np.searchsorted(-size, -np.arange(1, size[0] + 1 if len(size) else 1), "right")
    for t in range(1, len(alive)):
        at = starts[:alive[t]] + t
        ahead[at] += _pass(ahead[at - 1], steps)
        back = starts[:alive[t]] + size[:alive[t]] - 1 - t
        behind[back] = _pass(own[back + 1] + behind[back + 1], steps.T)
    return ahead, behind, ahead + behind


def _merge_near_copies(texts: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """One feature set for each group of texts that share half of their words or more with its longest text.

    A text is all of its features and those to keep.
    """
    texts = sorted((t for t in texts if len(t[0])), key=lambda t: -np.count_nonzero(t[0] % _FORMS == 0))
    found = [kept for _, kept in texts]
    words = [f[f % _FORMS == 0] for f, _ in texts]
    size = np.array([len(w) for w in words], int)
    starts = np.cumsum(size) - size
    flat = np.concatenate(words or [np.arange(0)])
    free, merged = np.ones(len(found), bool), []
    for k in range(len(found)):
        if not free[k]:
            continue
        # Texts of less than half the words cannot share enough.
        end = int(np.searchsorted(-size, -size[k] / 2, "right"))
        own = np.zeros(BUCKETS, bool)
        own[words[k]] = True
        shared = own[flat[starts[k]:starts[end - 1] + size[end - 1]]]
        both = np.add.reduceat(shared, starts[k:end] - starts[k], dtype=int)
        group = k + np.flatnonzero(free[k:end] & (3 * both >= size[k] + size[k:end]))
        free[group] = False
        merged.append(np.unique(np.concatenate([found[i] for i in group])))
    return merged


def _blamed_features(found: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, covers: int = 2) -> np.ndarray:
    """Features that explain the toxic documents, by greedy cover; true for each one chosen.

    Near copies count once, as what only they share says nothing about toxicity.
    """
    full, clean = (_merge_near_copies([f for f, t in zip(found, toxic) if t == kind]) for kind in (True, False))
    bad, good = (np.bincount(np.concatenate(sets or [np.arange(0)]), minlength=BUCKETS) for sets in (full, clean))
    n_bad, n_good = max(1, len(full)), max(1, len(clean))
    least = max(2, 0.005 * n_bad)
    # More toxic documents have the feature than chance allows, and a larger share of them than of clean ones.
    chance = (bad + good) * n_bad / (n_bad + n_good)
    telling = (bad >= least) & (bad - chance >= MIN_SURPRISE * np.sqrt(chance)) & (
        bad / n_bad >= TELLING * good / n_good)
    docs = [f[telling[f]] for f in full]
    gain = np.bincount(np.concatenate(docs), minlength=BUCKETS).astype(float) if docs else np.zeros(BUCKETS)
    whole_first = 0.5 - 0.1 * (np.arange(BUCKETS) % _FORMS)
    holders: dict[int, list[int]] = {}
    for i, features in enumerate(docs):
        for f in features.tolist():
            holders.setdefault(f, []).append(i)
    open_ = np.full(len(docs), covers)
    chosen = np.zeros(BUCKETS, bool)
    while (best := int(np.argmax(np.where(chosen, 0, gain) + whole_first * (gain > 0) * ~chosen))) in holders \
            and not chosen[best] and gain[best] >= least:
        chosen[best] = True
        for i in holders[best]:
            open_[i] -= 1
            if open_[i] == 0:
                gain[docs[i]] -= 1
    return chosen


def _ordinary_words(texts: list[list[bytes]], toxic: np.ndarray) -> set[bytes]:
    """Words that clean documents use often enough, compared with toxic ones, to be no sign of toxicity."""
    bad, good = Counter(), Counter()
    for words, kind in zip(texts, toxic):
        (bad if kind else good).update(set(words))
    n_bad, n_good = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    return {w for w, n in good.items() if n > 1 and TELLING * n / n_good > bad[w] / n_bad}


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", max_toxic: int = SAMPLE_TOXIC,
                       max_clean: int = SAMPLE_CLEAN) -> ToxicityModel:
    """Learn from documents that ``labels`` marks 0 or 1 as a whole.

    Null texts, ids and labels are passed over.  About ``max_toxic`` and
    ``max_clean`` documents are learned from, whole; they are chosen by id from
    the labels alone, so that only their own texts are moved.  Equal texts count
    once.  Where no toxic document has words, nothing is learned and all scores
    are low.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1))
    totals = {int(label): n for label, n in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, max_toxic / max(1, totals.get(1, 0))).otherwise(
        max_clean / max(1, totals.get(0, 0)))
    # About max_toxic + max_clean short rows, whatever the number of labels.
    picked = F.broadcast(known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, "id")
              .where("text is not null").groupBy("text").agg(F.max("label").alias("label"))
              .toArrow())
    texts = [(t, tokens(t)) for t in sample.column("text").cast(pa.binary()).to_pylist()]
    wordy = np.array([any(w != b"|" for w in words) for _, words in texts], bool)
    toxic = sample.column("label").to_numpy().astype(bool)[wordy]
    nothing = ToxicityModel(np.zeros(BUCKETS), 0.0, np.zeros((2, 2)), 0.0, -5.0)
    texts = [t for t, w in zip(texts, wordy) if w]
    # Every third document is left for setting the scale of the scores.
    check = np.arange(len(texts)) % 3 == 2
    if not toxic[~check].any():
        return nothing
    share = np.where(toxic, totals.get(1, 0) / max(1, toxic.sum()), totals.get(0, 0) / max(1, (~toxic).sum()))
    scale = toxic[check], share[check] / max(1e-9, share[check].sum()), [t for (t, _), c in zip(texts, check) if c]
    own = [words for (_, words), c in zip(texts, check) if not c]
    judge = ToxicityModel(*_learn(own, toxic[~check]), 1.0, 0.0)
    slope, shift = _calibrate(_evidence(judge, scale[2]), *scale[:2])
    # The scale is set on texts that the first field never saw; the final one learns from all.
    return ToxicityModel(*_learn([words for _, words in texts], toxic), slope, shift)


def _learn(texts: list[list[bytes]], toxic: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Feature weights, bias and step weights of the field, learned from tokenised texts labelled as a whole."""
    ordinary = _ordinary_words(texts, toxic) | {b"|"}
    forms = {w: word_features(w) for w in set().union(*texts) if w != b"|"}
    held = lambda words: np.array(sorted({f for w in words for f in forms[w]}), np.int64)
    found = [(held(set(words) - {b"|"}), held(set(words) - ordinary)) for words in texts]
    blamed = _blamed_features(found, toxic)
    guilty = {w for w, f in forms.items() if w not in ordinary and blamed[f].any()}
    batches, words, sizes, truth = [], [], [], []

    def close() -> None:
        batches.append((np.array([forms[w] for w in words], np.int32), np.repeat(np.arange(len(sizes)), sizes),
                        np.array(truth, bool)))

    for bad, text in zip(toxic, texts):
        for run in b" ".join(text).split(b"|"):
            run = run.split()
            for at in range(0, len(run), CHAIN_TOKENS):
                chain = run[at:at + CHAIN_TOKENS]
                words += chain
                sizes.append(len(chain))
                truth += [bad and w in guilty for w in chain]
        if len(words) >= BATCH_TOKENS:
            close()
            words, sizes, truth = [], [], []
    if words:
        close()
    return _fit_chains(batches)


def _fit_chains(batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int = 60, rate: float = 0.15,
                decay: float = 1e-6) -> tuple[np.ndarray, float, np.ndarray]:
    """Maximise the likelihood of all labelled chains, by Adam; a batch holds features, chain numbers and truth."""
    n = BUCKETS + 5
    w, m, v = np.zeros(n), np.zeros(n), np.zeros(n)
    w[BUCKETS] = -3.0
    total = sum(len(truth) for *_, truth in batches)
    for k in range(1, rounds + 1):
        steps = w[BUCKETS + 1:].reshape(2, 2)
        slope = decay * w
        for features, chain, truth in batches:
            inner = np.flatnonzero(chain[1:] == chain[:-1])
            own = w[features].sum(axis=1) + w[BUCKETS]
            ahead, behind, odds = chain_marginals(own, chain, steps)
            miss = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - truth
            follow = own[inner + 1] + behind[inner + 1]
            pair = np.stack([steps[i, j] + i * ahead[inner] + j * follow for i in (0, 1) for j in (0, 1)])
            pair = np.exp(pair - pair.max(axis=0, initial=-1e9))
            seen = np.bincount(2 * truth[inner] + truth[inner + 1], minlength=4)
            slope[:BUCKETS] += np.bincount(features.ravel(), np.repeat(miss, _FORMS), minlength=BUCKETS) / total
            slope[BUCKETS:] += np.r_[miss.sum(), (pair / pair.sum(axis=0)).sum(axis=1) - seen] / total
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return w[:BUCKETS], float(w[BUCKETS]), w[BUCKETS + 1:].reshape(2, 2).copy()


def _calibrate(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from evidence to the share of toxic documents."""
    x = np.c_[np.clip(evidence, -15, 15), np.ones(len(evidence))]
    w = np.array([0.5, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + 1e-3 * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        w[0] = max(w[0], 0.05)
    return float(w[0]), float(w[1])


class _Own(dict):
    """Each word's own log odds, kept for the words met lately."""

    def __init__(self, model: ToxicityModel):
        super().__init__({b"|": np.nan})
        self.weights, self.bias = model.weights.tolist(), model.bias

    def __missing__(self, word: bytes) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
            self[b"|"] = np.nan
        self[word] = value = sum(map(self.weights.__getitem__, word_features(word)), self.bias)
        return value


def _tag(model: ToxicityModel, own_odds: _Own, texts: list[bytes]) -> Iterator[tuple[float, np.ndarray]]:
    """Per text, its evidence and the numbers (breaks included) of the tokens that are likely toxic.

    Evidence is the log of the expected number of toxic tokens.  Only tokens with
    a fair chance count, so that many harmless words don't add up to a toxic one.
    """
    each = [tokens(t) for t in texts]
    bounds = np.cumsum([0, *(len(w) + 1 for w in each)])
    own = np.fromiter((x for w in each for x in (*map(own_odds.__getitem__, w), np.nan)), float, bounds[-1])
    stop = np.isnan(own)
    odds = np.full(len(own), -np.inf)
    odds[~stop] = chain_marginals(own[~stop], np.cumsum(stop)[~stop], model.steps)[2]
    chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    expected = np.log(np.add.reduceat(chance * (chance > FAIR_CHANCE), bounds[:-1]) + 1e-3) if len(texts) else []
    for k, evidence in enumerate(expected):
        yield max(float(evidence), -15.0), np.flatnonzero(odds[bounds[k]:bounds[k + 1]] > 0)


def _evidence(model: ToxicityModel, texts: list[bytes]) -> np.ndarray:
    own = _Own(model)
    return np.array([evidence for _, run in text_runs(texts) for evidence, _ in _tag(model, own, run)])


def _offsets(text: bytes, chosen: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of the chosen tokens."""
    if not len(chosen):
        return []
    where = [m.span() for m in _WORD.finditer(text.translate(_PLAIN))]
    out, seen, chars = [], 0, 0
    for k in chosen:
        start, end = where[k]
        chars += len(text[seen:start].decode("utf-8", "replace"))
        length = len(text[start:end].decode("utf-8", "replace"))
        out.append({"start": chars, "end": chars + length})
        seen, chars = end, chars + length
    return out


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``row`` (the document's columns), ``score`` from 0 to 1 and the offending ``spans``.

    Spans are character offsets, end exclusive.  A null or wordless text has no
    spans and the lowest score.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def tag(texts: pa.Array) -> pa.Array:
        model = sent.value
        own, out = _Own(model), []
        for _, run in text_runs(texts.cast(pa.binary()).to_pylist()):
            out += [{"score": model.score(evidence), "spans": _offsets(text, chosen)}
                    for text, (evidence, chosen) in zip(run, _tag(model, own, run))]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("score", pa.float64()), ("spans", pa.list_(span))]))

    return docs.select(F.struct("*").alias("row"), tag(F.col(text_col)).alias("tag")).select(
        "row", "tag.score", "tag.spans")
