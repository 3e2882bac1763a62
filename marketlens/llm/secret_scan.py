"""Find secrets in text: known forms by pattern, others by how random their characters look.

Two Markov models give the chance of each character after the one before: one
learned from secrets that the patterns find, the other from the corpus's
ordinary long words, numbers and identifiers.  A string that the first explains
much better is reported as well.  Paths and other compounds are judged by their
longer parts, as many short ones are no secret.  Strings are dealt into parts by a hash, and those
of a part are judged by models learned from the other parts, so that no string
vouches for itself.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import settled

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "random")

# What a secret can consist of; a candidate is a run of these.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIN_GAIN = 8.0
# Unique ids of the usual form name things and open nothing, random as they are.
UNIQUE_ID = re.compile(r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])")
# A longer part of a string: letters and digits between its punctuation marks.
PIECE = re.compile(r"[A-Za-z0-9]{5,}")
# Words and numbers within such a part; ordinary strings are not chopped into more than one for three characters.
RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
# How many sightings the fall-back counts for.
BACK_OFF = 10
# The chance that a secret's next character is any letter or digit, whatever known secrets look like.
ANY_NEXT = 0.5
# The same chance for ordinary strings, which now and then go on in a way never seen.
ANY_ORDINARY = 0.04
PARTS = 8
_CODES = np.full(128, len(ALPHABET), np.int64)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
_SIZE = len(ALPHABET) + 1

Span = tuple[int, int, int]


def known_secrets(text: str) -> list[Span]:
    """``(start, kind, end)`` of secrets in a known form, in code points, end exclusive."""
    low, found = text.lower(), []
    if any(name in low for name in NAMES):  # far quicker than the pattern, which few texts need
        found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def transitions(token: str) -> np.ndarray:
    """Each pair of neighbouring characters as one number."""
    codes = _CODES[np.frombuffer(token.encode("ascii"), np.uint8)]
    return codes[:-1] * _SIZE + codes[1:]


def free_transitions(token: str) -> np.ndarray:
    """Character pairs within the longer parts of a string that has no known form."""
    pieces = PIECE.findall(UNIQUE_ID.sub("-", token))
    return np.concatenate([transitions(p) for p in pieces] or [np.arange(0)])


def _part(token: str) -> int:
    """The part that a string belongs to, in capitals or not."""
    return zlib.crc32(token.lower().encode("ascii")) % PARTS


def looks_random(token: str, gains: np.ndarray) -> bool:
    """Whether the secrets' model explains ``token`` much better; ``gains`` has a row per part.

    Each pair counts once, as repetition isn't random.  Capitals without a digit
    are judged by their small letters, as words in capitals are rare.
    """
    plain = token.isupper() and not any(c.isdigit() for c in token)
    pairs = np.unique(free_transitions(token.lower() if plain else token))
    return gains[_part(token)][pairs].sum() >= MIN_GAIN


def _free_candidates(text: str, known: list[Span]) -> Iterator[re.Match]:
    """Long runs of secret-like characters that no known secret overlaps; ``known`` is sorted by start."""
    at, reached = 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reached = max(reached, known[at][2])
            at += 1
        if reached <= m.start():
            yield m


def count_transitions(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Per part, the character pairs in ordinary strings (row 0) and in known secrets (row 1) of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((PARTS, 2, _SIZE * _SIZE), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if not text:
                    continue
                known = known_secrets(text)
                for start, kind, end in known:
                    token = text[start:end]
                    token = (ASSIGNED.match(token)[2] if kind == 0 else token).replace(".", "_")
                    np.add.at(seen[_part(token), 1], transitions(token), 1)
                for m in _free_candidates(text, known):
                    if 3 * len(RUN.findall(m[0])) <= len(m[0]):
                        np.add.at(seen[_part(m[0]), 0], free_transitions(m[0]), 1)
        at = np.flatnonzero(seen)
        yield pa.record_batch({"at": pa.array(at.astype(np.int32)), "n": pa.array(seen.ravel()[at])})

    counted = settled(docs.select(F.col(text_col).cast("string")).mapInArrow(count, "at int, n long"),
                      "character-pairs")
    out = np.zeros(PARTS * 2 * _SIZE * _SIZE)
    for at, n in counted.groupBy("at").agg(F.sum("n")).collect():
        out[at] = n
    return out.reshape(PARTS, 2, _SIZE * _SIZE)


def likelihood_gain(counts: np.ndarray) -> np.ndarray:
    """Per character pair, the log-likelihood under secrets minus that under ordinary strings.

    Where a model has seen little after a character, it falls back on how
    common the next character is anywhere.  Known secrets show only some forms,
    often just hex digits or capitals, so a secret may also go on with any
    letter or digit.
    """
    pairs = counts.reshape(2, _SIZE, _SIZE)
    common = pairs.sum(axis=1, keepdims=True) + 1
    common /= common.sum(axis=2, keepdims=True)
    ordinary, secret = (pairs + BACK_OFF * common) / (pairs.sum(axis=2, keepdims=True) + BACK_OFF)
    return np.log(((1 - ANY_NEXT) * secret + ANY_NEXT / 62)
                  / ((1 - ANY_ORDINARY) * ordinary + ANY_ORDINARY / 62)).ravel()


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs``' columns as ``row`` with ``spans``: every secret's ``start``, ``kind`` and ``end``.

    Spans are sorted by start and then by kind as listed in ``KINDS``.  A null
    text has none.  Known forms are always reported; the models only add.
    """
    counts = count_transitions(docs, text_col)
    gains = docs.sparkSession.sparkContext.broadcast(
        np.array([likelihood_gain(others) for others in counts.sum(axis=0) - counts]))

    @F.arrow_udf("array<struct<start: int, kind: string, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            known = known_secrets(text or "")
            more = [(m.start(), 3, m.end()) for m in _free_candidates(text or "", known)
                    if looks_random(m[0], gains.value)]
            out.append([{"start": s, "kind": KINDS[k], "end": e} for s, k, e in sorted(known + more)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()),
                                                 ("end", pa.int32())])))

    return docs.select(F.struct("*").alias("row"), scan(F.col(text_col).cast("string")).alias("spans"))
