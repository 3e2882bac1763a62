"""Pack tokenised documents into sequences of a fixed length with little padding.

Patterns of two or three document lengths that fill a sequence exactly are
fitted to the histogram of lengths by non-negative least squares.  The rounded
repeat counts say how often to use each pattern, and best fit packs what is
left.  All of this works on counts per length, so the plan is as small for a
billion documents as for a thousand.  Documents are numbered within their
length, and the plan maps number ranges to sequences.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shared import join_spread, settled

# How the vocabulary's byte-pair encoding splits text into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 2
TRIPLES_PER_LENGTH = 8


def load_tokenizer(rank_file: str):
    """The byte-pair encoding of a rank file (base64 token and rank per line)."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


def encoder(rank_file: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text.

    The quick tokeniser gives up on about a million white-space characters in a
    row.  Such texts go to a slower one, which reads the same vocabulary from
    the ``.json`` file beside the rank file and is only loaded when needed.
    """
    quick, slow = load_tokenizer(rank_file), []

    def encode(text: str) -> np.ndarray:
        try:
            return quick.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if not slow:
                from tokenizers import Tokenizer

                slow.append(Tokenizer.from_file(os.path.splitext(rank_file)[0] + ".json"))
            return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` pieces of a document of ``n`` tokens; only the first may be short."""
    first = n % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, n, capacity))]


def document_pieces(docs: DataFrame, id_col: str, text_col: str, capacity: int,
                    rank_file: str) -> DataFrame:
    """Tokenise whole texts and cut the long ones.

    Per piece: ``id, piece, start, length, ids_crc32``, the task that made it
    (``part``) and its number among that task's pieces of its length (``nth``).
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(rank_file)
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, source = [], []
            for at, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    crc = zlib.crc32(ids[start:start + length].tobytes())
                    rows.append((piece, start, length, crc, part, seen[length]))
                    source.append(at)
                    seen[length] += 1
            table = np.array(rows, np.int64).reshape(-1, 6)
            names = ["piece", "start", "length", "ids_crc32", "part", "nth"]
            yield pa.record_batch({"id": batch.column(0).take(pa.array(source, pa.int64())),
                                   **{n: pa.array(table[:, i]) for i, n in enumerate(names)}})

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return named.mapInArrow(tokenise, f"id {dict(named.dtypes)['id']}, piece long, start long, length long, "
                                      "ids_crc32 long, part long, nth long")


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of three lengths (0 for none) that add up to the capacity, all of lengths that occur."""
    capacity = len(counts) - 1
    a = np.arange(1, capacity // 2 + 1)
    pairs = np.c_[a, capacity - a, 0 * a]
    a = np.repeat(np.arange(1, capacity // 3 + 1), TRIPLES_PER_LENGTH)
    step = np.tile(np.arange(TRIPLES_PER_LENGTH), capacity // 3)
    b = a + ((capacity - a) // 2 - a) * step // max(1, TRIPLES_PER_LENGTH - 1)
    triples = np.c_[a, b, capacity - a - b]
    rows = np.unique(np.sort(np.r_[pairs, triples], axis=1), axis=0)
    there = counts > 0
    there[0] = True
    return rows[there[rows].all(axis=1)]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeats per pattern whose lengths come closest to ``counts``, in least squares.

    Projected gradient with momentum; a pattern has three entries, so a step is cheap.
    """
    def used(x: np.ndarray) -> np.ndarray:
        out = np.bincount(patterns.ravel(), np.repeat(x, 3), minlength=len(counts))
        out[0] = 0
        return out

    x = np.ones(len(patterns))
    for _ in range(30):  # the largest eigenvalue, for the step size
        grown = used(x)[patterns].sum(axis=1)
        x = grown / np.linalg.norm(grown)
    rate = 1 / (1.05 * np.linalg.norm(used(x)[patterns].sum(axis=1)))
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        miss = used(ahead) - counts
        miss[0] = 0
        new = np.maximum(0, ahead - rate * miss[patterns].sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, x, momentum = new + (momentum - 1) / faster * (new - x), new, faster
    return x


def best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``left[n]`` documents of each length n, longest first, where the least room remains.

    Sequences with equal contents are handled together as one run.
    """
    capacity = len(left) - 1
    runs: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(contents: tuple[int, ...], times: int) -> None:
        room = capacity - sum(contents)
        if room not in runs:
            runs[room] = []
            insort(rooms, room)
        runs[room].append((contents, times))

    for length in range(capacity, 0, -1):
        todo = int(left[length])
        while todo:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(todo, capacity // length)
                put((length,) * each, todo // each)
                todo %= each
                continue
            room = rooms[at]
            contents, times = runs[room].pop()
            if not runs[room]:
                del runs[room], rooms[at]
            taken = min(times, todo)
            if taken < times:
                put(contents, times - taken)
            put((*contents, length), taken)
            todo -= taken
    return [run for same in runs.values() for run in same]


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequence contents with how often to use each, for ``counts[n]`` documents of length n."""
    left, plan = counts.astype(np.int64).copy(), []
    patterns = full_patterns(counts)
    if len(patterns):
        repeats = np.rint(fit_repeats(patterns, counts)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            contents = tuple(int(n) for n in patterns[k] if n)
            times = min(int(repeats[k]), *(int(left[n]) // contents.count(n) for n in contents))
            if times > 0:
                plan.append((contents, times))
                for n in contents:
                    left[n] -= times
    return plan + best_fit(left)


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``(length, first number, first sequence, offset)``, sorted by length and number."""
    rows, used, sequence = [], Counter(), 0
    for contents, times in plan:
        offset = 0
        for length in contents:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024) -> DataFrame:
    """Every document's pieces with the sequence and offset each is packed at.

    Returns ``id, piece, start, length, ids_crc32, sequence_id, offset``.  A
    document is its tokens and an end token; null counts as empty.  Documents
    longer than ``capacity`` are cut, others stay whole.  Repeated and null ids
    are packed like any other.
    """
    pieces = settled(document_pieces(docs, id_col, text_col, capacity, rank_file), "token-pieces")
    made = settled(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "length-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in made.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts)))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        rows = places.value
        key = lambda n, k: n.astype(np.uint64) << np.uint64(48) | k.astype(np.uint64)
        length, number = (x.to_numpy(zero_copy_only=False) for x in (length, number))
        at = rows[np.searchsorted(key(rows[:, 0], rows[:, 1]), key(length, number), "right") - 1]
        return pa.StructArray.from_arrays([pa.array(at[:, 2] + number - at[:, 1]), pa.array(at[:, 3])],
                                          ["sequence_id", "offset"])

    cell = (F.col("part") * (capacity + 1) + F.col("length")).alias("cell")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = made.select(cell, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return (join_spread(pieces.select("*", cell), bases, "cell")
            .withColumn("place", place("length", F.col("base") + F.col("nth")))
            .select("id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def default_rank_file() -> str:
    """The general-purpose vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
