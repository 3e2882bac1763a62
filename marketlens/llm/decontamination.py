"""Find benchmark text in training documents by winnowed word fingerprints.

A document word is hit if it lies in an occurrence of ten consecutive words of
a benchmark item.  Both sides hash every five consecutive words and keep the
smallest hash of every six in a row (winnowing), so any ten shared words share
a kept fingerprint.  Matching fingerprints are extended to the ten words they
were kept for, and overlapping windows make up the shared span.  An item of
fewer than ten words is one window of its own length and is looked up whole.

A window is looked up once, however many items hold it; the items are named
afterwards, once for all documents that share the same windows' items.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.shared import join_spread, settled, text_runs

WINDOW = 10
GRAM = 5
KEPT_OF = WINDOW - GRAM + 1
# The filter over benchmark fingerprints is 1,024 bitmaps of 32,768 bits (4 MB in
# all) for any benchmark; a fuller filter only lets more rows reach the join.
BITMAPS, BITMAP_BITS = 1024, 32768

# Words are runs of ASCII letters and digits and of anything beyond ASCII; A-Z become a-z.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_GAP = b" | "
_GAP_HASH = xxhash.xxh64_intdigest(b"|", 0)


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' words in one array, with where each text starts and ends.

    A zero stands before, between and after the texts.
    """
    words = (_GAP + _GAP.join(t.translate(_PLAIN) for t in texts) + _GAP).split()
    flat = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    gaps = np.flatnonzero(flat == _GAP_HASH)
    flat[gaps] = 0
    return flat, gaps[:-1] + 1, gaps[1:]


def gram_hashes(flat: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each position on; grams of other lengths hash differently."""
    count = max(0, len(flat) - n + 1)
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out = (out ^ flat[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def winnow(grams: np.ndarray) -> np.ndarray:
    """The smallest hash among ``KEPT_OF`` neighbours, from each position on."""
    count = max(0, len(grams) - KEPT_OF + 1)
    out = grams[:count].copy()
    for i in range(1, KEPT_OF):
        np.minimum(out, grams[i:i + count], out=out)
    return out


def _inside(at: np.ndarray, n: int, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the positions whose ``n`` words lie in one text, and which text that is."""
    text = np.searchsorted(starts, at, "right") - 1
    inside = (text >= 0) & (at + n <= ends[text])
    return at[inside], text[inside]


def _window_hashes(flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the ten words from each of the positions on."""
    return gram_hashes(flat[at + np.arange(WINDOW)[:, None]], WINDOW)[0]


def benchmark_fingerprints(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct ``(item, print, window, n)``: each window's fingerprint, hash and number of words.

    The only window of a short item is its own fingerprint.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_runs(batch.column(1).cast(pa.binary()).to_pylist()):
                flat, starts, ends = hashed_words(texts)
                kept = winnow(gram_hashes(flat, GRAM))
                at, text = _inside(np.arange(len(kept)), WINDOW, starts, ends)
                size = ends - starts
                short = np.flatnonzero((size > 0) & (size < WINDOW))
                whole = np.array([gram_hashes(flat[starts[i]:ends[i]], size[i])[0] for i in short], np.uint64)
                yield pa.record_batch({
                    "item": batch.column(0).take(pa.array(first + np.r_[text, short])),
                    "print": pa.array(np.r_[kept[at], whole].view(np.int64)),
                    "window": pa.array(np.r_[_window_hashes(flat, at), whole].view(np.int64)),
                    "n": pa.array(np.r_[np.full(len(at), WINDOW), size[short]].astype(np.int32))})

    return (items.select(F.col(id_col).cast("string"), F.col(text_col).alias("text"))
            .mapInArrow(prints, "item string, print long, window long, n int").distinct())


def _filter_bits(prints: DataFrame) -> np.ndarray:
    """A bitmap of the fingerprints' low bits."""
    at = F.col("print").bitwiseAND(BITMAPS * BITMAP_BITS - 1)
    maps = (prints.select(F.shiftright(at, 15).alias("map"), at.bitwiseAND(BITMAP_BITS - 1).alias("bit"))
            .groupBy("map").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros((BITMAPS, BITMAP_BITS // 8), np.uint8)
    for row in maps:
        bits[row["map"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


_HITS = "array<struct<print: long, window: long, start: int, end: int>>"


def _scan(docs: DataFrame, id_col: str, text_col: str, bits: np.ndarray, short: list[int]) -> DataFrame:
    """Per document: id, text key, word count and the windows whose fingerprints pass the filter."""
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def known(hashes: np.ndarray) -> np.ndarray:
        low = hashes & np.uint64(BITMAPS * BITMAP_BITS - 1)
        return np.flatnonzero((sent.value[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_runs(batch.column(2).cast(pa.binary()).to_pylist()):
                flat, starts, ends = hashed_words(texts)
                kept = winnow(gram_hashes(flat, GRAM))
                at, text = _inside(known(kept), WINDOW, starts, ends)
                found = [(kept[at], _window_hashes(flat, at), at, text, np.full(len(at), WINDOW))]
                for n in short:
                    grams = gram_hashes(flat, n)
                    at, text = _inside(known(grams), n, starts, ends)
                    found.append((grams[at], grams[at], at, text, np.full(len(at), n)))
                prints, windows, at, text, n = (np.concatenate(f) for f in zip(*found))
                order = np.argsort(text, kind="stable")
                start = at - starts[text]
                rows = pa.StructArray.from_arrays(
                    [pa.array(prints[order].view(np.int64)), pa.array(windows[order].view(np.int64)),
                     pa.array(start[order].astype(np.int32)), pa.array((start + n)[order].astype(np.int32))],
                    ["print", "window", "start", "end"])
                bounds = np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch({
                    "id": batch.column(0).slice(first, len(texts)),
                    "key": batch.column(1).slice(first, len(texts)),
                    "n_words": pa.array((ends - starts).astype(np.int64)),
                    "hits": pa.ListArray.from_arrays(pa.array(bounds), rows)})

    named = docs.select(F.col(id_col).alias("id"), text_key(text_col), F.col(text_col).alias("text"))
    return named.mapInArrow(scan, f"id {dict(named.dtypes)['id']}, key string, n_words long, hits {_HITS}")


def text_key(text_col: str) -> Column:
    """What equal texts share; null for a null text."""
    return F.md5(F.col(text_col)).alias("key")


@F.arrow_udf(T.LongType())
def _covered(spans: pa.Array) -> pa.Array:
    """Words that the spans ``(start, end)`` of each row cover together."""
    out = []
    for row in spans:
        pairs = row.values.flatten()
        start, end = (p.to_numpy(zero_copy_only=False).astype(np.int64) for p in pairs)
        order = np.argsort(start, kind="stable")
        start, end = start[order], np.maximum.accumulate(end[order])
        out.append(int((end - np.maximum(start, np.r_[0, end[:-1]])).clip(0).sum()))
    return pa.array(out, pa.int64())


def scanned_texts(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, item_id: str,
                  item_text: str) -> tuple[DataFrame, DataFrame]:
    """The documents with their candidate windows, and the items' fingerprints."""
    prints = settled(benchmark_fingerprints(items, item_id, item_text), "benchmark-fingerprints")
    # At most nine lengths.
    lengths = sorted(r[0] for r in prints.where(f"n < {WINDOW}").select("n").distinct().collect())
    return settled(_scan(docs, id_col, text_col, _filter_bits(prints), lengths), "document-fingerprints"), prints


def shared_windows(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """The windows of every distinct text that items hold too, one row each.

    ``windows`` has one row per ``(print, window)``; its other columns are kept.
    """
    hits = (scanned.where(F.size("hits") > 0).groupBy("key").agg(F.any_value("hits").alias("hits"))
            .select("key", F.inline("hits")))
    return join_spread(hits, windows, ["print", "window"])


def overlapping_texts(scanned: DataFrame, prints: DataFrame) -> DataFrame:
    """``(key, n_hit, items)`` for every distinct text that shares a window with an item."""
    holders = (prints.groupBy("print", "window").agg(F.array_sort(F.collect_set("item")).alias("items"))
               .withColumn("holders", F.md5(F.to_json("items"))))
    texts = settled(shared_windows(scanned, holders.drop("items")).groupBy("key")
                    .agg(F.collect_set(F.struct("start", "end")).alias("spans"),
                         F.array_sort(F.collect_set("holders")).alias("holders"))
                    .select("key", _covered("spans").alias("n_hit"), "holders"), "overlapping-texts")
    items_of = holders.groupBy("holders").agg(F.any_value("items").alias("items"))
    named = (texts.select(F.col("holders").alias("all")).distinct()
             .select("all", F.explode("all").alias("holders")).join(items_of, "holders")
             .select(F.col("all").alias("holders"), F.explode("items").alias("item"))
             .groupBy("holders").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return join_spread(texts, named, "holders", "left").select("key", "n_hit", "items")


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document ``(id, key, n_words, n_hit, items)``: words inside item windows, and whose they are.

    A null text or item has no words.  Repeated items are all named; an item
    with a null id counts for ``n_hit`` but can't be named.  Equal texts are
    looked up once.
    """
    scanned, prints = scanned_texts(docs, items, id_col, text_col, item_id, item_text)
    found = overlapping_texts(scanned, prints)
    return (join_spread(scanned.select("id", "key", "n_words"), found, "key", "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>"))))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without those that share a window with any item."""
    rows = docs.select(F.struct("*").alias("row"), text_key(text_col))
    scanned, prints = scanned_texts(docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), items,
                                    "id", "text", item_id, item_text)
    hit = shared_windows(scanned, prints.select("print", "window").distinct()).select("key").distinct()
    return rows.join(settled(hit, "contaminated-texts"), "key", "left_anti").select("row.*")
