"""Overlapping documents, periodic runs and conversation repair, on small made-up rows with odd ones among them."""

import random

import numpy as np
import pytest

from marketlens.llm import conversation_repair, jobs, minmax_hash, periodic_runs

PICK = random.Random(11)
WORDS = ["".join(PICK.choices("abcdeilmnorstu", k=PICK.randint(2, 8))) for _ in range(300)]
ODD = [None, "", " \n\t", "word", "WORD", "two words", "ñandú 東京", "x " * 50_000]


def changed(text, n, seed):
    """``text`` with n words replaced."""
    words, pick = text.split(), random.Random(seed)
    for at in pick.sample(range(len(words)), n):
        words[at] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


@pytest.fixture(scope="module")
def texts():
    base = [" ".join(PICK.choices(WORDS, k=80)) for _ in range(12)]
    near = [changed(t, k, k) for t in base[:6] for k in (1, 4, 5, 9)]
    return base + near + base[:3] + ODD


def test_overlapping_documents_match_all_pairs(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(3, texts[3], "clash", 2), (None, texts[4], None, None)]
    sets = [shingles(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            group[a] = min(group[b] for b, y in enumerate(sets) if a == b or x and 100 * len(x & y) >= 80 * len(x | y))
    first = {}
    for g, r in zip(group, rows):
        first[g] = min(r[0] if r[0] is not None else 999, first.get(g, 999))
    want = sorted((str(r[0]), len(s), first[g]) for r, s, g in zip(rows, sets, group))
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, component int").repartition(3)
    found = minmax_hash.near_duplicate_groups(docs).collect()
    assert sorted((str(r.id), r.n_shingles, r.component) for r in found) == want
    assert sum(r.is_first for r in found) == len(set(group))
    assert minmax_hash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_large_buckets_lose_no_link(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts[:36])), "doc_id long, text string")
    whole = {r.id: r.component for r in minmax_hash.near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(minmax_hash, "BUCKET_SHINGLES", 100)
    assert {r.id: r.component for r in minmax_hash.near_duplicate_groups(docs).collect()} == whole


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if len(run) >= max(6, 4 * q) and all(run[r:] != run[:-r] for r in range(1, q)):
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_plain_search():
    """Texts over few words with repeats planted at random, several at once."""
    pick = random.Random(5)
    for _ in range(200):
        docs = []
        for _ in range(pick.randint(1, 6)):
            few = pick.choice([1, 2, 3, 8])
            words = [pick.randrange(few) for _ in range(pick.randint(0, 40))]
            for _ in range(pick.randint(0, 3)):
                unit = [pick.randrange(few + 1) for _ in range(pick.randint(1, 12))]
                at = pick.randint(0, len(words))
                words[at:at] = (unit * 7)[:pick.randint(len(unit), 6 * len(unit))]
            docs.append(words)
        bounds = np.r_[0, np.cumsum([len(d) for d in docs])]
        found = np.array(periodic_runs.periodic_runs(np.array([w + 1 for d in docs for w in d], np.uint64), bounds)).T
        assert [tuple(r) for r in found] == [(k, *r) for k, d in enumerate(docs) for r in plain_runs(d)]


def test_runs_of_odd_texts(spark):
    texts = [*ODD, "so it goes " * 4 + "on", "a b " * 3, "to be or " + "not " * 7]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.row.doc_id: r for r in periodic_runs.with_runs(docs, "text").collect()}
    runs = {i: [tuple(x) for x in r.runs] for i, r in found.items() if r.runs}
    assert runs == {7: [(0, 50_000, 1)], 8: [(0, 12, 3)], 10: [(3, 7, 1)]}
    assert [found[i].collapsed for i in (0, 2, 7, 8, 9, 10)] == ["", "", "x", "so it goes on", "a b a b a b", "to be or not"]
    assert found[0].n_words == 0 and found[3].row.runs == "kept"
    digest = jobs.repeated_passages(docs).where("doc_id = 8").first()
    assert (digest.n_runs, digest.start, digest.length, digest.period, digest.exponent_milli) == (1, 0, 12, 3, 4000)
    assert periodic_runs.with_runs(docs.limit(0), "text").count() == 0


# Turns as initials, in capitals if their text breaks off, "-" if they have to go; made up for the test.
@pytest.mark.parametrize("turns, plan", [
    ("", (0, "")), ("ua", (0, "KK")), ("suaua", (0, "KKKKK")), ("u", (3, "KI")), ("a", (3, "IK")), ("s", (4, "D")),
    ("uua", (3, "KIKK")), ("u-a", (4, "KDK")), ("UA", (6, "KK")), ("--", (8, "DD")), ("xa", (3, "RK")),
    ("uasua", (4, "KKDKK")), ("ua" * 60 + "u", (3, "K" * 121 + "I")),
    ("ua" * 30 + "a" + "ua" * 30, (3, "K" * 60 + "IK" + "K" * 60))])
def test_cheapest_edits(turns, plan):
    assert conversation_repair.plan_edits(turns) == plan


def test_repaired_conversations_alternate(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello"),
            (2, None, "assistant", "Yes."), (2, 5, None, "And?"), (3, 0, "user", None), (None, 1, "user", "Who?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    plans, repaired = conversation_repair.repair_conversations(turns)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert found == {1: (1, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 0, 0, 0, 1, 6, "RR"),
                     3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI")}
    said = {}
    for r in repaired.orderBy("place", "step").collect():
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    assert said[1] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello")]
    assert said[None] == [("user", "Who?"), ("assistant", "")] and 3 not in said
    assert said[2] == [("user", "Yes."), ("assistant", "And?")]
    assert jobs.repaired_conversations(turns).count() == 4 and jobs.repaired_conversations(turns.limit(0)).count() == 0
