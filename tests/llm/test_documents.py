"""Text operators against plain versions, on small invented texts with odd rows."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (decontamination, line_rules, line_spread, packing, quality_model, secret_scan,
                            simhash, toxic_spans, url_rules, warc)
from marketlens.llm.components import connected_components

DOCS = "doc_id long, text string, source string, fingerprint string, kept string, row int"
RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choices("abcdefghilmnoprstu", k=RANDOM.randint(2, 9))) for _ in range(400)]


def prose(n, seed):
    """Made-up prose of n words in short lines."""
    pick = random.Random(seed)
    out = [pick.choice(WORDS) + ("." if i % 9 == 8 else "") + ("\n" if i % 27 == 26 else " ") for i in range(n)]
    return "".join(out).strip()


@pytest.fixture(scope="module")
def rows():
    """Documents with nulls, blanks, copies, near copies, repeated ids and a very long text."""
    texts = [prose(120, i) for i in range(30)]
    near = [texts[0].replace(texts[0].split()[k], "changed", 1) for k in (5, 50)]
    odd = [None, "", "   \n\t ", "word", "Two words", prose(30_000, 99), "ÄÖ ñandú 東京 ok"]
    out = [(i, t, f"site{i % 12}", "x", "y", i) for i, t in enumerate(texts + near + texts[:3] + odd)]
    return out + [out[4], (None, texts[5], None, None, None, None), (None, "lonely text without an id", "s", "", "", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    import xxhash
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups_match_all_pairs(docs, rows):
    found = simhash.near_duplicate_groups(docs).collect()
    prints = [plain_simhash(r[1]) for r in rows]
    assert sorted(r.fingerprint % 2**64 for r in found) == sorted(prints)
    group = {p: p for p in prints}
    for _ in prints:
        for a in group:
            group[a] = min(group[b] for b in group if (a ^ b).bit_count() <= 4)
    smallest = {}
    for p, r in zip(prints, rows):
        if r[0] is not None:
            smallest[group[p]] = min(r[0], smallest.get(group[p], r[0]))
    assert all(r.component == smallest.get(group[r.fingerprint % 2**64]) for r in found)
    kept = simhash.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group.values())) == sum(r.is_first for r in found)


def test_gray_index_finds_every_link():
    """Clusters and far codes in several groups give the same sets as comparing all pairs."""
    pick = np.random.default_rng(3)
    centres = pick.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << pick.integers(0, 64, (40, 20, 3)).astype(np.uint64)
    codes = np.unique((centres[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel())
    for groups in (1, 7):
        owner = np.arange(len(codes)) % groups
        order = np.lexsort((simhash.gray_rank(codes), owner))
        x, g = codes[order], owner[order]
        label = simhash.linked_sets(x, g, 4)
        near = (np.bitwise_count(x[:, None] ^ x) <= 4) & (g[:, None] == g)
        want = np.arange(len(x))
        while (new := np.array([want[row].min() for row in near])).tolist() != want.tolist():
            want = new
        assert label.tolist() == want.tolist()


def test_components_of_chains_cycles_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 52), (52, 50), (60, 60), (70, None), (80, 71), (80, 71)]
    found = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    want = {i: 0 for i in range(41)} | {50: 50, 51: 50, 52: 50, 71: 71, 80: 71}
    assert dict(map(tuple, found)) == want and len(found) == len(want)
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def test_benchmark_overlap_matches_plain_search(spark, docs, rows):
    long, short = rows[2][1].split(), rows[3][1].split()
    items = [("a", " ".join(long[20:45])), ("b", " ".join(long[30:41]).upper()), ("c", " ".join(short[7:12])),
             ("d", "ok"), ("e", None), ("f", ""), ("g", " ".join(long[:9] + ["unseen"] + long[10:18])), ("a", "ok")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for number, text, *_ in rows:
        w, hit, named = words(text), set(), set()
        for item, content in items:
            x = words(content)
            n = min(10, len(x))
            windows = {tuple(x[i:i + n]) for i in range(len(x) - n + 1)} if n else set()
            for i in range(len(w) - n + 1 if n else 0):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    named.add(item)
        want.append((str(number), len(w), len(hit), sorted(named)))
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.benchmark_overlap(docs, bench).collect()
    assert sorted((str(r.id), r.n_words, r.n_hit, r["items"]) for r in found) == sorted(want)
    clean = decontamination.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(not n for _, _, n, _ in want)
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == len(rows)


def test_shared_template_is_looked_up_once_per_document(spark):
    """A passage of 30 words in 60 texts and 60 items gives 21 rows per text, not per text and item."""
    template = prose(30, 7)
    own = lambda name: " ".join(f"{name}w{k}" for k in range(20))
    texts = spark.createDataFrame([(i, f"{own(f'a{i}')} {template} {own(f'b{i}')}") for i in range(60)],
                                  "doc_id long, text string")
    items = spark.createDataFrame([(f"i{i}", f"{own(f'c{i}')} {template} {own(f'd{i}')}") for i in range(60)],
                                  "item_id string, text string")
    scanned, prints = decontamination.scanned_texts(texts, items, "doc_id", "text", "item_id", "text")
    windows = prints.select("print", "window").distinct()
    assert decontamination.shared_windows(scanned, windows).count() == 60 * 21
    found = decontamination.benchmark_overlap(texts, items).collect()
    assert len(found) == 60 and all(r.n_hit == 30 and len(r["items"]) == 60 for r in found)


def test_packing_is_gapless_and_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer
    import zlib
    folder = os.environ["TOKENIZER_DIR"]
    encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode
    packed = packing.pack_documents(docs, packing.default_rank_file()).collect()
    want = []
    for number, text, *_ in rows:
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        first = len(ids) % 1024 or 1024
        bounds = [0, *range(first, len(ids) + 1, 1024)]
        want += [(str(number), k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                 for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    assert sorted((str(r.id), r.piece, r.start, r.length, r.ids_crc32) for r in packed) == sorted(want)
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_sequence_plan_is_close_to_the_least():
    pick = np.random.default_rng(1)
    counts = np.bincount(pick.integers(1, 1025, 50_000), minlength=1025)
    plan = packing.plan_sequences(counts)
    used = np.zeros(1025, int)
    for contents, times in plan:
        assert sum(contents) <= 1024
        np.add.at(used, list(contents), times)
    assert used.tolist() == counts.tolist()
    least = (counts * np.arange(1025)).sum() / 1024
    assert sum(times for _, times in plan) <= 1.01 * least + 1


def test_line_rule_measures(docs, rows):
    found = line_rules.judge_lines(docs).collect()
    want = []
    for number, text, *_ in rows:
        t = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        runs = {}
        for i in range(len(w) - 2):
            runs.setdefault(tuple(w[i:i + 3]), []).append(i)
        repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
        full = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want.append((str(number), len(w), sum(map(len, w)), len(full) - len(set(full)), len(repeated)))
    assert sorted((str(r.row.doc_id), r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words)
                  for r in found) == sorted(want)
    assert all(r.kept for r in found if r.n_words == 120)


def test_line_rules_drop_menus_and_notices(spark):
    body = "A plain sentence with enough words to count as running text.\n" * 2
    text = f"Home | News | Contact\n{body}Copyright © 2020 Example\n\nThe end of the story."
    row = line_rules.judge_lines(spark.createDataFrame([(text,)], "text string"), min_words=5).first()
    assert row.cleaned == f"{body}\nThe end of the story."


def test_shared_lines_go_and_copies_stay(spark):
    """One notice on twelve sites; one article copied to all of them; a line on exactly nine and ten sites."""
    article = "\n".join(prose(12, 1000 + i).replace("\n", " ") for i in range(6))
    rows = [(i, f"{prose(40, i)}\n  Shared notice. " + "\nnine" * (i < 9) + "\nten" * (i < 10) + "\n", f"s{i}")
            for i in range(12)]
    rows += [(20 + i, article, f"s{i}") for i in range(12)] + [(40, None, "s1"), (41, "", None)]
    found = {r.row.doc_id: r for r in
             line_spread.remove_shared_lines(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    for i in range(12):
        assert "Shared notice" not in found[i].text and "ten" not in found[i].text.split("\n")
        assert ("nine" in found[i].text.split("\n")) == (i < 9) and found[i].text.startswith(prose(40, i))
        assert found[20 + i].text == article and found[20 + i].n_removed == 0
    assert found[40].text is None and found[41].text == ""


def test_shared_lines_go_whatever_their_share(spark):
    """A long passage on twelve sites leaves the short texts around it, and nothing but the passage stays whole."""
    passage = "\n".join(prose(20, 2000 + i).replace("\n", " ") for i in range(5))
    rows = [(i, f"own line {i}\n{passage}\n", f"s{i}") for i in range(12)] + [(20, f"\n{passage}\n ", "s1")]
    found = {r.row.doc_id: (r.text, r.n_lines, r.n_removed) for r in
             line_spread.remove_shared_lines(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert found == {i: (f"own line {i}\n", 7, 5) for i in range(12)} | {20: (rows[12][1], 7, 0)}


def test_quality_model_separates_junk(spark):
    good = [(i, prose(80, i).capitalize(), 1) for i in range(60)]
    junk = [(100 + i, " ".join(f"{w}$$$" for w in prose(60, i).split()), 0) for i in range(12)]
    junk += [(200 + i, " ".join([WORDS[i]] * 60), 0) for i in range(12)]
    docs = spark.createDataFrame(good + junk + [(300, None, 0), (301, "", 0)], "doc_id int, text string, label int")
    scored = quality_model.with_quality(docs, quality_model.fit_quality_model(docs)).collect()
    assert all((r.quality_score >= 0.5) == bool(r.label) for r in scored)


def test_toxic_words_are_found_and_located(spark):
    """Made-up insults stand in for toxic words; documents not trained on are judged too."""
    def text(i, bad):
        words = prose(60, i).split()
        return " ".join(words[:20] + (["Grobian,", "zorkel!"][i % 2:][:1] if bad else []) + words[20:])
    rows = [(i, text(i, i % 3 == 0), int(i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 160] + [(None, 1), (3, None)],
                                   "doc_id int, toxic int")
    tagged = toxic_spans.with_toxicity(docs, toxic_spans.fit_toxicity_model(docs, labels)).collect()
    truth = {i: t for i, _, t in rows}
    for r in tagged:
        if r.row.doc_id in truth:
            assert (r.score >= 0.3) == bool(truth[r.row.doc_id]), r
            assert all(r.row.text[s.start:s.end] in ("Grobian", "zorkel") for s in r.spans)
        else:
            assert r.score < 0.3 and not r.spans


def test_toxic_word_held_mostly_by_near_copies(spark):
    """A made-up insult whose holders are mostly near copies of one text is still found in other texts."""
    def text(i, words):
        return " ".join(words[:20] + ["zorkel"] * (i < 240) + words[20:])
    copied = prose(60, 5000).split()
    copies = [(i, text(i, copied[:i % 60] + [f"changed{i}"] + copied[i % 60 + 1:]), 1) for i in range(180)]
    others = [(i, text(i, prose(60, i).split()), int(i < 240)) for i in range(200, 500)]
    docs = spark.createDataFrame([r[:2] for r in copies + others], "doc_id int, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in copies + others if i % 4], "doc_id int, toxic int")
    tagged = toxic_spans.with_toxicity(docs, toxic_spans.fit_toxicity_model(docs, labels)).collect()
    for r in tagged:
        assert (r.score >= 0.3) == (r.row.doc_id < 240), r
        assert {r.row.text[s.start:s.end] for s in r.spans} == ({"zorkel"} if r.row.doc_id < 240 else set())


def test_chain_marginals_match_enumeration():
    from itertools import product
    pick = np.random.default_rng(5)
    own, steps, chain = pick.normal(size=9), pick.normal(size=(2, 2)), np.array([0] * 5 + [1] + [2] * 3)
    odds = toxic_spans.chain_marginals(own, chain, steps)[2]
    for c in range(3):
        at = np.flatnonzero(chain == c)
        total = np.zeros((len(at), 2))
        for states in product((0, 1), repeat=len(at)):
            weight = np.exp(sum(own[t] * s for t, s in zip(at, states)) + sum(steps[a, b] for a, b in zip(states, states[1:])))
            total[np.arange(len(at)), states] += weight
        assert np.allclose(odds[at], np.log(total[:, 1] / total[:, 0]))


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x", "<p>é</p>"), (2, "http://a.example/ y\n", "<p>é</p>"), (3, None, None),
             (4, "http://b.example/", ""), (4, "http://b.example/", ""), (5, "u", "\r\n\r\nWARC/1.1\r\n" * 3),
             (None, "v", "<p>é</p>"), (6, "w", "long " * 300_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = warc.archive_round_trip(df).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    last = {"<p>é</p>": 2, "": 4}
    want = [(str(i), len((h or "").encode()), digest(h or ""), *(("response", "None") if last.get(h or "", i) == i
            else ("revisit", str(last[h or ""])))) for i, _, h in pages]
    assert sorted((str(r.id), r.payload_bytes, r.payload_digest, r.record_type, str(r.refers_to))
                  for r in found) == sorted(want)
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == {h or "" for _, _, h in pages}
    assert warc.archive_round_trip(df.limit(0)).count() == 0


def test_url_rules_and_aliases(spark):
    rules = [("allow", "org", "/"), ("block", "bad.org", "/x"), ("block", "com", "/de/")]
    link = '<link href="https://www.shop.com/de/1" rel="canonical">'
    rows = [("http://a.bad.org/x1", "", "block", "bad.org/x"), ("http://Bad.ORG/y", "", "allow", "org/"),
            ("http://notbad.org/x", "", "allow", "org/"), ("http://bad.org", "", "allow", None),
            ("http://mirror.net/1?utm_source=feed", link, "block", None), ("https://mirror.net/1/", "", "block", None),
            ("https://mirror.net/1?page=2", "", "allow", None), ("no address", link, "allow", None),
            (None, None, "allow", None), ("https://z.com?/de/", "", "allow", None)]
    df = spark.createDataFrame([(i, *r[:2]) for i, r in enumerate(rows)], "page_id int, url string, html string")
    found = {r.row.page_id: (r.verdict, r.rule) for r in url_rules.judge_urls(df, rules).collect()}
    assert found == {i: r[2:] for i, r in enumerate(rows)}


def test_links_are_resolved_and_joined_in_any_form(spark):
    """Relative links, and targets that differ from a page's address by scheme, slash or tracking parameters."""
    rules = [("block", "bad.example", "/"), ("block", "shop.example", "/de/")]
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [("https://shop.example/1", canonical.format("/de/1"), "block"),
            ("https://shop.example/en/2", refresh.format("../de/2"), "block"),
            ("https://a.example/1", canonical.format("//bad.example/p"), "block"),
            ("https://b.example/1", canonical.format("http://c.example/x/?utm_source=a&amp;ref=b"), "block"),
            ("https://c.example/x", refresh.format("https://bad.example/1"), "block"),
            ("https://d.example/1", canonical.format("/2"), "allow"), ("https://d.example/3", canonical.format("//[x"), "allow"),
            ("https://d.example/4", None, "allow")]
    df = spark.createDataFrame([r[:2] for r in rows], "url string, html string")
    found = {r.row.url: r.verdict for r in url_rules.judge_urls(df, rules).collect()}
    assert found == {r[0]: r[2] for r in rows}


def test_explicit_allow_protects_aliases(spark):
    rules = [("block", "bad.example", "/"), ("allow", "good.example", "/")]
    page = ('<link rel=canonical href=https://bad.example/1>'
            '<meta http-equiv="refresh" content="0; url=https://good.example/1">')
    df = spark.createDataFrame([("https://alias.example/1", page)], "url string, html string")
    assert url_rules.judge_urls(df, rules).first().verdict == "allow"


def test_secrets_known_forms_and_random_strings(spark):
    """All credentials here are made up for the test."""
    pick = random.Random(11)
    token = lambda n: "".join(pick.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=n))
    rows = [(i, f'é config api_key = "{token(32)}" and AKIA{token(16).upper()} in readable_variable_name_of_{WORDS[i]} and line_number_of_file_{i}') for i in range(150)]
    rows += [(500, f"left alone: {token(40)} end"), (501, "token=abc"), (502, None), (503, ""), (504, "PassWord:  hunter22x")]
    found = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in
             secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all([k for k, *_ in found[i]] == ["assign", "access"] for i in range(150))
    assert found[500] == [("random", 12, 52)] and found[504] == [("assign", 0, 20)]
    assert not found[501] and not found[502] and not found[503]


def test_secrets_without_digits(spark):
    """Letters alone can be a secret, also where many documents repeat it; all credentials are made up for the test."""
    pick = random.Random(12)
    letters = lambda n: "".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=n))
    rows = [(i, f"token={''.join(pick.choices('0123456789abcdef', k=32))} readable_variable_name_of_{WORDS[i]}")
            for i in range(150)]
    often = letters(24)
    rows += [(200 + i, f"key {letters(20)} end") for i in range(20)] + [(300 + i, f"key {often} end") for i in range(40)]
    rows += [(400, "-" * 40), (401, "READABLE_VARIABLE_NAME"), (402, "=" * 20)]
    found = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in
             secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all([k for k, *_ in found[i]] == ["assign", "hex"] for i in range(150))
    assert all(found[200 + i] == [("random", 4, 24)] for i in range(20))
    assert all(found[300 + i] == [("random", 4, 28)] for i in range(40))
    assert not found[400] and not found[401] and not found[402]


def test_empty_tables(spark, no_docs):
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert line_spread.remove_shared_lines(no_docs).count() == 0
    assert line_rules.judge_lines(no_docs).count() == 0
    assert quality_model.with_quality(no_docs, quality_model.fit_quality_model(no_docs)).count() == 0
    assert packing.pack_documents(no_docs, packing.default_rank_file()).count() == 0
    assert secret_scan.find_secrets(no_docs).count() == 0
    labels = no_docs.select("doc_id", F.lit(1).alias("toxic"))
    assert toxic_spans.with_toxicity(no_docs, toxic_spans.fit_toxicity_model(no_docs, labels)).count() == 0
    pages = no_docs.select(F.col("text").alias("url"), F.col("text").alias("html"))
    assert url_rules.judge_urls(pages, [("allow", "org", "/")]).count() == 0


def test_identifiers_are_no_secrets(spark):
    """All numbers, ids and random strings are made up; ordinary texts hold many identifiers with digits."""
    pick = random.Random(4)
    number = lambda n: "".join(pick.choices("0123456789", k=n))
    ordinary = [f"See {number(16)} and item-{number(4)}-of-{number(3)}-{WORDS[i]}-{WORDS[i + 1]}." for i in range(300)]
    known = ["token = " + "".join(pick.choices("abcdefXYZ0123456789", k=24)) for _ in range(60)]
    plain = ["978-3-16-148410-0-12345", "9783161484100978", "+49-30-1234567-8901", "DE89370400440532013000",
             "550e8400-e29b-41d4-a716-446655440000", "2024-01-15T10-30-00Z", "org/2024/01/15/the-long-story-of-bread",
             "and/or/2nd/3rd/4th/5th", "4111111111111111"]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    hidden = ["".join(pick.choices(letters, k=20)) for _ in range(200)]
    texts = ordinary + known + plain + hidden
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.row.text for r in secret_scan.find_secrets(docs).collect() if any(s.kind == "random" for s in r.spans)}
    assert not found & {*plain, *ordinary}
    assert len(found & {*hidden}) >= 180


def test_toxic_labels_on_texts_without_words(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["!!!", "", None, "...", "good words", "more words"])],
                                 "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i < 4)) for i in range(6)], "doc_id int, toxic int")
    scored = toxic_spans.with_toxicity(docs, toxic_spans.fit_toxicity_model(docs, labels)).collect()
    assert len(scored) == 6 and all(r.score < 0.1 and not r.spans for r in scored)


def test_very_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    texts = ["a" + " " * 2_000_000 + "b", "a" + "\n" * 2_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    packed = packing.pack_documents(docs, packing.default_rank_file())
    sizes = {r["id"]: r["n"] for r in packed.groupBy("id").agg(F.sum("length").alias("n")).collect()}
    assert sizes == {i: len(encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


@pytest.mark.parametrize("running, dropped", [
    ("Der Regen fiel den ganzen Tag.", ["Start | Themen | Kontakt", "© 2024 Alle Rechte vorbehalten."]),
    ("La pluie tombait depuis le matin.", ["Accueil > Cuisine > Pain", "Ce site utilise des cookies."]),
    ("La lluvia no paraba nunca.", ["Inicio · Noticias · Ayuda", "Lea nuestra política de privacidad."]),
    ("बारिश पूरे दिन होती रही।", ["होम | समाचार | संपर्क", "सर्वाधिकार सुरक्षित।"]),
    ("雨下了一整天。", ["首页 | 新闻 | 联系", "版权所有。"]),
    ("هل توقف المطر؟", ["الرئيسية | الأخبار", "جميع الحقوق محفوظة."])])
def test_line_rules_in_other_languages(spark, running, dropped):
    docs = spark.createDataFrame([("\n".join([running, *dropped]),)], "text string")
    assert line_rules.judge_lines(docs).first().cleaned == running


def test_texts_without_words_are_no_good_documents(spark):
    docs = spark.createDataFrame([(None,), ("",), (" \n\t",), (prose(200, 1),)], "text string")
    scored = quality_model.with_quality(docs, quality_model.fit_quality_model(docs)).collect()
    assert [r.quality_score for r in scored if not (r.text or "").strip()] == [0.0] * 3


def test_cut_archive_is_an_error(tmp_path):
    """A stream that ends after a whole record, but without its end mark."""
    import zlib
    import pyarrow as pa
    records = [warc.page_record(i, f"http://a/{i}", os.urandom(500), None, "2024-01-01T00:00:00Z") for i in range(5)]
    pack = zlib.compressobj(6, wbits=31)
    parts = [pack.compress(r) + pack.flush(zlib.Z_SYNC_FLUSH) for r in records]
    whole = b"".join(parts) + pack.flush()
    read = lambda data: list(warc._records(warc._inflated(pa.BufferReader(data))))
    assert read(whole) == records
    with pytest.raises(ValueError, match="cut off"):
        read(b"".join(parts[:3]))


@pytest.mark.parametrize("path, known", [
    ("/data/x", "file:///data/x"), ("file:/data/x", "file:///data/x"), ("file:///data/x", "file:///data/x"),
    ("s3a://bucket/x", "s3://bucket/x"), ("dbfs:/tmp/x", "file:///dbfs/tmp/x"), ("hdfs://host:8020/x", "hdfs://host:8020/x")])
def test_folder_names_of_spark_and_arrow(path, known):
    assert warc.location(path) == known
