"""Corpus operators against brute-force versions, round trips and held-out rows.

All texts, pages, vectors and credentials are made up for the tests.
"""

import collections
import gzip
import hashlib
import io
import math
import os
import random
import re
import tempfile
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import (components, language, lm_score, mixing, neighbours, packing, quality, secret_scan, simhash,
                          toxicity, warc)

SPACE = "\x20\x09-\x0D"
WORD = re.compile(f"[^{SPACE}]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, plan string"


def make_docs(spark, texts, lang="en", source="a"):
    """Rows with columns whose names some operators also make; ids count from 1."""
    rows = [(i + 1, t, lang, source, 0, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = [None, "", " \t\n", "one", "Same text twice over", "Same text twice over", "é漢字 ☃   x", "a\nb\r\nb\n\nb",
             "word " * 5000]


def random_texts(n, seed=0):
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "delta", "é", "x\ty", "omega\n", "<b>", "the"]
    return [" ".join(rng.choice(words) for _ in range(rng.choice([1, 3, 9, 40, 200]))) for _ in range(n)]


# language

EN, DE, EL = "the house with this weather thing", "der Schnee und zwischen schönen Häusern", "το σπίτι και ο καιρός"


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(text.split(), k=30)), lang)
            for i, (text, lang) in enumerate([(EN, "en"), (DE, "de"), (EL, "el")] * 20)]
    return language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang", "doc_id")


def test_language_spans_of_mixed_text(spark, language_model):
    mixed = f"{EN} {EN}. {DE} {DE}!"
    rows = language.identify(make_docs(spark, [mixed, EL, "123 !?", None, ""]), language_model).orderBy("doc_id").collect()
    assert [(mixed[s["start"]:s["end"]].split()[0], s["lang"]) for s in rows[0]["lang_spans"]] == [("the", "en"), ("der", "de")]
    assert (rows[1]["lang_pred"], rows[1]["score"]) == ("el", 1.0)
    assert [(r["lang_pred"], r["score"], r["lang_spans"]) for r in rows[2:]] == [("und", 0.0, [])] * 3
    assert rows[0]["source"] == "a"


def test_only_letters_make_a_language(spark, language_model):
    """Marks behind a symbol are no letters; letters beyond the older planes are."""
    texts = ["\u2764\ufe0f", "\u20e3\ufe0f 12", "\U00030000\U00031350", "e\u0301", "\u2764\ufe0f the house"]
    rows = language.identify(make_docs(spark, texts), language_model).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in rows] == [True, True, False, False, False]
    assert [(s["start"], s["end"]) for s in rows[4]["lang_spans"]] == [(3, 12)]


def test_rare_languages_are_sampled(spark):
    rows = [(i, "der Schnee" if i % 500 == 0 else "the house", "de" if i % 500 == 0 else "en") for i in range(5000)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang", "doc_id", limit=100)
    assert model.languages == ["de", "en"]


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(3)
    first = np.array([0, 5, 5, 6, 10])
    scores = rng.normal(size=(10, 3)) * 3
    got = language.viterbi(scores, first, 2.0)
    for a, b in zip(first[:-1], first[1:]):
        paths = np.stack(np.meshgrid(*[range(3)] * (b - a), indexing="ij"), -1).reshape(-1, b - a) if b > a else []
        value = lambda p: sum(scores[a + i, x] for i, x in enumerate(p)) - 2 * sum(x != y for x, y in zip(p, p[1:]))
        if b > a:
            assert math.isclose(value(got[a:b]), max(map(value, paths)))


def test_language_without_labels(spark):
    empty = spark.createDataFrame([], DOCS)
    model = language.train(empty, "text", "lang", "doc_id")
    assert language.identify(make_docs(spark, ["text"]), model).first()["lang_pred"] == "und"
    assert language.identify(empty, model).count() == 0


# packing


def test_plan_places_every_piece():
    rng = np.random.default_rng(2)
    histogram = {int(n): int(c) for n, c in zip(rng.choice(np.arange(1, 1025), 300, False), rng.integers(1, 90, 300))}
    used, total = {}, 0
    for pattern, times in packing.plan(histogram):
        assert sum(n * c for n, c in pattern.items()) <= 1024
        total += times
        for n, c in pattern.items():
            used[n] = used.get(n, 0) + c * times
    assert used == histogram
    # Pieces of more than half a sequence need one each; smaller ones can fill only what those leave.
    least = [sum(n * c for n, c in histogram.items()) / 1024]
    for small in range(1, 513):
        alone = sum(c for n, c in histogram.items() if n > 1024 - small)
        large = [(n, c) for n, c in histogram.items() if 512 < n <= 1024 - small]
        rest = sum(n * c for n, c in histogram.items() if small <= n <= 512) - sum((1024 - n) * c for n, c in large)
        least.append(alone + sum(c for _, c in large) + max(0, rest / 1024))
    assert total <= 1.015 * max(least) + 1
    assert packing.plan({}) == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_packed_tokens_give_back_the_texts(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ODD_TEXTS + random_texts(40) + ["a <|endoftext|> b", "\x85 \x1c　 12,5 'll it's"]
    pieces = packing.token_pieces(make_docs(spark, texts), os.environ["TOKENIZER_DIR"]).checkpoint()
    rows = packing.pack(pieces, ["doc_id", "piece"]).collect()
    by_doc, places = {}, {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        assert r["start"] == len(by_doc.setdefault(r["doc_id"], []))
        by_doc[r["doc_id"]] += r["ids"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        assert by_doc[i + 1] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_packed_documents_hold_their_tokens(spark):
    texts = ["two short words", None, "word " * 3000]
    rows = corpus_pipeline.pack_sequences(spark, make_docs(spark, texts), "").orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        ids = [t for r in rows if r["doc_id"] == i + 1 for t in r["ids"]]
        assert ids == [*packing.token_ids(text or "", os.environ["TOKENIZER_DIR"]).tolist(), packing.END_TOKEN]


def test_plans_are_no_worse_than_best_fit():
    rng = random.Random(2)
    for least, most in ((1, 699), (300, 520), (900, 1024)):
        histogram = dict(collections.Counter(rng.randint(least, most) for _ in range(20_000)))
        used, plain = (sum(times for _, times in patterns) for patterns in (packing.plan(histogram), packing._best_fit(histogram, 1024)))
        assert used <= plain


def test_pieces_with_clashing_columns(spark, tmp_path):
    rows = [(i, n, "x", 7) for i, n in enumerate([1024, 600, 424, 1, 1024, 1023])]
    spark.createDataFrame(rows, "piece long, length long, offset string, sequence_id int").write.parquet(f"{tmp_path}/p")
    pieces = spark.read.parquet(f"{tmp_path}/p")
    found = packing.pack(pieces, ["piece"]).collect()
    taken = collections.Counter()
    for r in found:
        taken[r["sequence_id"]] += r["length"]
    assert len(found) == 6 and sorted(taken.values()) == [1024] * 4
    assert packing.pack(pieces.limit(0), ["piece"]).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_very_long_runs_are_tokenized(spark):
    docs = make_docs(spark, [" " * 1_500_000 + "end", "ab" * 300_000])
    pieces = packing.token_pieces(docs, os.environ["TOKENIZER_DIR"], with_ids=False)
    sizes = {r[0]: r[1:] for r in pieces.groupBy("doc_id").agg(F.sum("length"), F.max("length"), F.max("piece")).collect()}
    assert sizes[1][0] > 1 and all(most == 1024 and last == (total - 1) // 1024 for total, most, last in sizes.values())


# secrets

SECRET_TEXTS = ["Password = 'hunter22' token:abc; secret: token: abcdef1", "key AKIA" + "Z9" * 9 + " é " + "0a" * 13,
                "api_key=" + "f" * 30, "nothing here"]


def brute_spans(text):
    found = []
    for k, rule in enumerate(secret_scan.RULES):
        found += [(m.start(), k, m.end()) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
    return [(a, b, secret_scan.RULES[k].kind) for a, k, b in sorted(found)]


def test_secrets_equal_a_plain_search(spark):
    texts = SECRET_TEXTS + ODD_TEXTS + SECRET_TEXTS[:1]
    ledger = tempfile.mkdtemp(prefix="carelake-ledger-") + "/ledger"
    rows = secret_scan.findings(make_docs(spark, texts), ledger).orderBy("doc_id").collect()
    assert [[(s["start"], s["end"], s["kind"]) for s in r["secret_spans"]] for r in rows] == [brute_spans(t) for t in texts]
    found = secret_scan.findings(make_docs(spark, texts[:1]), ledger)
    assert found.select(secret_scan.masked(F.col("text"), F.col("secret_spans"))).first()[0] == "[secret]' token:abc; secret: token: abcdef1"


def test_many_secrets_are_masked(spark):
    """In one long text with overlapping spans, at the length of the text."""
    rng = random.Random(4)
    text = "".join(rng.choice("ab\U0001F600\n") for _ in range(600_000))
    starts = sorted(rng.sample(range(600_000 - 40), 20_000))
    spans = [(start, start + rng.choice([1, 20, 40])) for start in starts]
    kept, at = [], 0
    for start, end in spans:
        if start >= at:
            kept.append(text[at:start])
        at = max(at, end)
    table = spark.createDataFrame([(text, spans), ("plain", []), ("x", [(0, 1)])], "text string, spans array<struct<start:long,end:long>>")
    began = time.monotonic()
    found = [r[0] for r in table.select(secret_scan.masked(F.col("text"), F.col("spans"))).collect()]
    assert found == ["[secret]".join([*kept, text[at:]]), "plain", "[secret]"]
    assert time.monotonic() - began < 20


def test_secrets_of_repeated_rows_and_missing_ids(spark):
    text = "say token=abcdef1 or passwd: 1234567"
    docs = make_docs(spark, [text, "other", text, text]).withColumn("doc_id", F.when(F.col("doc_id") < 3, F.lit(1)))
    rows = secret_scan.findings(docs.union(docs), tempfile.mkdtemp(prefix="carelake-ledger-") + "/ledger").collect()
    assert len(rows) == 8
    for r in rows:
        assert [(s["start"], s["end"], s["kind"]) for s in r["secret_spans"]] == brute_spans(r["text"])


def test_ledger_scans_only_what_is_new(spark):
    ledger = tempfile.mkdtemp(prefix="carelake-ledger-") + "/ledger"
    secret_scan.update_ledger(make_docs(spark, SECRET_TEXTS[:2]), ledger)
    secret_scan.update_ledger(make_docs(spark, SECRET_TEXTS[:3] * 2), ledger)
    assert secret_scan.read_ledger(spark, ledger).count() == 3
    newer = [secret_scan.RULES[0], secret_scan.Rule("hex", "[0-9a-f]{30,}", 0, 30, version=2)]
    spans = secret_scan.findings(make_docs(spark, SECRET_TEXTS), ledger, rules=newer).orderBy("doc_id").collect()
    assert [[s["kind"] for s in r["secret_spans"]] for r in spans] == [["assign"], [], ["assign", "hex"], []]
    due = [r["rules"] for r in secret_scan.read_ledger(spark, ledger).collect()]
    assert sorted(map(sorted, due)).count(["hex@2"]) == 3


# mixing


def test_mix_meets_targets(spark):
    texts = random_texts(120, 4)
    docs = make_docs(spark, texts + [None]).withColumn(
        "source", F.when(F.col("doc_id") <= 90, "a").when(F.col("doc_id") <= 93, "b").when(F.col("doc_id") <= 110, "c"))
    rows = mixing.mix(docs).collect()
    assert all(r["size"] == len(WORD.findall(r["text"] or "")) and 0 <= r["taken"] <= 3 * r["size"] for r in rows)
    sizes = {s: sum(r["size"] for r in rows if r["source"] == s) for s in ("a", "b", "c", None)}
    weights, clamped = {"a": 5, "b": 2, "c": 1, None: 5}, set()
    while True:
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in clamped)) / sum(w for s, w in weights.items() if s not in clamped)
        over = {s for s in sizes if s not in clamped and level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        clamped |= over
    for s in sizes:
        own = [r for r in rows if r["source"] == s]
        target = 3 * sizes[s] if s in clamped else level * weights[s]
        assert all(math.isclose(r["target"], target) for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= 1
    assert "b" in clamped
    assert mixing.mix(docs.limit(0)).count() == 0


# toxicity


def test_swapped_terms_keep_the_score():
    identity = toxicity.term_hashes(["muslim", "jewish"])
    word = dict(zip(["vile", "kind", "walk", "muslim", "jewish"], toxicity.term_hashes(["vile", "kind", "walk", "muslim", "jewish"])))
    # In the labelled rows one group is mentioned in toxic texts far more often.
    rows = [(["vile", "muslim"], 1)] * 40 + [(["kind", "jewish"], 0)] * 40 + [(["walk", "muslim"], 0)] * 5 + [(["vile", "walk"], 1)] * 10
    texts = [np.array(sorted(word[w] for w in own), dtype=np.uint64) for own, _ in rows]
    labels = np.array([y for _, y in rows], dtype=float)
    gap = []
    for strength in (0.0, 10.0):
        model = toxicity.fit(texts, labels, identity, counterfactual=strength)
        weight = dict(zip(model.words.tolist(), model.weights))
        gap.append(abs(weight[int(word["muslim"])] - weight[int(word["jewish"])]))
    assert gap[1] < 0.2 * gap[0]


def test_neutral_mentions_score_alike(spark):
    """The sentences are made up; one group is mentioned far more often in the toxic ones."""
    rows = ([("what a vile muslim family", 1)] * 40 + [("vile muslims again", 1)] * 30 + [("a kind jewish family", 0)] * 40 + [("the muslim baker walks home", 0)] * 5
            + [("vile people walk here", 1)] * 10)
    docs = make_docs(spark, [t for t, _ in rows]).withColumn("toxic", (F.col("text").contains("vile")).cast("int"))
    model = toxicity.train(docs, "text", "toxic", "doc_id")
    plain = make_docs(spark, [f"my {term} friend reads a book" for term in ("muslim", "jewish", "black", "muslims", "blacks")])
    odds = [math.log(r["score"] / (1 - r["score"])) for r in toxicity.score_texts(plain, model).collect()]
    assert max(odds) - min(odds) < 0.3


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    texts = [f"{t} {'scoundrel' if i % 4 == 0 else 'neighbour'} {rng.random()}" for i, t in enumerate(random_texts(400, 6))]
    docs = make_docs(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 1).cast("int"))
    model = toxicity.train(docs.where("doc_id <= 300"), "text", "toxic", "doc_id")
    rows = toxicity.score_texts(docs.where("doc_id > 300"), model).collect()
    assert all(r["predicted"] == r["toxic"] and 0 <= r["score"] <= 1 for r in rows)
    assert toxicity.train(docs.limit(0), "text", "toxic", "doc_id").intercept == 0
    odd = toxicity.score_texts(make_docs(spark, [None, "", "?!"]), model).collect()
    assert len({r["score"] for r in odd}) == 1 and 0 < odd[0]["score"] < 1


# near-duplicates


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_cover_the_radius():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(7)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(140):  # chains of close fingerprints
        values.append(rng.choice(values) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values = sorted(set(values))
    links = simhash.links(spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long"))
    got = {r["node"] % 2**64: r["component"] for r in components.connected_components(links).collect()}
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            group[a] = min(group[b] for b in values if (a ^ b).bit_count() <= 2)
    for a in values:
        for b in values:
            assert (group[a] == group[b]) == (a == b or (a in got and got.get(a) == got.get(b)))


def test_near_duplicates_of_odd_texts(spark):
    texts = ODD_TEXTS + random_texts(20, 8)
    rows = simhash.near_duplicates(make_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["fingerprint"] for r in rows] == [f"{brute_fingerprint(t):016x}" for t in texts]
    assert [r["component_id"] for r in rows[:3]] == [1, 1, 1] and rows[5]["component_id"] == 5
    assert simhash.near_duplicates(make_docs(spark, texts).limit(0)).count() == 0


def test_long_text_is_hashed_in_parts(spark, monkeypatch):
    texts = random_texts(30, 12) + ["", "one"]
    data = "".join(texts).encode()
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    monkeypatch.setattr(simhash, "HASHED_SHINGLES", 7)
    assert simhash._fingerprints(np.frombuffer(data, np.uint8), offsets, 3).tolist() == [brute_fingerprint(t) for t in texts]


def test_one_row_of_each_group_stays(spark):
    copy, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(50))
    rows = [(4, copy), (4, copy), (4, other), (2, copy), (None, other), (None, None), (7, "a third text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(str(r["text"])[:3] for r in kept.collect()) == ["Non", "a t", "v0 ", "w0 "]


# quality


def test_counts_equal_plain_ones(spark):
    texts = ODD_TEXTS + random_texts(60, 9) + ["a b c d e f g h " * 2 + "z", "a b c d e f g h i a b c d e f g h"]
    for row, text in zip(quality.measure(make_docs(spark, texts)).orderBy("doc_id").collect(), texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 1000 else set(range(len(words)))
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in quality.COUNTS) == want


def test_rate_bound_is_exact():
    assert math.isclose(quality.rate_bound(0, 100, 0.05), 1 - 0.05 ** 0.01, rel_tol=1e-9)
    p = quality.rate_bound(3, 50, 0.05)
    assert math.isclose(sum(math.comb(50, k) * p**k * (1 - p)**(50 - k) for k in range(4)), 0.05, rel_tol=1e-6)


def test_cutoffs_need_enough_clean_documents(spark):
    clean, bad = "word " + " ".join(f"w{i}" for i in range(30)), " ".join(f"w{i}##" for i in range(30))
    docs = make_docs(spark, [clean] * 3000 + [bad] * 30).withColumn("good", F.col("doc_id") <= 3000)
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, "en").when(F.col("doc_id") % 60 == 0, "fr"))
    measured = quality.measure(docs)
    cutoffs = quality.choose_cutoffs(measured, "lang", "good")
    assert {s for s, _ in cutoffs} == {"en"}
    kept = quality.apply_cutoffs(measured, cutoffs, "lang").groupBy("lang", "good").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert {(r[0], r[1]): r[2] for r in kept if r[0] == "en"} == {("en", True): 1.0, ("en", False): 0.0}


# archives


def test_archives_round_trip(spark):
    pages = [(5, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "http://b/\r\nX: y", None), (11, "http://c/", ""), (12, "u", "x" * 300_000)]
    pages += [(100 + i, f"http://d/{i}", f"page {i % 7}") for i in range(200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folders = [f"file://{tempfile.mkdtemp(prefix='carelake-warc-')}/out" for _ in range(2)]
    sums = []
    for folder, parts in zip(folders, (1, 5)):
        manifest = warc.write_archives(table.repartition(parts), folder, file_bytes=3_000, shard_bytes=50_000)
        sums.append(sorted((r["name"], r["sha256"], r["records"]) for r in manifest.collect()))
    assert sums[0] == sums[1] and len(sums[0]) > 3
    first = {}
    for i, _, html in sorted(pages):
        first.setdefault(html or "", i)
    for row in warc.read_archives(spark, folders[0]).collect():
        html = {p[0]: p[2] or "" for p in pages}[row["page_id"]]
        repeat = first[html] != row["page_id"]
        assert (row["payload_bytes"], row["record_type"], row["refers_to"], row["payload_digest"]) == (
            len(html.encode()), "revisit" if repeat else "response", first[html] if repeat else None, warc.digest(html.encode()))


def test_archives_keep_pages_without_or_with_repeated_ids(spark):
    pages = [(3, "u", "same"), (7, "u", "same"), (7, "u", "own"), (7, "u", "own"), (None, "u", "same"), (None, None, None)]
    folder = f"file://{tempfile.mkdtemp(prefix='carelake-warc-')}/out"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, shard_bytes=1)
    found = sorted(((r["page_id"] or 0, r["payload_bytes"], r["record_type"], r["refers_to"] or 0)
                    for r in warc.read_archives(spark, folder).collect()))
    assert found == [(0, 0, "response", 0), (0, 4, "response", 0), (3, 4, "response", 0), (7, 3, "response", 0),
                     (7, 3, "response", 0), (7, 4, "revisit", 3)]


def test_shards_follow_bytes(spark):
    # The first half of the pages holds nearly all bytes.
    pages = spark.range(2000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"),
                                     F.when(F.col("id") < 1000, F.repeat(F.col("id").cast("string"), 5000)).otherwise("").alias("html"))
    folder = f"file://{tempfile.mkdtemp(prefix='carelake-warc-')}/out"
    shards = warc.write_archives(pages, folder, shard_bytes=1 << 20).orderBy("shard").collect()
    assert 8 <= len(shards) <= 30 and sum(r["records"] for r in shards) == 2000
    # The light half needs only a few of them.
    assert sum(r["records"] for r in shards[-4:]) > 1000


def test_a_reader_finishes_the_naming_of_files(spark):
    folder = tempfile.mkdtemp(prefix="carelake-warc-")
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(20)], "page_id long, url string, html string")
    manifest = warc.write_archives(pages, f"file://{folder}", shard_bytes=5_000).orderBy("name").collect()
    assert len(manifest) > 1
    # As if the writer had stopped before this file got its name.
    os.rename(f"{folder}/{manifest[0]['name']}", f"{folder}/_temporary/{manifest[0]['temporary']}")
    assert warc.read_archives(spark, f"file://{folder}").count() == 20
    assert os.path.exists(f"{folder}/{manifest[0]['name']}")


def test_no_pages_give_no_records(spark):
    folder = f"file://{tempfile.mkdtemp(prefix='carelake-warc-')}/out"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).collect() == []


def test_damaged_records_are_found():
    data = warc.record(1, "http://a/", b"payload", 7, warc.digest(b"payload"), None)
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(data.replace(b"payload", b"pAyload")))))


# domain scores


def plain_losses(text, models, even):
    """Mean loss per byte of a text under each model, which is a list of texts."""
    def grams(t, n):
        padded = b"\0" * 4 + t.lower().encode()
        return [padded[i + 5 - n:i + 5] for i in range(len(padded) - 4)]

    losses = []
    for texts, weight in zip(models, even):
        long, short = (collections.Counter(g for t in texts for g in grams(t, n)) for n in (5, 3))
        before, short_before = (collections.Counter() for _ in range(2))
        for counts, ahead in ((long, before), (short, short_before)):
            for gram, n in counts.items():
                ahead[gram[:-1]] += n
        total = 0.0
        for gram in grams(text, 5):
            end = gram[2:]
            shorter = (weight * short[end] + 5 / 256) / (weight * short_before[end[:-1]] + 5)
            total -= math.log((weight * long[gram] + 5 * shorter) / (weight * before[gram[:-1]] + 5))
        losses.append(total / len(text.encode()))
    return losses


@pytest.mark.parametrize("block_bytes", [500, 16 << 20])
def test_losses_equal_a_plain_model(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lm_score, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lm_score, "CHUNK_BYTES", min(block_bytes, 1 << 20))
    texts = random_texts(60) + ["a", "é", None, "", "AbAbAb"]
    docs = make_docs(spark, texts).withColumn("good", F.col("doc_id") % 3 == 0)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    rows = lm_score.score_texts(docs.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2))).withColumn("drawn", drawn),
                                "good").orderBy("doc_id").collect()
    size = {r["doc_id"]: len((r["text"] or "").encode()) for r in rows}
    share = sum(size[i] for i in size if i % 3 == 0) / sum(size.values())
    assert [r["plan"] for r in rows] == ["x"] * len(texts)
    for row in rows:
        others = [r for r in rows if r["half"] != row["half"] and r["text"]]
        models = [[r["text"] for r in others if r["good"]], [r["text"] for r in others if r["drawn"] < share]]
        sizes = [sum(len(t.encode()) for t in m) for m in models]
        if row["text"]:
            want = plain_losses(row["text"], models, [1.0, sizes[0] / sizes[1]])
            assert np.allclose([row["target_loss"], row["background_loss"]], want, rtol=1e-5)
            assert row["n_tokens"] == size[row["doc_id"]]
        else:
            assert (row["n_tokens"], row["target_loss"], row["score"]) == (0, None, None)
    assert lm_score.score_texts(docs.limit(0), "good").collect() == []


def test_invented_words_are_not_target_text(spark):
    """Also if the target is a small part of the corpus."""
    rng = random.Random(9)
    cooking, travel = "salt the soup and stir the onion slowly", "the train leaves from the old harbour at noon"
    texts = [" ".join(rng.choices((cooking if i % 20 == 0 else travel).split(), k=60)) for i in range(2000)]
    invented = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=300)) for _ in range(20)]
    docs = make_docs(spark, texts + invented).withColumn("good", (F.col("doc_id") % 20 == 1) & (F.col("doc_id") <= 2000))
    scores = [r["score"] for r in lm_score.score_texts(docs, "good").orderBy("doc_id").collect()]
    target, others = scores[:2000:20], [s for i, s in enumerate(scores[:2000]) if i % 20]
    assert max(target) < -0.4 and min(others) > 0.4
    assert max(map(abs, scores[2000:])) < 0.3


# neighbours


def test_pairs_of_blocks_and_shards_are_spread(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 60)
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 300)
    points = np.random.default_rng(3).standard_normal((1200, 8))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 5 = 0"))
    near = {}
    for row in found.collect():
        near.setdefault(row["query_id"], set()).add(row["vec_id"])
    exact = {i: set(np.argsort(((points - points[i]) ** 2).sum(axis=1))[1:11].tolist()) for i in near}
    assert len(near) == 240 and sum(len(near[i] & exact[i]) for i in near) > 0.95 * 2400


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(11)
    points = [rng.normal(size=8).astype(np.float32).tolist() for _ in range(700)]
    points[10:60] = [points[0]] * 50
    points += [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(points)) + [(None, points[0])], "vec_id long, embedding array<float>")
    rows = neighbours.nearest(table, table.where("vec_id % 100 = 0 or vec_id > 699 or vec_id is null")).orderBy("query_id", "rank").collect()
    matrix, hits = np.array(points[:700], dtype=float), 0
    for q in range(0, 700, 100):
        far = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(700), far)) if i != q][:10]
        own = [r for r in rows if r["query_id"] == q]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(math.isclose(r["score"], far[r["vec_id"]], abs_tol=1e-12) for r in own)
        hits += len({r["vec_id"] for r in own} & set(best))
        if q == 0:
            assert [r["vec_id"] for r in own] == list(range(10, 20))
    assert hits >= 63 and {r["query_id"] for r in rows} == set(range(0, 700, 100))


def test_digest_is_bare_base32():
    assert warc.digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and len(hashlib.sha1(b"").digest()) == 20
