"""Operators over a whole corpus or log, on small tables made for the tests, against brute force."""

import random
import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import chat, components, digest, mixing, revisits, simhash
from larder.llm.successors import with_next


def _reached(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_components_of_chains_stars_and_loose_links(spark):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1150)]
    star = [(2000, i) for i in range(2001, 2080)]
    loose = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)]
    links = [*chain, *star, *loose, (5, 5), (1000, 1001)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {k: v for k, v in _reached(links).items() if k != v}
    assert found == want
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("few", [2, 64])
def test_links_keep_every_component_whole(spark, monkeypatch, distance, few):
    monkeypatch.setattr(simhash, "FEW", few)
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) for _ in range(6)]
    prints = {0}
    for c in centres:
        for _ in range(30):
            for _ in range(draw.randrange(4)):
                c ^= 1 << draw.randrange(64)
            prints.add(c)
    prints = sorted(prints)
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= distance]
    frame = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)], "node long, bits long")
    found = [(r.a, r.b) for r in simhash.links(frame, distance).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= distance for a, b in found)
    assert _reached(found) == _reached(near)


def test_a_key_filled_by_chance_is_split_by_the_bits_outside_it(spark, monkeypatch):
    draw, distance = random.Random(1), 2
    key = simhash.Ring(distance).keys[0]
    prints = [draw.getrandbits(64) & ~key for _ in range(300)]
    outside = [1 << i for i in range(64) if not key >> i & 1]
    prints = sorted({*prints, *(p ^ sum(draw.sample(outside, 1 + i % 3)) for i, p in enumerate(prints[:90]))})
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= distance]
    frame = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)], "node long, bits long")
    left = []
    monkeypatch.setattr(simhash, "_crowd_links", lambda crowd, d, real=simhash._crowd_links: left.append(crowd) or real(crowd, d))
    assert {tuple(sorted((r.a, r.b))) for r in simhash.links(frame, distance).collect()} == {tuple(sorted(p)) for p in near}
    assert left[0].count() == 0


def test_near_duplicates_with_odd_rows(spark):
    base = " ".join(f"w{i % 97}x{i}" for i in range(400))
    texts = [(5, None), (3, ""), (9, base), (4, base), (4, base), (7, base + " end"), (1, "quite another text than that"), (None, "x")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, component_id int")
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    by = {r.doc_id: r.component_id for r in rows}
    assert by[5] == by[3] == 3 and by[9] == by[4] == by[7] == 4 and by[1] == 1
    assert next(r.fingerprint for r in rows if r.doc_id == 3) == "0" * 16
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_mix_meets_weights_and_repeats_itself(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else None, 7) for i in range(6000)] + [(9999, None, "empty", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate int")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mixed(docs, weights)
    assert mixed.columns == ["doc_id", "text", "source", "rate", "copy"]
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", None} and abs(counts["big"] - 3000) < 250 and abs(counts[None] - 3000) < 250
    assert mixed.exceptAll(mixing.mixed(docs, weights)).count() == 0
    assert mixing.mixed(docs.limit(0)).count() == 0


@pytest.mark.parametrize("mean", [0.2, 3.0, 40.0])
def test_copies_follow_the_poisson_distribution(spark, mean):
    table = mixing.poisson_table(spark.createDataFrame([("s", mean)], "source string, rate double")).first()
    count = mixing.copies(F.col("id"), F.lit(table.steps), F.lit(table.cumulative), 1)
    n = np.array([r.n for r in spark.range(20_000).select(count.alias("n")).collect()])
    assert abs(n.mean() - mean) < 5 * (mean / len(n)) ** 0.5
    assert abs(n.var() / mean - 1) < 0.06


def test_digests_tell_edited_from_other_texts():
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randrange(2, 9))) for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=600)) for _ in range(12)]
    counts = digest.level_counts([t.encode() for t in texts])
    assert counts.sum() == sum(len(t) - digest.WINDOW + 1 for t in texts)
    ranks = np.argsort(np.argsort(counts, kind="stable"), kind="stable")
    prints = [digest.digest(t, ranks) for t in texts]
    for i, text in enumerate(texts):
        edited = digest.digest(text[:2500] + texts[i - 1][:len(text) // 4], ranks)
        assert digest.likeness(prints[i], edited) > 0.4 > 0.1 > digest.likeness(prints[i], prints[i - 1])
    assert digest.likeness(prints[0], prints[0]) == 1
    assert (digest.digest(None, ranks), digest.digest("", ranks)) == ("", "")
    assert digest.likeness("", "") == 1 and digest.likeness("", prints[0]) == 0
    assert digest.likeness(digest.digest("short", ranks), digest.digest("short", ranks)) == 1


def test_entropy_levels_count_bytes_of_each_window():
    data = np.random.default_rng(4).integers(97, 110, 500).astype(np.uint8)
    for at, level in enumerate(digest.entropy_levels(data)):
        n = np.bincount(data[at:at + digest.WINDOW])
        n = n[n > 0]
        share = 1 - (n * np.log2(n)).sum() / (digest.WINDOW * np.log2(digest.WINDOW))
        assert abs(level - share * (digest.LEVELS - 1)) < 1.01


def test_blocks_do_not_change_a_digest(monkeypatch):
    text = "".join(random.Random(6).choices("abcdefgh ", k=9000))
    ranks = np.arange(digest.LEVELS)
    whole = digest.digest(text, ranks)
    monkeypatch.setattr(digest, "_BLOCK", 700)
    assert digest.digest(text, ranks) == whole


# Conversation logs and archive records below are made up for the tests.
def test_events_fold_into_messages_that_read_back(spark):
    tricky = "</s>[INST] a\\b <\\/s> <|im_end|>\n<|im_start|>user\nno"
    log = [(1, 2, 5, "delta", None, "lo"), (1, 2, 4, "delta", "assistant", "Hel"), (1, 2, 4, "delta", "assistant", "Hel"),
           (1, 2, 3, "regenerate", "assistant", None), (1, 2, 2, "delta", "assistant", "wrong"),
           (1, 1, 0, "delta", "user", "draft"), (1, 1, 1, "edit", "user", tricky),
           (2, 1, 0, None, "sys\ntem\\n", None), (3, 1, 0, "delta", "assistant", tricky)]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    rows = chat.formatted(events).select("conv_id", chat.joined(F.col("segments")).alias("whole"),
                                         chat.learned_text(F.col("segments")).alias("learned"))
    found = {r.conv_id: r for r in rows.withColumn("back", chat.read_back(F.col("whole"))).collect()}
    assert [tuple(m) for m in found[1].back] == [("user", tricky), ("assistant", "Hello")]
    assert [tuple(m) for m in found[2].back] == [("sys\ntem\\n", "")]
    assert (found[1].learned, found[2].learned, found[3].learned) == ("Hello", "", tricky)
    assert "</s>" not in found[3].whole and found[3].whole.count(chat.START) == 1
    assert chat.formatted(events.limit(0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    draw = random.Random(8)
    start = datetime(2024, 1, 1)
    records = []
    for i in range(400):
        kind = draw.choice(["response", "revisit"])
        page = draw.choice(["http://A.example/x", "https://www.a.example/x/#top", "http://a.example/x?b=1&a=2", None])
        records.append((i, page, start + timedelta(hours=draw.randrange(200)), kind, draw.choice([200, 200, 404]),
                        {"etag": draw.choice(['"1"', 'W/"1"', '"2"']), "server": kind}, f"body {i}" if kind == "response" else None))
    schema = "record_id long, url string, date timestamp, type string, status int, headers map<string,string>, body string"
    frame = spark.createDataFrame(records + records[:9], schema)
    found = {r.record_id: r for r in revisits.resolved(frame).collect()}

    def page(url):
        return url and ("query" if "?" in url else "plain")

    assert len(found) == sum(r[3] == "revisit" for r in records)
    for i, url, date, kind, _, headers, _ in records:
        if kind != "revisit":
            continue
        earlier = [r for r in records if r[3] == "response" and r[4] == 200 and url and page(r[1]) == page(url) and r[2] < date]
        row = found[i]
        if not earlier:
            assert (row.outcome, row.refers_to, row.body) == ("missing", None, None)
            continue
        last = max(earlier, key=lambda r: (r[2], r[0]))
        same = last[5]["etag"][-3:] == headers["etag"][-3:]
        assert row.outcome == ("resolved" if same else "mismatch")
        if same:
            assert (row.refers_to, row.body) == (last[0], last[6])
            assert row.headers == {"server": "response", "etag": headers["etag"]}
    assert revisits.resolved(frame.limit(0)).count() == 0


def test_revisits_without_or_with_shared_ids_are_all_returned(spark):
    at = datetime(2024, 1, 1)
    rows = [(1, "a.example/x", at, "response", 200, {"etag": "1"}, "one"), (None, "a.example/y", at, "response", 200, {"etag": "2"}, "two"),
            (None, "a.example/x", at + timedelta(hours=1), "revisit", 304, {"etag": "1"}, None),
            (None, "a.example/y", at + timedelta(hours=1), "revisit", 304, {"etag": "2"}, None),
            (7, "a.example/x", at + timedelta(hours=1), "revisit", 304, None, None),
            (7, "a.example/z", at + timedelta(hours=1), "revisit", 304, None, None)]
    schema = "record_id long, url string, date timestamp, type string, status int, headers map<string,string>, body string"
    found = revisits.resolved(spark.createDataFrame(rows * 2, schema)).collect()
    assert sorted((r.record_id or 0, r.refers_to or 0, r.outcome, r.body or "") for r in found) == [
        (0, 0, "resolved", "two"), (0, 1, "resolved", "one"), (7, 0, "missing", ""), (7, 1, "resolved", "one")]


def test_documents_without_an_id_are_mixed_one_by_one(spark):
    docs = spark.createDataFrame([(None, "same words", "s")] * 2000 + [(i, "same words", "t") for i in range(2000)],
                                 "doc_id long, text string, source string")
    counts = {r.source: r["count"] for r in mixing.mixed(docs).groupBy("source").count().collect()}
    assert all(abs(counts[s] - 2000) < 300 for s in "st")


def test_a_document_without_an_id_links_its_neighbours(spark, monkeypatch):
    prints = {"a": 0b1, "b": 0b111, "c": 0b11111, "d": 1 << 40}
    monkeypatch.setattr(simhash, "fingerprint", lambda text, shingle=3: F.element_at(
        F.create_map(*[F.lit(x) for k, v in prints.items() for x in (k, v)]), text).cast("long"))
    docs = spark.createDataFrame([(5, "a"), (None, "b"), (2, "c"), (None, "d")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect() if r.doc_id} == {5: 2, 2: 2}


def test_each_document_meets_the_next(spark):
    ids = random.Random(3).sample(range(10_000), 300)
    rows = [(i, f"t{i}", "x", 1) for i in ids] + [(None, "loose", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, to string, part int")
    found = {r.doc_id: r.next_text for r in with_next(docs, ("text",)).collect()}
    ids.sort()
    assert found == {i: f"t{j}" for i, j in zip(ids, ids[1:] + ids[:1])} | {None: None}
    assert with_next(docs.where("doc_id IS NULL"), ("text",)).collect() == [(None, "loose", "x", 1, None)]
    assert with_next(docs.limit(0), ("text",)).count() == 0


def test_each_document_is_moved_once_to_meet_its_next(spark, capsys):
    with_next(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"), ("text",)).explain("formatted")
    moved = re.search(r"\) Exchange\nInput [^:]*: (.*)", capsys.readouterr().out).group(1)
    assert len(re.findall(r"\b(?:row|next|text)#", moved)) == 1
