"""Operators that handle each document on its own, against plain versions of what they compute."""

import os
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from larder.llm import bpe, language, license_texts, licenses, quality, shards, simhash

# Texts made up for these tests, with odd ones among them.
TEXTS = [None, "", " \n\t ", "one", "Two words", "a b c d e f g h i a b c d e f g h i", "x " * 500, "line one\nline one\n\nline one",
         "É à　b\x1cc \x85d", "# $ % & | < > * word " * 9, "LOUD WORDS HERE!! " * 30, "\U0001f600 tail\r\n end", "a" * 3000]


def _frame(spark, texts):
    # Extra columns carry names that operators use themselves.
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ledger string, n_words string, shard int")


def _plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_ledger_measures_and_verdicts(spark):
    rows = quality.rule_ledger(_frame(spark, TEXTS)).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _plain_measures(text)
        base = row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        assert bool(row.fail_bits & 3) == base


def test_clean_texts_of_any_script_are_kept(spark):
    # Invented sentences, each text without repeats.
    russian = " ".join(f"слово{chr(1072 + i)} NASA" if i == 3 else f"слово{chr(1072 + i)}" for i in range(30))
    chinese = "".join(chr(0x4E00 + i) + "，" * (i % 15 == 14) + "\n" * (i % 45 == 44) for i in range(1200))
    thai = " ".join("".join(chr(0x0E01 + (i * j + j) % 40) for j in range(1, 45)) for i in range(25))
    texts = [russian, chinese, "NASA 2024 50% " + chinese[:300], thai, russian.upper(), " ".join("x" * (31 + i) for i in range(25))]
    bits = quality.fails("v2", F.col("fail_bits"))
    rows = quality.rule_ledger(_frame(spark, texts)).orderBy("doc_id").select(bits.alias("failed")).collect()
    assert [r.failed for r in rows] == [False] * 4 + [True] * 2


def test_ablations_count_what_each_rule_costs(spark):
    ledger = spark.createDataFrame([(0,), (1,), (2,), (3,), (1,)], "fail_bits long")
    found = {(r.policy, r.rule): (r.kept, r.kept_without_rule) for r in quality.ablations(ledger).collect()}
    assert found["v1", "few_words"] == (1, 3)
    assert found["v1", "repeated_passages"] == (1, 2)
    assert quality.ablations(ledger.limit(0)).count() == 0


def _plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_of_whole_texts():
    for text in TEXTS:
        assert simhash.simhash(text) % 2**64 == _plain_simhash(text)


def _plain_jump(key, shards_):
    at, ahead = -1, 0
    while ahead < shards_:
        at = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_jump_hash_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(-2**62, 2**62, 4000)
    before, after = shards.jump_hash(keys, 16), shards.jump_hash(keys, 17)
    assert before[:200].tolist() == [_plain_jump(int(k), 16) for k in keys[:200]]
    assert set(after[before != after]) == {16}
    assert abs((before != after).mean() - 1 / 17) < 0.02


def test_shards_are_numbered_without_gaps(spark):
    rows = shards.sharded(_frame(spark, TEXTS * 20), 4).collect()
    for shard in range(4):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    for r in rows:
        raw = (TEXTS[r.doc_id % len(TEXTS)] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_encoding_equals_step_by_step_merging(rank_file):
    ranks = bpe.read_ranks(rank_file)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    draw = np.random.default_rng(3)
    mixed = ["".join(draw.choice(list("ab 'st\n\té9.ñ漢😀"), 40)) for _ in range(500)]
    texts = [*TEXTS, "<|endoftext|>", "aaaa aaaaa" * 50, *mixed]
    merges = bpe.Merges(ranks)
    ids = merges.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [known.encode_ordinary(t or "") for t in texts]
    assert merges.decode(ids).to_pylist() == [(t or "").encode() for t in texts]
    assert merges.decode(ids.slice(7, 3)).to_pylist() == [(t or "").encode() for t in texts[7:10]]
    for word in (b"unbelievable", b"abababab" * 9, "fußgängerübergang".encode()):
        assert merges.encode_words([word])[0].tolist() == (merges.encode_word(word) if word not in ranks else [ranks[word]])


def test_digests_do_not_depend_on_blocks(rank_file, monkeypatch):
    merges, texts = bpe.Merges(bpe.read_ranks(rank_file)), pa.array(TEXTS, pa.string())
    whole = merges.digests(texts)
    monkeypatch.setattr(bpe, "_BLOCK", 60)
    assert merges.digests(texts).equals(whole)
    assert len(merges.digests(texts[:0])) == 0


def test_tokenizer_columns(spark, rank_file):
    tokens = bpe.Tokenizer(spark, rank_file)
    docs = _frame(spark, TEXTS).withColumn("ids", tokens.encode(F.col("text")))
    rows = docs.withColumn("raw", tokens.decode(F.col("ids"))).withColumn("found", tokens.digests(F.col("text"))).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        raw = (TEXTS[row.doc_id] or "").encode()
        assert bytes(row.raw) == raw
        assert tuple(row.found) == (len(row.ids), sha256(",".join(map(str, row.ids)).encode()).hexdigest(), sha256(raw).hexdigest())


def test_license_matches_with_places(spark):
    # Invented sentences around real notices.
    notice = "Licensed under the Apache License, Version 2.0"
    full = licenses.default_templates()[-4][1].replace("Software", "Program", 1)
    texts = [None, "", f"Été. {notice}.", "Licensed under the Banana License, Version 2.0.", f"intro words {full} more", "MIT License"]
    rows = licenses.license_scan(_frame(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(2, "Apache-2.0"), (4, "MIT")]
    by = {r.doc_id: r for r in rows}
    assert texts[2][by[2].begin:by[2].end] == notice and by[2].coverage == 1
    assert texts[4][by[4].begin:by[4].end] == full.rstrip(".") and 0.9 < by[4].coverage < 1


@pytest.mark.parametrize("name", ["BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0",
                                  "CC0-1.0", "Unlicense", "All-Rights-Reserved"])
def test_common_licenses_are_known(name):
    known = licenses.Templates(licenses.default_templates())
    for text in [t for n, t in [*license_texts.HEADERS, *license_texts.TEXTS.items()] if n == name]:
        assert [m[0] for m in known.scan(f"Some words. {text}\nOther words.")] == [name]


def test_adjacent_notices_are_both_found():
    # Invented lines that put two real notices side by side.
    notices = {"MIT": "Licensed under the MIT License", "Apache-2.0": "Released under the Apache License, Version 2.0"}
    known = licenses.Templates(licenses.default_templates())
    for names in (["MIT", "Apache-2.0"], ["Apache-2.0", "MIT"]):
        text = ". ".join(notices[n] for n in names)
        assert [(m[0], text[m[3]:m[4]]) for m in known.scan(text)] == [(n, notices[n]) for n in names]


@pytest.mark.parametrize("text, names", [
    ("Licensed under the Apache License 2.0", ["Apache-2.0"]), ("Licensed under MIT License", ["MIT"]),
    ("Distributed under the GNU GPL v3", ["GPL-3.0"]), ("released under GPLv2", ["GPL-2.0"]),
    ("available under version 2.1 of the GNU LGPL", ["LGPL-2.1"]), ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license", ["Apache-2.0", "MIT"]),
    ("Licensed under the GPL. 3 files follow", ["GPL"]), ("Licensed under an MIT-style license", []),
    ("Licensed under the Banana License 2.0", []), ("published under MIT Press", [])])
def test_notices_in_other_words(text, names):
    # Invented lines.
    assert [m[0] for m in licenses.Templates(licenses.default_templates()).scan(text)] == names


def _most_common_words(own, words):
    """Longest common subsequence, by the textbook table."""
    best = [[0] * (len(words) + 1) for _ in range(len(own) + 1)]
    for i, a in enumerate(own):
        for j, b in enumerate(words):
            best[i + 1][j + 1] = best[i][j] + 1 if a == b else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_alignment_matches_brute_force():
    """Licence texts with words dropped, added and changed at random, against every template without index or band."""
    known = licenses.Templates([*license_texts.HEADERS, *license_texts.TEXTS.items()])
    random = np.random.default_rng(4)
    for k, own in enumerate(known.words):
        if known.bands[k] < 3:
            continue
        words = own.copy()
        words[random.choice(len(own), 2, replace=False)] = 0
        words = np.insert(np.delete(words, random.integers(len(words))), random.integers(len(words) - 1), 0)
        text = np.concatenate((np.zeros(5, np.int64), words, np.zeros(5, np.int64)))
        starts = [start for other, start in known.candidates(text) if other == k]
        assert max((known.align(text, k, start) >= 0).sum() for start in starts) == _most_common_words(own, text)


def test_every_notice_is_found_and_nothing_in_an_empty_table(spark):
    known = licenses.Templates(licenses.default_templates())
    for name, notice in license_texts.NOTICES:
        text = notice.strip("[]")
        assert {m[0] for m in known.scan(f"Words before. {text}. Words after.")} == ({name} if name else set()), text
    # Invented line with a subject, an unusual verb and two licences.
    text = "This library is offered under the terms and conditions of the GNU Lesser General Public License v2.1 and the MIT License."
    assert [(m[0], text[m[3]:m[4]]) for m in known.scan(text)] == [("LGPL-2.1", text[:text.index(" and the MIT")]), ("MIT", "MIT License")]
    assert licenses.license_scan(_frame(spark, ["x"]).limit(0)).count() == 0


def test_repeated_short_templates_each_match():
    # Invented lines; the last template is not a known notice.
    for line in ("Released under the MIT License.", "All rights reserved.", "Use of this is free"):
        known = licenses.Templates([*licenses.default_templates(), ("Own", "Use of this is free")])
        text = "\n".join([line] * 3)
        assert [m[3] for m in known.scan(text)] == [i * (len(line) + 1) for i in range(3)]


def test_language_slopes_match_small_changes():
    network = language.Network.fresh(["a", "b", "c"], units=3)
    network = language.Network(network.languages, *[w.astype(np.float64) for w in network.weights])
    data, labels = np.random.default_rng(0).integers(97, 105, (6, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    for weight, slope in zip(network.weights, network.slopes(data, labels)[1]):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight[at] += 1e-3
        above = network.slopes(data, labels)[0]
        weight[at] -= 2e-3
        below = network.slopes(data, labels)[0]
        weight[at] += 1e-3
        assert abs((above - below) / 2e-3 - slope[at]) < 5e-3 * max(1, abs(slope[at]))


def test_language_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    network = language.train(language.sample(docs.where("doc_id % 2 = 0"), per_language=60), steps=160)
    found = docs.where("doc_id % 2 = 1").select("lang", language.predicted(network, F.col("text")).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.95
    odd = _frame(spark, [None, "", "123 !!"]).select(language.predicted(network, F.col("text")).alias("p")).collect()
    assert [(r.p.lang_pred, r.p.score) for r in odd] == [("und", 0.0)] * 3


def test_the_base_rule_counts_words_between_spaces(spark):
    # Invented text of 50 Chinese characters without a space.
    row = quality.rule_ledger(_frame(spark, ["".join(chr(0x4E00 + i) for i in range(50))])).select(
        "n_words", *[quality.fails(v, F.col("fail_bits")).alias(v) for v in ("v1", "v2")]).first()
    assert tuple(row) == (1, True, False)
