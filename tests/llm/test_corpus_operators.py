"""Corpus operators against brute force, on rows made up for these tests.

The rows include nulls, empty and very long texts, repeats and clashing column names.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobmart.llm import decontamination, licenses, near_duplicates, packing, pii, quality, sharding, token_counts, toxicity, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
rng = np.random.default_rng(1)
VOCABULARY = [f"w{i}" for i in range(400)]
BASE = list(rng.choice(VOCABULARY, 60))
#: Made-up texts: near copies of one text, exact copies, short, empty, null and long ones.
TEXTS = [
    " ".join(BASE), " ".join(BASE[:-1] + ["changed"]), " ".join(BASE[:-2]), " ".join(BASE).upper(), None, "", "  \n ", "two words", "Two  words",
    "a b c d e " * 8, "It's 12 <|endoftext|> café x  \n\n y", "# | # |", "line one is here\nline one is here\n\n\nother", "x" * 30_000,
    " ".join(rng.choice(VOCABULARY, 6000)),
] + [" ".join(rng.choice(VOCABULARY, n)) for n in rng.integers(1, 80, 40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 3 else None, -1.0) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def _split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(docs, none):
    sets = []
    for text in TEXTS:
        words = _split(_lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))})
    group = list(range(len(TEXTS)))
    for a, b in combinations(range(len(TEXTS)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(TEXTS))}
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_near_duplicates_accept_repeated_and_null_ids(spark):
    text = " ".join(BASE)
    rows = spark.createDataFrame([(7, text), (7, text), (9, text), (None, text)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(rows).collect()), key=str)
    assert got == [(7, 7, True), (7, 7, True), (9, 7, False), (None, None, True)]


def test_near_duplicates_among_many_texts_of_one_template(spark):
    # Made-up texts: all hold the template, but only the last two have so little else that they are near copies.
    template = " ".join(f"t{i}" for i in range(104))
    texts = [" ".join([template, *(f"own{i}x{k}" for k in range(40 if i < 600 else 14))]) for i in range(602)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert got == {i: min(i, 600) for i in range(602)}


def test_passages_match_a_scan_of_all_windows(spark, docs, none):
    items = [" ".join(BASE[5:25]), "Two words", None, "", " ".join(BASE[5:25]), "nowhere " * 12]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = {}
    for i, text in enumerate(TEXTS):
        words, hit, found = pattern.findall(_lower(text)), set(), set()
        for item, passage in enumerate(items):
            test = pattern.findall(_lower(passage))
            for k in range(max(len(test) - 9, 1 if test else 0)):
                window = test[k : k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        want[i] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.contamination(docs, tests).collect()}
    assert got == want
    assert decontamination.contamination(none, tests).count() == 0


def test_proximity_finds_a_passage_with_two_words_changed(spark):
    passage = [f"p{i}" for i in range(10)]
    changed = ["before"] * 5 + passage[:3] + ["other"] + passage[4:8] + ["thing"] + passage[9:]
    docs = spark.createDataFrame([(1, " ".join(changed)), (2, "p1 p2 nothing else")], "doc_id long, text string")
    tests = spark.createDataFrame([("t", " ".join(passage))], "item_id string, text string")
    found = decontamination.find_passages(decontamination.build_index(docs), tests).select("doc_id", "kind").distinct().collect()
    assert [tuple(r) for r in found] == [(1, "near")]


def test_documents_with_reworded_passages_are_dropped(spark, scratch):
    # Made-up passage; the first document changes every ninth word, the last has its words far apart or only once.
    passage = [f"p{i}" for i in range(40)]
    texts = [" ".join(w if i % 9 else "other" for i, w in enumerate(passage)), "p1 p2 nothing else", " filler ".join(passage), "again and again"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([("t", " ".join(passage)), ("r", "again and " * 5)], "item_id string, text string")
    tests.write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in decontamination.contamination(docs, tests, proximity=True).collect()}
    assert [(found[i].n_hit, found[i].n_near_hit > 0, found[i].n_near_items) for i in range(4)] == [(0, True, 1)] + [(0, False, 0)] * 3
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()) == [1, 2, 3]


def test_token_counts_and_pieces_equal_the_tokenizers(docs, none):
    from tokenizers import Tokenizer

    counts = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, f"{TOKENIZERS}/byte_bpe_50k.json").collect()}
    assert got == {i: (len((t or "").encode()), len(counts.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}

    words = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    packed = packing.pack_documents(docs).toPandas().sort_values(["doc_id", "piece"])
    for i, text in enumerate(TEXTS):
        ids = np.array(words.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        rows = packed[packed["doc_id"] == i]
        assert list(zip(rows["start"], rows["length"], rows["ids_crc32"])) == [
            (s, min(2048, len(ids) - s), zlib.crc32(ids[s : s + 2048].tobytes())) for s in range(0, len(ids), 2048)]
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["length"].sum() <= 2048 and (rows["offset"] == rows["length"].cumsum() - rows["length"]).all()
    assert packing.pack_documents(none).count() == 0


def test_packing_in_several_levels_places_every_piece(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 50)
    lengths = rng.integers(1, 2049, 400).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], packing.PIECE)
    packed = packing.pack_pieces(pieces).toPandas()
    assert sorted(packed["doc_id"]) == list(range(400))
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
    assert packed["sequence_id"].nunique() <= 1.1 * sum(lengths) / 2048 + 1


def test_shards_hold_every_row_once(docs, none):
    repeated = docs.unionByName(docs.filter("doc_id < 5"))
    rows = sharding.shuffle_into_shards(repeated, shards=4, bucket_bytes=20_000).toPandas()
    assert sorted(rows["doc_id"]) == sorted([*range(len(TEXTS)), *range(5)])
    sizes = rows.groupby("shard")["slot"].agg(["count", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["max"] == sizes["count"] - 1).all()
    assert sharding.shuffle_into_shards(none).count() == 0


def test_archives_return_what_was_written(spark, scratch):
    html = ["<p>é</p>" * 30, "<p>é</p>" * 30, None, "", "short", "short", "head\r\n\r\nbody " * 5000]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, payload string")
    index = warc.write_archives(warc.first_copies(pages), scratch)
    got = {r.record_id: r for r in warc.read_records(index).collect()}
    assert [got[i].record_type for i in range(7)] == ["response", "revisit"] + ["response"] * 5
    assert got[1].refers_to == 0 and got[1].payload_digest == hashlib.sha256(html[1].encode()).hexdigest()
    assert all(got[i].payload == (html[i] or "") for i in range(7) if i != 1)
    assert [r.record_id for r in warc.read_records(index.filter("record_id = 4")).collect()] == [4]


def test_archives_keep_every_payload_of_a_repeated_page(spark, scratch):
    a, b, c = "<p>a</p>" * 30, "<p>b</p>" * 30, "<p>c</p>" * 30
    pages = spark.createDataFrame([(1, "u", a), (2, "u", c), (5, "u", a), (5, "u", b), (5, "u", c), (None, "u", a)], "page_id long, url string, html string")
    got = warc.read_records(warc.write_archives(warc.first_copies(pages), scratch)).collect()
    assert sorted(((r.record_id, r.refers_to, r.payload) for r in got), key=str) == sorted(
        [(1, None, a), (2, None, c), (5, 1, None), (5, None, b), (5, 2, None), (None, None, a)], key=str)


def test_quality_measures_and_exact_bounds(docs):
    got = {r.doc_id: r for r in quality.measure(docs).collect()}
    for i, text in enumerate(TEXTS):
        words, lines, seen, repeats = _split(text), (text or "").split("\n"), {}, set()
        for k in range(len(words) - 4):
            seen.setdefault(tuple(words[k : k + 5]), []).append(k)
        for places in seen.values():
            repeats |= {p + k for p in places for k in range(5)} if len(places) > 1 else set()
        dup = sum(bool(_split(line)) and line in lines[:k] for k, line in enumerate(lines))
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeats))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
    assert quality.at_most(0, 100, 0.05) == pytest.approx(0.95**100)
    assert quality.at_most(2, 500, 0.02) == pytest.approx(sum(np.prod([(500 - j) / (j + 1) for j in range(k)]) * 0.02**k * 0.98 ** (500 - k) for k in range(3)))
    good, poor = np.bincount([2] * 900 + [40], minlength=101), np.bincount([80] * 50, minlength=101)
    assert 40 <= quality.certified_cutoff(good, poor, 0.01, 0.05) < 80
    assert quality.certified_cutoff(good[:1] * 0, poor, 0.01, 0.05) == 100


def test_the_machine_learns_a_pair_that_no_sum_of_weights_can():
    x = np.array([[0, 0], [0, 1], [1, 0], [1, 1]] * 200, np.float32)
    toxic = (x[:, 0] == x[:, 1]).astype(np.float32) * (x[:, 0] == 1)
    toxic[(x == 0).all(1)] = 1  # both or neither
    model = toxicity.fit(np.array([1, 2]), x, toxic)
    raw = model.bias + x @ model.weights + 0.5 * ((x @ model.vectors) ** 2 - x @ model.vectors**2).sum(1)
    assert ((raw > 0) == (toxic > 0)).all()


def test_training_finds_a_pair_whose_words_say_nothing_alone(spark):
    # Made-up texts that are toxic if they hold both of two common words, or neither.
    rows = []
    for i in range(3000):
        first, second = (int(x) for x in rng.integers(0, 2, 2))
        rows.append((i, " ".join([*rng.choice(VOCABULARY, 30), *["alpha"] * first, *["bravo"] * second]), int(first == second)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.select("doc_id", "toxic").filter("doc_id < 2400"))
    scored = toxicity.score(table.filter("doc_id >= 2400"), model, ["doc_id", "toxic"]).toPandas()
    assert ((scored["score"] > 0.5) == (scored["toxic"] == 1)).mean() > 0.95
    assert toxicity.score(table.limit(0), toxicity.train(table.limit(0), table.limit(0)), ["doc_id"]).count() == 0


def test_toxicity_scores_unseen_documents(spark, docs):
    # Made-up insults mark the toxic half.
    rows = [(i, " ".join(rng.choice(VOCABULARY, 30)) + (" you clotpole" if i % 2 else ""), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.select("doc_id", "toxic").filter("doc_id < 300"))
    scored = toxicity.score(table.filter("doc_id >= 300"), model, ["doc_id", "toxic"]).toPandas()
    assert ((scored["score"] > 0.5) == (scored["toxic"] == 1)).mean() > 0.98
    odd = toxicity.score(docs, model, ["doc_id"]).toPandas()
    assert len(odd) == len(TEXTS) and odd["score"].between(0, 1).all()


def test_licences_by_position(spark):
    # Made-up notices.
    texts = ["x CC-BY all rights reserved. All Rights Reserved", "Licensed under the Apache License, Version 2.0", None, "", "rights all reserved by cc",
             "the GNU General Public License " * 3]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [sorted(p.start for p in r.places if p.base) for r in rows] == [[1, 3, 6], [], [], [], [], [2, 7, 12]]
    assert [list(r.labels) for r in rows] == [["cc-by", "reserved"], ["apache-2.0"], [], [], [], ["gpl"]]
    assert rows[1].score == 1.0 and rows[2].score == 0.0


def test_licence_texts_and_identifiers_without_a_name(spark):
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted", "// SPDX-License-Identifier: MIT",
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)", "Permission is hereby granted to enter", "Attribution-NonCommercial 4.0 International"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [list(r.labels) for r in rows] == [["mit"], ["bsd"], ["mit"], ["apache-2.0", "mit"], [], ["cc-by-nc"]]


def test_personal_data_spans_and_redaction(spark):
    # Invented addresses and numbers.
    texts = ["\U0001f600 a@b.c_x@y.z", "1.2.3.4.5 999.1.1.1", "4337 1665 9846 4399", "+1 (988) 555-2485, +1 2", None, "password=abc12345", "9" * 20_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = pii.find_personal_data(docs).orderBy("doc_id").collect()
    spans = [[tuple(s) for s in r.spans] for r in found]
    assert spans[:2] == [[("email", 2, 7), ("email", 7, 13)], [("ip", 0, 7)]]
    assert spans[3:5] == [[("phone", 0, 17)], []] and spans[6] == []
    clean = pii.redact(pii.find_personal_data(docs)).orderBy("doc_id").collect()
    assert clean[0].text == "\U0001f600 [email][email]" and clean[3].text == "[phone], +1 2" and clean[0].kind == "kept"
    chance, reliability = pii.estimate_labels(np.array([[1, 1, 0], [-1, -1, 0], [1, -1, 0]]), np.array([50.0, 50.0, 2.0]))
    assert chance[0] > 0.9 > 0.1 > chance[1] and (reliability[:2] > 0.8).all()


def test_long_secrets_are_redacted_whole(spark):
    # Invented tokens.
    texts = ["token=" + "aB3-" * 50 + " end", "token=" + "x" * 100 + "7 end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in pii.redact(pii.find_personal_data(docs)).orderBy("doc_id").collect()] == ["[secret] end"] * 2


def test_the_classifier_decides_on_secrets_and_local_phones(spark):
    # Invented addresses, numbers and passwords.
    texts = [f"write to mail a{i}@gmail.com or phone +1 (988) 555-24{i:02d}" for i in range(40)]
    texts += [f"user login password: abc{i}xyz" for i in range(10, 20)] + ["login password: correcthorsebattery", "tel. 0988 555 248", "version token: release", "call 12 times 3", "the key ghp_" + "a1B2" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in pii.redact(pii.find_personal_data(docs)).orderBy("doc_id").collect()]
    assert clean[-5:] == ["login [secret]", "tel. [local_phone]", "version token: release", "call 12 times 3", "the key [access_key]"]
