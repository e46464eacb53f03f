"""Each corpus operator on small inputs: odd rows, exact results, held-out accuracy."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import frames
from tallyframe.llm.attention import new_model
from tallyframe.llm.licenses import fit_licenses, license_notices
from tallyframe.llm.line_templates import drop_recurring_lines
from tallyframe.llm.near_duplicates import BAND_ROWS, SLOTS, _promising, compare_sets, drop_near_duplicates, near_duplicates
from tallyframe.llm.neighbours import NeighbourGraph, usable_vectors
from tallyframe.llm.packing import END_ID, best_filling, pack_documents, plan_sequences
from tallyframe.llm.quality import fit_quality
from tallyframe.llm.scoring import score_texts, subword_ids, train_on_all
from tallyframe.llm.tokens import byte_bpe_ids, tokenizer_dir
from tallyframe.llm.toxicity import _term_lists, drop_toxic, fit_toxicity
from tallyframe.llm.url_templates import judge_urls

DOCS = "doc_id long, text string, id string, row int, score double"


def prose(rnd, n):
    return " ".join(rnd.choice("abcdefgh") + rnd.choice("aeiou") + rnd.choice("klmnprst") for _ in range(n))


def odd_documents():
    """Made-up rows with nulls, empty and very long texts, repeats and clashing columns."""
    rnd = random.Random(5)
    same = prose(rnd, 40)
    texts = [None, "", " \n\t", "one", same, same, same.upper(), prose(rnd, 60_000), "x" * 200_000, "a\0b c", "\n\n"]
    rows = [(i, t, "x", 1, 0.5) for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, same, None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_documents(), DOCS)


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_pass_every_operator(spark, odd, empty):
    docs = odd.limit(0) if empty else odd
    rows = 0 if empty else len(odd_documents())
    labels = spark.createDataFrame([(1, None), (None, 1), (4, 1), (7, 0)], "doc_id long, toxic int")
    clean = drop_recurring_lines(docs)
    assert (clean.columns, clean.count()) == (docs.columns, rows)
    assert drop_toxic(docs, labels).columns == docs.columns
    scores = docs.select(fit_toxicity(docs, labels).score(F.col("text")), fit_quality(docs).score(F.col("text"))).collect()
    assert len(scores) == rows and all(0 <= s <= 1 for r in scores for s in r)
    scored = score_texts(docs, F.col("doc_id") > 3).collect()
    assert len(scored) == rows and all(r.score < 0 and r.n_tokens > 0 for r in scored)
    packed = pack_documents(docs).collect()
    assert sum(r.piece == 0 for r in packed) == rows
    assert license_notices(docs).count() == 0
    found = {r.id: r.component for r in near_duplicates(docs).collect()}
    assert found == ({} if empty else {i: 4 if i in (4, 5, 6) else i for i in range(11)})
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == (0 if empty else rows - 2)


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(2)
    texts = []
    for _ in range(12):
        words = prose(rnd, rnd.choice([3, 8, 60, 200])).split()
        for _ in range(rnd.choice([1, 2, 12])):
            copy = words.copy()
            for _ in range(rnd.choice([0, 1, 3, 6])):
                copy[rnd.randrange(len(copy))] = rnd.choice(["new", "other", "zz"])
            texts.append(" ".join(copy))
    rnd.shuffle(texts)
    sets = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for _ in texts:  # spread the smallest number until nothing changes
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_a_pair_counts_although_its_sketches_agree_by_chance_in_an_earlier_band(spark):
    bands = np.arange(SLOTS // BAND_ROWS)
    row = {"sketch": bytes(SLOTS), "centre": 0, "shared": 90, "size": 100, "others": 0}
    one = row | {"id": 1, "root": 1, "bands": bands, "centre": 1}
    two = row | {"id": 2, "root": 2, "bands": np.where(bands < 3, -1, bands), "centre": 2}
    found = _promising(75).func(pd.Series([2, 3, 4]), pd.Series([[one]] * 3), pd.Series([[two]] * 3))
    assert found.tolist() == [[], [{"a": 1, "b": 2}], []]


def test_packed_pieces_restore_the_documents(spark):
    rnd = random.Random(3)
    texts = [prose(rnd, rnd.choice([0, 5, 30, 90, 400])) for _ in range(60)]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), capacity=128).collect()
    full = {i: np.append(byte_bpe_ids(t, tokenizer_dir()), END_ID).astype("<u4") for i, t in enumerate(texts)}
    sequences = {}
    for r in rows:
        assert zlib.crc32(full[r.id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, full.values()))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 128
    assert len(sequences) <= sum(map(len, full.values())) / 128 * 1.02 + 1


def test_plan_uses_each_piece_once():
    histogram = {700: 3, 324: 2, 300: 2, 24: 5, 1024: 4, 1: 1}
    used = {}
    for lengths, times in plan_sequences(histogram, 1024):
        assert sum(lengths) <= 1024 and times > 0
        for n in lengths:
            used[n] = used.get(n, 0) + times
    assert used == histogram


def test_filling_finds_the_only_one_without_waste():
    counts = np.zeros(1002, np.int64)
    counts[334:501:2], counts[333] = 2, 1
    assert best_filling(counts, 1001) == [334, 334, 333]


def test_fillings_match_an_exhaustive_search():
    rnd = random.Random(7)

    def every(lengths, gap):
        yield []
        for i, n in enumerate(lengths):
            if n <= gap:
                yield from ([n, *rest] for rest in every(lengths[i + 1:], gap - n))

    for _ in range(200):
        gap = rnd.randrange(1, 60)
        lengths = sorted((rnd.randrange(1, 40) for _ in range(rnd.randrange(9))), reverse=True)
        # Least waste first, then the largest pieces.
        want = max(every(lengths, gap), key=lambda filling: (sum(filling), filling))
        assert best_filling(np.bincount(lengths, minlength=gap + 1), gap) == want


def test_special_token_in_a_text_has_its_own_id():
    gap = " " * 1_000_000  # too long a run for the faster tokenizer
    for text in ("a <|endoftext|> b", f"a{gap}<|endoftext|> b"):
        ids = byte_bpe_ids(text, tokenizer_dir()).tolist()
        assert (ids[0], ids[-2:], ids.count(50_256)) == (64, [50_256, 275], 1)


def test_recurring_lines_go_but_copies_and_first_lines_stay(spark):
    rnd = random.Random(4)
    footer = "Thank you {} for reading this page of ours today number {}"
    texts = [f"{prose(rnd, 40)}\n{footer.format(name, i)}\n{prose(rnd, 40)}" for i, name in enumerate(["ann", "bob", "cy"])]
    copy = "\n".join(prose(rnd, 20) for _ in range(5))
    docs = spark.createDataFrame(list(enumerate([*texts, copy, copy, copy])), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got[0] == texts[0] and [got[i] for i in (3, 4, 5)] == [copy] * 3
    assert all(got[i] == "\n".join(texts[i].split("\n")[::2]) for i in (1, 2))


def test_recurring_lines_go_from_documents_that_are_no_near_duplicates(spark):
    rnd = random.Random(8)
    head, foot = prose(rnd, 12), prose(rnd, 12)
    texts = [f"{head}\n{prose(rnd, 20)}\n{foot}" for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {i: t.split("\n")[1] if i else t for i, t in enumerate(texts)}


def test_a_document_of_recurring_lines_alone_becomes_empty(spark):
    """Its only other line partner is then compared with a text without words."""
    rnd = random.Random(12)
    one, two = prose(rnd, 62).split(), prose(rnd, 62).split()
    changed = lambda words, at: " ".join([*words[:at], "zz", *words[at + 1:]])
    texts = [changed(one, 3), changed(two, 3), " ".join(one) + "\n" + " ".join(two), changed(one, 34)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: "", 3: ""}


def test_sets_without_shingles_are_linked_with_nothing(spark):
    texts = spark.createDataFrame([(1, ""), (2, " "), (3, "a b c d e f")], "id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (3, 2), (3, 3)], "a long, b long")
    assert {(r.a, r.b): r.linked for r in compare_sets(pairs, texts, 75).collect()} == {
        (1, 2): False, (1, 3): False, (3, 2): False, (3, 3): True}


def test_toxicity_learns_a_pair_of_harmless_terms(spark):
    """Made-up labels: two words are toxic together, and neither is alone."""
    rnd = random.Random(6)
    rows = []
    for i in range(1200):
        both = rnd.choice([(), ("zork",), ("blim",), ("zork", "blim")])
        words = prose(rnd, 20).split() + list(both)
        rnd.shuffle(words)
        rows.append((i, " ".join(words), int(len(both) == 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 900"))
    held = docs.where("doc_id >= 900").select("toxic", model.score(F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.95


def test_terms_of_a_large_batch_take_little_memory():
    texts = pa.array([prose(random.Random(i), 500) for i in range(40)] * 100)
    batch = pa.RecordBatch.from_arrays([pa.array([0] * len(texts)), texts], ["label", "text"])
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in _term_lists(iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 8 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_quality_separates_junk_without_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = docs.select("doc_id", fit_quality(docs).score(F.col("text")).alias("score")).join(labels, "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.97


def test_language_model_spells_unseen_words_and_knows_frequent_ones(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    extra = spark.createDataFrame([(-1, "the and of"), (-2, "qzx jjkq vvwx"), (-3, "")], docs.schema)
    got = {r.id: r for r in score_texts(docs.union(extra), F.col("doc_id") >= 0).where("id < 0").collect()}
    assert got[-1].score > got[-2].score and (got[-1].n_known, got[-2].n_known, got[-3].n_tokens) == (4, 1, 1)


def test_language_model_scores_words_by_those_before_them(spark):
    docs = spark.createDataFrame([(i, "red sun " * 20) for i in range(40)] + [
        (-1, "red sun red sun red sun"), (-2, "red red red sun sun sun")], "doc_id long, text string")
    got = {r.id: r.score for r in score_texts(docs, F.col("doc_id") >= 0).where("id < 0").collect()}
    assert got[-1] > got[-2] + 3


def test_language_model_learns_from_every_text(spark):
    rnd = random.Random(9)
    texts = [prose(rnd, 50) for _ in range(300)]
    ids = subword_ids(pa.array(texts), tokenizer_dir())[2]
    model = new_model(np.bincount(ids, minlength=50_257).astype(float))
    before = model.log_chances(ids, np.array([0, len(ids)])).mean()
    taught = spark.createDataFrame([(t,) for t in texts], "text string")
    assert train_on_all(model, taught, tokenizer_dir()) == len(ids) + len(texts)
    assert model.log_chances(ids, np.array([0, len(ids)])).mean() > before


def test_language_model_reads_the_texts_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(i, "red sun") for i in range(50)], "doc_id long, text string")
    assert score_texts(docs.mapInArrow(counted, docs.schema), F.col("doc_id") > 0).count() == 50
    assert read.value == 50


def test_licences_are_told_from_sentences_about_licences(spark):
    docs = spark.createDataFrame([
        (1, "code\nReleased under the MIT License.\nmore"), (2, "Licensed under the Apache License, Version 2.0."),
        (3, "My fishing license was released under the old rules."), (4, "All rights reserved."), (5, None)],
        "doc_id long, text string")
    assert sorted((r.id, r.paragraph, r.family) for r in license_notices(docs).collect()) == [
        (1, 1, "mit"), (2, 0, "apache")]


def test_licence_classifier_learns_from_every_ordinary_paragraph(spark):
    def weight_of_ordinary_text(n):
        paragraphs = spark.range(n).select(F.array(F.lit("red"), F.concat(F.lit("sun"), "id")).alias("words"))
        prior = fit_licenses(paragraphs).model.pi
        return np.exp(prior[0] - prior[1])
    assert weight_of_ordinary_text(6000) > 1.9 * weight_of_ordinary_text(3000)


def test_licence_classifier_reads_the_paragraphs_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    paragraphs = spark.range(3000).select(F.array(F.lit("red"), F.concat(F.lit("sun"), "id")).alias("words"))
    fit_licenses(paragraphs.mapInArrow(counted, "words array<string>"))
    assert read.value == 3000


def test_wrapped_and_common_licence_notices_are_found(spark):
    """Made-up documents: notices broken over lines, and a corpus in which two notices are frequent."""
    rnd = random.Random(9)
    gpl = ("code\n# This program is free software: you can redistribute it\n# and/or modify it under the terms of the GNU\n"
           "# General Public License as published by\n# the Free Software Foundation.\nmore")
    bsd = ("Redistribution and use in source and binary forms, with or\nwithout modification, are permitted provided that\n"
           "the following conditions are met:")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the Software)")
    texts = [gpl, bsd, *[mit, bsd.replace("\n", " ")] * 20, *(prose(rnd, 30) for _ in range(200)), gpl]
    docs = spark.createDataFrame([(i if i < 242 else 0, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = sorted((r.id, r.family) for r in license_notices(docs).select("id", "family").distinct().collect())
    assert found == [(0, "gpl"), *((i, "mit" if i % 2 == 0 and i > 1 else "bsd") for i in range(1, 42))]



def test_url_parts_and_rules(spark):
    urls = ["http://A.Example.ORG/es/1?x#y", "https://example.org/en/12", "http://org", "http://x.org/a", "x.com/fr/1",
            None, "", "ftp://b.com/de/", "http://b.com?/de/", "http://b.net/p/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(7, 1), (7, 1), (None, 0)], "number long, good int")
    got = {r.row.page_id: (r.host, r.path, r.rule) for r in judge_urls(pages, labels).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("example.org", "/en/12", "example.org/en/1"),
        2: ("org", "", None), 3: ("x.org", "/a", "org/"), 4: ("", "", None), 5: ("", "", None), 6: ("", "", None),
        7: ("b.com", "/de/", "com/de/"), 8: ("b.com", "", None), 9: ("b.net", "/p/7", None)}
    assert judge_urls(pages.limit(0), labels.limit(0)).count() == 0


def test_impure_templates_are_blocked(spark):
    """Made-up labels: everything below /ads/ is bad."""
    pages = spark.createDataFrame([(i, f"http://s.net/{'ads' if i % 2 else 'news'}/{i}") for i in range(200)], "id long, url string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "number long, good int")
    assert all((r.verdict == "block") == ("ads" in r.path) for r in judge_urls(pages, labels).collect())


def test_neighbour_recall_with_repeats_and_bad_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 12)).astype(np.float32)
    points[100:160] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    bad = [(5000, None), (5001, [0.0] * 12), (5002, [None] * 12), (5003, [float("nan")] * 12), (5004, [1.0]), (None, [1.0] * 12)]
    vectors = spark.createDataFrame(rows + bad, "id long, vector array<float>")
    graph = NeighbourGraph(vectors, "id", "vector", copies=6)
    asked = usable_vectors(vectors, "id", "vector").where("id % 50 = 0")
    got = {}
    for r in graph.search(asked, 5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    hits = 0
    for q, answers in got.items():
        far = np.sqrt(((points.astype(float) - points[q]) ** 2).sum(1))
        far[q] = np.inf
        best = np.lexsort((np.arange(len(far)), far))[:5]
        hits += len({i for i, _ in answers.values()} & set(best.tolist()))
        assert all(abs(far[i] - s) < 1e-9 for i, s in answers.values())
    assert len(got) == 30 and hits >= 0.9 * 150
    empty = NeighbourGraph(vectors.limit(0), "id", "vector", copies=6)
    assert empty.search(asked, 5).count() == 0


def test_search_starts_at_the_querys_own_vector(spark):
    points = np.random.default_rng(2).normal(size=(400, 8)).astype(np.float32)
    points[100:160] = points[0]
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<float>")
    graph = NeighbourGraph(vectors, "id", "vector", copies=6)
    graph.links = graph.links.limit(0)
    got = graph.search(vectors.where("id = 159"), 5).collect()
    assert sorted((r.id, r.score) for r in got) == [(i, 0) for i in (0, 100, 101, 102, 103)]


def test_rows_are_found_by_key_whatever_the_bitmap_says(spark, monkeypatch):
    docs = spark.range(500).select(F.col("id"), F.lit("text").alias("text"))
    wanted = docs.where("id % 7 = 0").select("id")
    for marks in (64, 1 << 16):
        monkeypatch.setattr(frames, "MARKS", marks)
        assert sorted(r.id for r in frames.rows_with(docs, wanted).collect()) == list(range(0, 500, 7))
        assert frames.rows_with(docs, wanted.limit(0)).count() == 0
