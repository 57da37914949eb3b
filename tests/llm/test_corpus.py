"""Corpus operators against plain versions, on small documents that are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash

from shipshape.llm import personal_data, quality_rules, simhash_dedup, toxicity
from shipshape.llm.components import connected_components
from shipshape.llm.decontamination import find_leaks
from shipshape.llm.quality_classifier import score_quality
from shipshape.llm.secret_scan import KINDS, find_secrets
from shipshape.llm.source_mixing import mix_sources
from shipshape.llm.url_filter import SITES, SPAM_HOSTS, judge_urls

DOCS = "doc_id long, text string, source string, score string"
ODD = [(None, None, None, "x"), (1, "", "a", None), (1, "", "a", None), (2, None, "a", "y"), (3, "one", None, "y"), (4, " \n\t\n", "b", "z"),
       (5, "A line that comes again and again in all of these texts.\n" * 3 + "word " * 4000, "b", "z")]
SENTENCE = "the quick brown fox jumps over the lazy dog while seven wizards watch it from afar"


def docs(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema)


def test_fingerprint_follows_its_definition():
    for text in ("", "A b", "The Éé cat\x0bsat on the mat. the cat sat", "x " * 50 + "y z"):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert simhash_dedup.fingerprint(text) % (1 << 64) == want


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    bases = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    fps = np.unique([b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, n, replace=False))) for b in bases for n in (0, 1, 2, 3, 4) for _ in range(4)])
    root = list(range(len(fps)))
    for i, j in zip(*np.nonzero(np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 3)):
        root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    distinct = spark.createDataFrame([(int(f),) for f in fps.view(np.int64)], "fp long")
    for chunk in (4, 2048):  # small chunks split every key
        parts = {r["node"]: r["component"] for r in connected_components(simhash_dedup.fingerprint_links(distinct, 3, chunk)).collect()}
        got = [parts.get(int(f), int(f)) for f in fps.view(np.int64)]
        assert len(set(zip(got, root))) == len(set(got)) == len(set(root))


def test_reworded_benchmark_items_are_found(spark):
    item = "On Monday the farmer sells 12 apples and Anna buys 3 kg of pears, so how many apples are left for Anna after 12 days"
    other = item.replace("12", "40").replace("Anna", "Peter").replace("3 kg", "7 kg")
    torn = item.replace("Anna buys", "Peter buys").replace("sells 12", "sells 40")  # one value became two
    rows = [(1, f"before it {item} after it"), (2, other), (3, SENTENCE), (4, torn), (5, item[:60])]
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    found = {r["doc_id"]: r["same_values"] for r in find_leaks(docs(spark, rows, "doc_id long, text string"), items).collect()}
    assert found == {1: True, 2: False}


def test_names_that_open_sentences_and_changed_capitals(spark):
    item = "Anna has 12 apples. Ben gives her 5 more. How many apples does Anna have now?"
    other = item.replace("Anna", "Maria").replace("Ben", "Tom").replace("12", "1,250").replace("5", "2.5")
    rows = [(1, item.lower()), (2, item.replace(" ", "\n")), (3, other), (4, item.upper()), (5, SENTENCE)]
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    found = {r["doc_id"]: (r["share"], r["same_values"]) for r in find_leaks(docs(spark, rows, "doc_id long, text string"), items).collect()}
    assert found == {1: (1.0, True), 2: (1.0, True), 3: (1.0, False), 4: (1.0, True)}


def test_short_benchmark_items_are_found_inside_documents(spark):
    rows = [(1, f"{SENTENCE}. Who wrote Hamlet? {SENTENCE}"), (2, f"{SENTENCE}. Who wrote Faust? {SENTENCE}"), (3, "Who wrote Hamlet?")]
    items = spark.createDataFrame([(7, "Who wrote Hamlet?"), (9, SENTENCE + " every day")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs(spark, rows, "doc_id long, text string"), items, least_share=1.0).collect()}
    assert found == {(1, 7), (3, 7)}


def test_secret_spans_and_owners(spark):
    key, shared = "aZ3kd93jKx82mQ", "q8Wn3vB7xL0pRt"  # invented values
    text = f"é password: '{key}' token=ab AKIA{'Z9' * 9} {'0af' * 9} secret = {shared}"
    found = find_secrets(docs(spark, [(1, text, "a", ""), (2, f"token={shared}", "b", ""), (3, None, "b", "")])).orderBy("doc_id").collect()
    patterns = [(k, re.compile(k.pattern, re.ASCII)) for k in KINDS[:3]]
    want = sorted((m.start(), i, m.end()) for i, (k, p) in enumerate(patterns) for m in p.finditer(text) if len(m[k.group]) >= k.least)
    assert [(s["start"], s["rank"], s["end"]) for s in found[0]["spans"]] == want and len(want) == 4
    assert {text[s["start"]:s["end"]][:6]: s["verdict"] for s in found[0]["spans"] if s["rank"] == 0} == {"passwo": "live", "secret": "copied"}
    assert found[2]["spans"] == []


def test_mirrored_secrets_stay_live_and_pasted_ones_do_not(spark):
    own, pasted = "sk-aZ3kd93jKx82mQw7Rt5u", "sk-q8Wn3vB7xL0pRtz4Ks6y"  # invented values
    rows = [(1, f"key {own}", "a", ""), (2, f"key {own}", "b", ""), (3, f"again {own}", "b", "")]
    rows += [(i, f"example {i} {pasted}", "hot", "") for i in range(10, 30)]
    found = {r["doc_id"]: r["spans"][0]["verdict"] for r in find_secrets(docs(spark, rows)).collect()}
    assert found == {i: "live" if i < 10 else "copied" for i in found} and len(found) == 23


def test_short_and_repetitive_passwords_can_be_live(spark):
    # Invented logins and passwords.
    texts = ["ftp://joe:k3yX9a@host", "ftp://ann:aabbaabbaabb@host", "password=q7Rt2x", "password=aaaaaaaa"]
    found = find_secrets(docs(spark, [(i, t, "a", "") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [r["spans"][0]["verdict"] for r in found] == ["live", "live", "live", "weak"]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i * i % 97), "abc"[i % 3] if i % 7 else None, "") for i in range(600)]
    mixed = mix_sources(docs(spark, rows)).toPandas()
    by = mixed.assign(taken=mixed["size"] * mixed["copies"], source=mixed["source"].fillna("-")).groupby("source").agg(
        {"taken": "sum", "target": "first", "source_size": "first"})
    assert ((by["taken"] - by["target"]).abs() <= 5).all() and by["target"].sum() == pytest.approx(1.5 * by["source_size"].sum())
    assert mixed["copies"].between(0, 2).all() and (by["target"] <= 2 * by["source_size"]).all()


def test_url_rules(spark):
    urls = {"http://WWW.Example.com/en/1?x": "www.example.com/en/", "https://a.example.com/en/": "example.com/en/", "https://x.com/de#t": "com/",
            "http://b.net/fr/": "net/fr/", "http://casino-win.org/en/": "casino", "http://good.org/casino": None, "com/": None, "http://x.com": None, None: None}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame([*SITES, *SPAM_HOSTS], "name string, verdict string, pattern string, literals array<string>, rank int")
    assert [r["name"] for r in judge_urls(pages, rules).orderBy("page_id").collect()] == list(urls.values())


def test_disguised_personal_data():
    text = "ask john (at) mail [dot] example.org or jоhn@exаmple.com, or plus one two three four five six seven eight nine zero one; a@b.co"
    known = personal_data.identifiers(text)
    assert [text[s.start:s.end] for s in known if s.rank == 0][-1] == "a@b.co"
    found = {text[s.start:s.end] for s in personal_data.disguised(text, known)}
    assert {"john (at) mail [dot] example.org", "plus one two three four five six seven eight nine zero one"} <= found
    assert hashlib.sha256(b"").hexdigest()[:4] == "e3b0" and personal_data.identifiers("1.2.3.400 4111 1111 1111 1112") == []


def test_partly_spelled_numbers():
    # Invented numbers.
    for number in ("+49 170 five five five one two three four", "4111 1111 1111 one one one one", "4111-1111-one one one one-1111"):
        text = f"it is {number}, 12 times"
        assert [text[s.start:s.end] for s in personal_data.disguised(text, personal_data.identifiers(text))] == [number]
    assert personal_data.digit_edits("on 12 3 2020, 4 of 5") == []


def test_repeated_words_by_brute_force():
    rng = np.random.default_rng(5)
    for n in (0, 4, 5, 6, 60):
        words = [str(w) for w in rng.integers(0, 2, n)]
        windows = [tuple(words[i:i + 5]) for i in range(n - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality_rules.repeated_words(words) == len(covered)


def test_learned_scores_on_held_out_documents(spark):
    rng = np.random.default_rng(8)
    plain = lambda: " ".join(f"word{rng.integers(0, 300)}" for _ in range(30)) + "."
    rows, labels = [], []
    for i in range(400):
        toxic, bad = i % 5 == 0, i % 4 == 0
        text = f"{plain()}\n{'You nasty thing. ' if toxic else ''}{plain()}"  # made-up insult
        rows.append((i, text.replace(" ", " ### ") if bad else text))
        labels.append((i, int(not bad), int(toxic)))
    table, marks = docs(spark, rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    quality = {r["doc_id"]: r["score"] >= 0.5 for r in score_quality(table, marks).collect()}
    offence = {r["doc_id"]: r for r in toxicity.score_toxicity(table, marks).collect()}
    assert sum(quality[i] == (i % 4 != 0) for i in range(400)) >= 390
    assert sum((offence[i]["score"] >= 0.7) == (i % 5 == 0) for i in range(400)) >= 390
    span = offence[5]["offending"][0]
    assert "nasty" in dict(rows)[5][span["start"]:span["end"]]
