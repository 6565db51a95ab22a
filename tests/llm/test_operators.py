"""Text corpus operators on small made-up rows, against plain restatements and library results."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import (bpe, exact_dedup, language_model, licenses, mixing, personal_data, quality_model, simhash,
                         url_reputation)

SCHEMA = "doc_id long, text string, source string, keep_id string"  # keep_id clashes with a result's column
# Made-up rows: nulls, empty texts, repeats, a repeated id and a long text.
ROWS = [(1, "a b c", "x", "k"), (2, "a  b\nc", "x", "k"), (3, None, None, "k"), (4, "", "y", "k"), (5, "abc", "x", None),
        (6, "Released under the MIT License.\nmore text here", "y", "k"), (7, "word " * 30000, "y", "k"),
        (8, "mail me: jo.doe@example.com or +1 (017) 555-7713, 10.0.0.300", "x", "k"), (8, "again", "x", "k")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (7, 0), (8, 1), (4, None)], "doc_id long, quality int")


def test_exact_groups(docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(docs).collect()}
    assert got[1] == (2, 3, False) and got[2] == (2, 3, True) and got[5] == (2, 3, False)
    assert got[3] == (3, 2, True) and got[4] == (3, 2, False)


def test_near_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(-2**63, 2**63, 60)]
    for p in prints[:40]:
        for _ in range(5):
            prints.append(int(np.int64(p) ^ np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 63, 2))))
    links = simhash.near_links(spark.createDataFrame([(p,) for p in set(prints)], "fp long"), 3, 5)
    roots = dict(map(tuple, simhash.components(links).collect()))
    near = {p: [q for q in set(prints) if ((p ^ q) % 2**64).bit_count() <= 3] for p in set(prints)}
    for p in near:
        seen, queue = {p}, [p]
        while queue:
            queue += (new := set(near[queue.pop()]) - seen)
            seen |= new
        assert roots.get(p, p) == min(seen)


def test_mix_takes_near_the_targets(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 90 + 1).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 2 == 0, F.lit("b")).alias("source"))
    got = mixing.mix_counts(rows).toPandas()
    by = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by.taken - by.target) <= 180).all() and (got.taken <= 2 * got["size"]).all()
    assert abs(by.target.sum() - 1.5 * got["size"].sum()) < 1


def test_encoding_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text, row in zip([r[1] or "" for r in sorted(ROWS[:7])], bpe.encode_texts(docs).where("doc_id < 8").orderBy("doc_id").collect()):
        assert row.ids == library.encode(text, add_special_tokens=False).ids and row.decoded == text


def test_random_words_encode_alike_while_the_cache_turns_over(monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        automaton = bpe.Automaton(file.read())
    monkeypatch.setattr(bpe, "CACHE", 50)
    rng = np.random.default_rng(11)
    made_up = ["".join(rng.choice(list("aeinorst hlé=-1<\n"), 300)) for _ in range(200)]  # random letters, to need rare arcs
    for text in [*made_up, *made_up[:20], "a" * 3000, " " * 500 + "x", "<|endoftext|> x<|endoftext|>"]:
        ids = automaton.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids and automaton.decode(ids) == text
    assert len(automaton.known) <= 51 and len(automaton.known.older) <= 51


def test_every_character_splits_as_in_the_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        automaton = bpe.Automaton(file.read())
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(characters), 500):
        text = "".join(f"a{c}1{c}{c}. {c}" for c in characters[at:at + 500])
        assert automaton.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_language_model_counts_and_normalises(docs):
    got = {r.doc_id: r for r in language_model.log_probabilities(docs, F.col("doc_id") != 5).collect()}
    words = sum(len((t or "").split()) + 1 for d, t, *_ in ROWS if d != 5)
    assert {r.train_tokens for r in got.values()} == {words}
    assert (got[5].n_tokens, got[5].n_known) == (2, 1) and (got[3].n_tokens, got[3].n_known) == (1, 1)
    assert all(r.score < 0 for r in got.values())


def test_base_counts_match_brute_force():
    for text in ("a b c d e f a b c d e", "x x x x x x x", "", "a|b\n\na|b\n$", "é " * 9):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        got = quality_model.base_counts(text.encode())
        assert (got[0], got[1], got[4]) == (len(words), sum(map(len, words)), len(covered))


def test_models_licences_and_personal_data(docs, labels):
    assert quality_model.svm_scores(docs, labels).where("score between 0 and 1").count() == len(ROWS)
    assert quality_model.rule_verdicts(docs, labels).where("doc_id = 7 and base_failed and not kept").count() == 1
    assert [tuple(r)[:2] for r in licenses.scan(docs).collect()] == [(6, "MIT")]
    row = personal_data.find_personal_data(docs).where("n_email > 0").first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 0, 0, 1) and row.spans.startswith("email:9:27,phone:")


def test_personal_data_is_learnt_from_whole_texts(spark):
    # Made-up addresses: 600 in one text of more than 2,000 characters.
    mails = [f"user{i}@example.com" for i in range(600)]
    docs = spark.createDataFrame([(1, " and ".join(mails)), (2, "no digits"), (None, "call 5")], "doc_id long, text string")
    assert set(personal_data.sample_regions(docs, 10, 1000, 79)) == {*mails, "5"}
    assert len(personal_data.sample_regions(docs, 10, 500, 79)) == 500


def test_licence_texts_and_notices_anywhere_in_a_text(spark):
    # Made-up documents around real licence texts and notices.
    texts = dict(licenses.full_texts())
    cases = [(f"Copyright 2020 A. Person\n\n{text}\n\nsome other words", {name}) for name, text in texts.items()]
    cases += [
        ("Released under the MIT License. See LICENSE for details.", {"MIT"}),
        ("code\n# Licensed under the\n# Apache License,\n# Version 2.0.\nmore", {"Apache-2.0"}),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", {"LGPL-3.0"}),
        ("This work is licensed under the GNU Affero General Public License, version 3.", {"AGPL-3.0"}),
        ("Code is under the MIT License, prose is licensed under CC BY-SA 4.0.", {"MIT", "CC-BY-SA-4.0"}),
        (" ".join(texts["MIT"].split()[:120]), {"MIT"}), ("the general public is under the impression of work", set())]
    found = {i: set() for i in range(len(cases))}
    for r in licenses.scan(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")).collect():
        found[r.doc_id].add(r.license)
    assert found == {i: names for i, (_, names) in enumerate(cases)}


def test_url_rules(spark):
    urls = ["https://A.example.org/es/1?q", "http://x.org", "http://b.com/de/", "no url", None, "http://b.com/en"]
    got = url_reputation.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    assert [(r.host, r.path, r.rule) for r in got.orderBy("page_id").collect()] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("x.org", "", None), ("b.com", "/de/", "com/de/"),
        ("", "", None), ("", "", None), ("b.com", "/en", None)]


def test_undecided_pages_of_a_mostly_blocked_host_are_blocked(spark):
    # Made-up pages: a quarter of all decided ones are blocked, but 15 of 22 on one host.
    urls = (["http://bad.a.com/de/"] * 15 + ["http://bad.a.com/fr/"] * 7 + ["http://good.b.com/fr/"] * 38
            + ["http://bad.a.com/x", "http://good.b.com/x", "http://new.c.com/x"])
    got = url_reputation.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    assert {r.host: r.verdict for r in got.where("rule is null").collect()} == {
        "bad.a.com": "block", "good.b.com": "allow", "new.c.com": "allow"}


def test_sites_under_a_long_public_suffix_have_their_own_reputation(spark):
    # Made-up pages: one site's are blocked, another's allowed; m.a.co.uk and c.co.uk have no decided page.
    rules = (("a.co.uk", "/de/", "block"), ("b.co.uk", "/fr/", "allow"))
    urls = ["http://www.a.co.uk/de/"] * 20 + ["http://b.co.uk/fr/"] * 20 + ["http://m.a.co.uk/", "http://c.co.uk/"]
    got = url_reputation.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    share = {r.host: r.bad_share for r in got.collect()}
    assert share["m.a.co.uk"] > 0.9 and share["c.co.uk"] == pytest.approx(0.5)
    hosts = spark.createDataFrame([("x.a.co.uk",), ("co.uk",), ("a.example.com",), ("com",), ("",)], "host string")
    assert [tuple(r) for r in hosts.select(*url_reputation.split_host(F.col("host"))).collect()] == [
        ("a.co.uk", "co.uk"), ("co.uk", "co.uk"), ("example.com", "com"), ("com", "com"), ("", "")]


def test_empty_tables(docs, labels):
    none = docs.limit(0)
    for df in (exact_dedup.exact_groups(none), simhash.near_groups(none), mixing.mix_counts(none), bpe.encode_texts(none),
               language_model.log_probabilities(none, F.lit(True)), quality_model.svm_scores(none, labels),
               quality_model.rule_verdicts(none, labels), licenses.scan(none), personal_data.find_personal_data(none)):
        assert df.count() == 0
