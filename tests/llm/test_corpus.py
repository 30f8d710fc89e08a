"""Each text operator against a plain calculation, on small rows with odd ones among them.

All texts, addresses and numbers here are made up for the tests.
"""

import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cuadre.llm import (language_model, line_dedup, mixing, near_text, near_vectors, personal_data, quality, subwords,
                        toxicity, url_rules)

WORDS = ["the", "of", "river", "stone", "and", "light", "Green", "walks", "over", "hill", "to", "a", "small", "house", "was"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, c0 int"


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


TEXTS = [None, "", "   ", "word", "the the the the the the the the the the the the", prose(1, 60), prose(1, 60), prose(1, 59) + " end",
         prose(2, 3000), "Same line\nother " + prose(3, 30), "  SAME LINE \t\n\n" + prose(4, 30), "née Ünïcode \U0001F600 ▁x\x00 " + prose(5, 12),
         "### $$$ %%% &&& ### $$$ %%% &&& ### $$$ %%%", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "a", "b"][i % 3], 7, "taken name", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, prose(6, 20), None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_match_plain_counts(docs, none):
    for row in quality.quality_report(docs.where("doc_id is not null")).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {i + k for i, r in enumerate(runs) if Counter(runs)[r] > 1 for k in range(5)} if len(runs) < 500 else None
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert twice is None or row.n_repeat_words == len(twice)
    kept = quality.keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert {5, 8, 9} <= {r.doc_id for r in kept.collect()} and not {0, 1, 2, 3, 4, 12} & {r.doc_id for r in kept.collect()}
    assert quality.keep_good_texts(none).count() == 0


def test_stop_words_are_not_asked_of_other_alphabets(spark):
    russian, nonsense = (" ".join(np.random.default_rng(0).choice(words.split(), 150)) for words in
                         ("река камень свет идёт через холм дом был маленький зелёный лес поле утро вечер", "stone river light walks hill house small green wood field morning evening"))
    kept = quality.keep_good_texts(spark.createDataFrame([(1, russian), (2, nonsense)], "doc_id long, text string"))
    assert [r.doc_id for r in kept.collect()] == [1]


def test_common_lines_go_from_every_text(docs, none):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").lower()
    rows = docs.collect()
    held = Counter(k for r in rows for k in {key(x) for x in (r.text or "").split("\n")})
    found = line_dedup.line_report(docs, min_documents=2).collect()
    want = Counter((r.doc_id, "\n".join(x for x in (r.text or "").split("\n") if not key(x) or held[key(x)] < 2)) for r in rows)
    assert Counter((r.doc_id, r.text or "") for r in found) == want
    assert line_dedup.drop_common_lines(docs).columns == docs.columns
    assert line_dedup.line_report(none).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(0).integers(1, 2**63, 5000, np.uint64)
    assert sorted(line_dedup.numbers(line_dedup.perfect_hash(np.unique(keys)), np.unique(keys))) == list(range(len(np.unique(keys))))


def test_mix_comes_near_capped_targets(spark, none):
    rows = [(i, prose(i, 5 + i % 9), "abc"[i % 3] if i % 7 else None) for i in range(600)] + [(900, "one word", "tiny")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(table, mixing.cyclic_weights(table, (5, 2, 1)), seed=3).toPandas()
    again = mixing.mix_plan(table.repartition(5), mixing.cyclic_weights(table, (5, 2, 1)), seed=3).toPandas()
    assert plan.sort_values("doc_id").values.tolist().__repr__() == again.sort_values("doc_id").values.tolist().__repr__()
    plan["taken"] = plan["size"] * plan["copies"]
    for _, own in plan.groupby("source", dropna=False):
        assert own["target"].iloc[0] <= 3 * own["size"].sum() + 1e-6
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= own["size"].max()
    assert plan.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(plan["size"].sum())
    assert mixing.mix_documents(table, mixing.cyclic_weights(table, (1,))).columns == table.columns
    assert mixing.mix_documents(none, mixing.cyclic_weights(none, (1,))).count() == 0


def test_near_duplicates_match_all_pairs(docs, none):
    rows = {r.doc_id: r for r in near_text.near_duplicates(docs.where("doc_id is not null"), width=2).collect()}
    sets = {i: set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()} for i, w in ((i, (t or "").encode().lower().split()) for i, t in enumerate(TEXTS))}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in rows.items()} == group
    kept = near_text.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(5) == 1 and {0, 1, 2, None} <= set(ids) and 6 not in ids  # row 5 comes twice, and once more under id 6
    assert near_text.near_duplicates(none).count() == 0


def test_near_vectors_match_all_pairs(spark):
    r = np.random.default_rng(1)
    base = r.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + 0.05 * r.normal(size=(20, 16)), base[:3]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None] * 16, 1), (104, base[0].tolist(), None), (105, [1.0], 1)]
    found = {r.vec_id: r.n_links for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = (np.arange(len(x))[:, None] - np.arange(len(x))) % 2 == 0
    want = ((u @ u.T >= 0.93) & same).sum(1) - 1
    assert found == dict(enumerate(want)) | dict.fromkeys(range(100, 106), 0)


def test_one_tiny_vector_spoils_no_link(spark):
    x = np.random.default_rng(3).normal(size=(60, 16)).repeat(2, axis=0)
    x[7] *= 1e-200
    found = near_vectors.near_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int"))
    assert {r.n_links for r in found.collect()} == {1}


def test_near_vectors_of_few_directions_match_all_pairs(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(1600, 8)) @ r.normal(size=(8, 128))
    found = {v.vec_id: v.n_links for v in near_vectors.near_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert found == dict(enumerate((u @ u.T >= 0.93).sum(1) - 1))


def test_probes_reach_the_recall_asked_for_with_few_lists():
    r = np.random.default_rng(4)
    x = near_vectors._scaled(np.repeat(r.normal(size=(3000, 64)), 2, axis=0) + 0.2 * r.normal(size=(6000, 64)))
    q = near_vectors.fit_quantiser(x[r.permutation(6000)], 64)
    far = ((x[:, None] - q.coarse[None]) ** 2).sum(2)
    cell = far.argmin(1)
    border = near_vectors._borders(q, far, cell)
    a, b = np.nonzero((x @ x.T >= 0.93) & ~np.eye(6000, dtype=bool))
    asks = border <= near_vectors.probe_reach(q, x[r.permutation(6000)], 0.93)
    assert len(a) > 3000 and asks[a, cell[b]].mean() >= 0.98 and asks.sum(1).mean() < 32
    assert (border <= near_vectors.probe_reach(q, x, 0.93, recall=1))[a, cell[b]].all()


def test_pieces_are_those_of_the_library_and_decode(spark, docs, none):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    v, library = subwords.Vocabulary(file), sentencepiece.SentencePieceProcessor(model_file=file)
    ids = np.arange(len(TEXTS)).astype(np.uint64)
    plain = subwords.encode(v, pa.array(TEXTS), ids, 0.0, 0, 4).to_pylist()
    assert all(p == library.encode(t or "") for p, t in zip(plain, TEXTS) if "▁" not in (t or ""))
    dropped = subwords.decode_documents(subwords.encode_documents(docs, chance=0.3, seed=1)).collect()
    assert all(r.decoded == (r.text or "") for r in dropped) and len(dropped) == docs.count()
    assert any(r.doc_id == 8 and r.pieces != plain[8] for r in dropped)
    copies = subwords.encode_documents(spark.createDataFrame([(8, TEXTS[8])] * 5, "doc_id long, text string").coalesce(1)).collect()
    assert len({tuple(r.pieces) for r in copies}) == 5
    assert subwords.decode_documents(subwords.encode_documents(none)).count() == 0


def test_language_model_is_a_distribution_and_beats_single_words(spark, docs, none):
    model = language_model.fit_language_model(docs)
    known = sorted({w.lower() for r in docs.collect() for w in (r.text or "").encode().split()})
    tokens, first = language_model._tokens(pa.array([b" ".join(known).decode()]))
    for context in (tokens[:1], tokens[-2:-1], np.array([12345], np.uint64)):
        _, score = language_model.token_scores(model, np.append(tokens, np.uint64(99)), np.repeat(context, len(tokens) + 1))
        assert (10**score).sum() == pytest.approx(1, abs=1e-6)
    total = language_model.score_texts(docs, model).agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert total[1] > total[0] and total[2] == model.tokens
    assert language_model.score_texts(docs, language_model.fit_language_model(none)).count() == docs.count()


def test_toxicity_is_learnt_from_labels(spark, none):
    rows = [(i, prose(i, 40) + (" you vile Fool!" if i % 4 == 0 else "") + " " + prose(i + 999, 9), int(i % 4 == 0)) for i in range(600)] + [(900, None, None), (901, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 400 or doc_id >= 900").select("doc_id", "toxic"))
    held = table.join(toxicity.score_toxicity(table, model), "doc_id").where("doc_id between 400 and 899").collect()
    assert np.mean([(r.score >= 0.7) == r.toxic for r in held]) > 0.98
    empty = toxicity.fit_toxicity(none, none.selectExpr("doc_id", "c0 as toxic"))
    assert toxicity.score_toxicity(table, empty).count() == len(rows)


def test_stronger_l1_leaves_more_weights_at_zero():
    r = np.random.default_rng(0)
    labels = r.integers(0, 2, 800)
    texts = [np.append(np.flatnonzero(r.random(50) < 0.2), [50] * y).astype(int) for y in labels]
    dense, sparse = (toxicity.train(texts, labels, 51, l1=l1)[0] for l1 in (0, 12))
    assert np.count_nonzero(sparse[:50]) < np.count_nonzero(dense[:50]) == 50 and sparse.argmax() == 50


def test_rare_telling_features_outweigh_common_ones():
    r = np.random.default_rng(0)
    labels = (np.arange(1200) % 10 == 0).astype(float)
    texts = [np.append(np.flatnonzero(r.random(300) < 0.3), 300 + r.choice(40, 2, replace=False) if y else []).astype(int) for y in labels]
    weights, bias = toxicity.train(texts[:800], labels[:800], 340)
    found = np.array([bias + weights[own].sum() for own in texts[800:]]) >= np.log(0.7 / 0.3)
    assert found[labels[800:] > 0].mean() > 0.9 and not found[labels[800:] == 0].any()


def test_personal_data_spans(spark, none):
    card = "4111 1111 1111 1111"
    texts = [f"mail a.b@x.example.com or é {card}, +1 (555) 010-9999!", "10.0.0.256 10.0.0.25 x@y", None, "", "1" * 4000 + "@", card.replace("1111", "1112"), "a@b.c._x@d.e"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: [(s.kind, (texts[r.doc_id])[s.start : s.end]) for s in r.spans] for r in found}
    assert got == {0: [("email", "a.b@x.example.com"), ("card", card), ("phone", "+1 (555) 010-9999")], 1: [("ip", "10.0.0.25")], 2: [], 3: [], 4: [], 5: [],
                   6: [("email", "a@b.c"), ("email", "._x@d.e")]}
    assert personal_data.find_personal_data(none.drop("spans")).count() == 0


def test_words_that_give_a_value_away_are_masked(spark):
    # names and addresses made up for the test
    rows = [(i, f"Zorbelius {prose(i, 80)} z@mail.example.com, {'y' if i else 'x'}@mail.example.com {prose(i + 50, 30)}") for i in range(4)]
    rows += [(i, prose(i, 60)) for i in range(4, 60)] + [(60, f"{prose(60, 40)} ZORBELIUS came"), (61, None), (62, "")]
    docs = spark.createDataFrame([*rows, rows[5], rows[5]], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert all("Zorbelius" not in masked[i] and "[email], [email]" in masked[i] for i in range(4))
    assert masked[60] == rows[60][1].replace("ZORBELIUS", "[word]") and all(masked[i] == rows[i][1] for i in range(4, 60))


def test_telling_words_match_a_plain_count(spark):
    draw = np.random.default_rng(5)
    names, values = [f"name{chr(97 + i)}" for i in range(12)], [f"p{i}@example.org" for i in range(6)]  # made up for the test
    texts = []
    for _ in range(150):
        v = int(draw.integers(0, 12))
        own = [values[v], names[v]] if v < 6 else []
        texts.append(" ".join([*draw.choice(WORDS, 8), *own, *([names[int(draw.integers(0, 12))]] if draw.random() < 0.2 else [])]))
    texts += texts[:20]
    held, words = [{x for x in values if x in t.split()} for t in texts], [set(re.findall(r"[^\W\d_]{3,}", t.lower())) for t in texts]
    want = {}
    for v in values:
        rows = [i for i, h in enumerate(held) if v in h]
        for w in set().union(*(words[i] for i in rows)):
            both = [i for i in rows if w in words[i]]
            told = 1 - math.log(sum(w in x for x in words) / len(both)) / math.log(len(texts) / len(rows))
            if len({texts[i] for i in both}) >= 3 and told >= 0.5:
                want[w] = max(want.get(w, 0), 5 if told >= 0.8 else 4)
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), generalise=0.5, remove=0.8).collect()
    got = {texts[r.doc_id][s.start : s.end].lower(): s.rank for r in found for s in r.spans if s.rank > 3}
    assert want and got == {w: r for w, r in want.items() if w not in ("example", "org")}


def test_url_rules_and_mined_tokens(spark):
    rules = [url_rules.SiteRule("allow", "com", "/"), url_rules.SiteRule("block", "example.com", "/en/")]
    good, bad = [(f"http://s{i % 9}.org/news/{i}", False) for i in range(300)], [(f"http://s{i % 9}.org/casino/{i}", True) for i in range(60)]
    mined = url_rules.mine_rules(spark.createDataFrame([*good, *bad, (None, True)], "url string, unwanted boolean"))
    urls = ["https://A.Example.com/en/x?q", "http://notexample.com/en/", "http://x.org/casino/5", "http://x.org/news/5", None, "no scheme", "http://b.com", ""]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules, mined).collect()}
    assert found == {0: ("a.example.com", "/en/x", "example.com/en/", "block"), 1: ("notexample.com", "/en/", "com/", "allow"), 2: ("x.org", "/casino/5", None, "block"),
                     3: ("x.org", "/news/5", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("b.com", "", None, "allow"), 7: ("", "", None, "allow")}


def test_a_bad_host_is_found_among_many_pages(spark):
    pages = spark.range(40_000).selectExpr("concat('http://', if(id < 20, 'bad', concat('s', id % 9)), '.org/', id) as url", "id < 20 as unwanted")
    assert [r.tokens for r in url_rules.mine_rules(pages).collect()] == [["host:bad"]]


def test_mined_rules_match_a_plain_count(spark):
    draw = np.random.default_rng(11)
    pages = []
    for i in range(600):
        words = sorted(set(draw.choice(["casino", "free", "news", "shop", "win"], 3)))
        bad = draw.random() < (0.9 if {"free", "win"} <= set(words) or "casino" in words else 0.1)
        pages.append((f"http://h{i % 3}.org/{'/'.join(words)}", bool(bad)))
    pages += pages[:30] + [(None, True), ("http://h0.org/free/win", None)]
    known = [(set(re.findall(r"[a-z]{2,}", u.split("org", 1)[1])) | {f"host:{t}" for t in u.split("/")[2].split(".")}, bad) for u, bad in pages if u and bad is not None]
    want = []
    for size in range(1, 7):
        for tokens in itertools.combinations(sorted(set().union(*(t for t, _ in known))), size):
            found = [bad for own, bad in known if own >= set(tokens)]
            if sum(found) >= 20 and sum(found) >= 0.7 * len(found) and not any(set(w) <= set(tokens) for w in want):
                want.append(tokens)
    rules = url_rules.mine_rules(spark.createDataFrame(pages, "url string, unwanted boolean"), least_confidence=0.7).collect()
    assert sorted(tuple(r.tokens) for r in rules) == sorted(want) and any(len(w) > 1 for w in want) and all(r.key in r.tokens for r in rules)
    assert url_rules.mine_rules(spark.createDataFrame([], "url string, unwanted boolean")).count() == 0
