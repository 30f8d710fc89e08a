"""Packing, token alignment and lexical search against plain calculations on small rows. All texts are made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cuadre.llm import alignment, lexical_search, packing, queries

WORDS = ["the", "of", "river", "Stone", "and", "light", "naïve", "walks", "over", "hill,", "to", "a", "small-ish", "house", "was"]
SCHEMA = "doc_id long, text string, source string, queue int, place long, part int, lang string"


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


TEXTS = [None, "", "   ", "word", prose(1, 60), prose(1, 60), prose(2, 6000), "\tdos  espacios \n", "▁marked text", "<|endoftext|> and </s> 漢字\U0001F600\x00", "x" * 3000,
         *(prose(i, 5 + i % 90) for i in range(11, 150))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, [None, "a", "b", "b", "b"][i % 5], 1, 2, 3, "en") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [("i1", "the River"), ("i2", None), ("i3", "unheard-of Stone stone"), ("i4", prose(4, 40)), ("i5", "xyzzy"), (None, "NAÏVE naïve")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def library(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_every_token_lies_in_one_piece_and_sequences_have_no_gaps(spark, folder, none):
    tokenizer = Tokenizer.from_file(library("byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(TEXTS)}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    for found, full in [(pieces, {i: len(x) for i, x in ids.items()}), (places, None)]:
        for key, spans in found.items():
            ends = np.cumsum([n for _, n in sorted(spans)])
            assert [a for a, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] == (full[key] if full else 2048 if key < max(places) else ends[-1])
    assert set(pieces) == set(ids) and sorted(places) == list(range(len(places)))
    assert packing.pack_documents(none).count() == 0


def test_sequences_hold_sources_in_proportion(spark):
    rows = [(i, prose(i, 30 + i % 70), "abcd"[min(i % 8, 3)]) for i in range(1500)] + [(9000, prose(0, 20), "rare")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    source = {i: s for i, _, s in rows}
    for weights in (None, {"a": 0.5, "b": 0.1, "c": 0.1, "d": 0.3}):
        found = packing.pack_documents(table, length=1024, weights=weights).toPandas()
        assert found["length"].sum() == found.groupby("doc_id")["doc_tokens"].first().sum()
        share = found.assign(source=found["doc_id"].map(source)).pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0) / 1024
        want = found.assign(source=found["doc_id"].map(source)).groupby("source")["length"].sum() / found["length"].sum() if weights is None else weights
        for name in "abcd":  # until a source runs out
            assert abs(share[name].iloc[:20] - want[name]).max() < 0.15 and abs(share[name].iloc[:20].mean() - want[name]) < 0.01
    with pytest.raises(ValueError):
        packing.pack_documents(table, weights={"a": 0})


def test_aligned_tokens_match_plain_overlaps(spark, folder, none):
    a_tokens, b_tokens = Tokenizer.from_file(library("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=library("piece_bpe_32k.model"))
    a_tokens.encode_special_tokens = True
    want, linked = {}, {}
    for i, text in enumerate(TEXTS):
        if not text or "▁" in text:
            want[i], linked[i] = (0, 0, 0, 0, ""), []
            continue
        a, b, where = a_tokens.encode(" " + text, add_special_tokens=False), b_tokens.encode(text), [0]
        size = lambda piece: 1 if re.fullmatch("<0x..>", piece) else len(piece.replace("▁", " ").encode())
        chars = {chr(c): 1 for c in range(0x180)}
        ends = np.cumsum([sum(chars[c] for c in t) for t in a.tokens]), np.cumsum([size(b_tokens.id_to_piece(p)) for p in b])
        both, groups = sorted(set(ends[0]) & set(ends[1])), []
        for first, last in zip([0, *both], both):
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, own) if first < e <= last) for ids, own in ((a.ids, ends[0]), (b, ends[1]))))
        stops = sorted(set(ends[0]) | set(ends[1]))
        linked[i] = [(a.ids[np.searchsorted(ends[0], e)], b[np.searchsorted(ends[1], e)]) for e in stops]
        want[i] = (len(a.ids), len(b), len(groups), len(stops), hashlib.sha256(";".join(groups).encode()).hexdigest())
    count = Counter(pair for pairs in linked.values() for pair in set(pairs))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    for r in queries.token_alignment(spark, folder).collect():
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == want[r.doc_id]
        assert (r.n_best, r.count_sum) == (sum(count[p] == best[p[0]] for p in linked[r.doc_id]), sum(count[p] for p in linked[r.doc_id]))
    assert alignment.align_tokens(none).count() == 0


def test_search_matches_scores_of_all_documents(spark, folder, none):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bags = {i: Counter(terms(t)) for i, t in enumerate(TEXTS)}
    n, total = sum(bool(b) for b in bags.values()), sum(sum(b.values()) for b in bags.values())
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in b for b in bags.values()) + 1)))
    want = []
    for item, text in [("i1", "the River"), ("i3", "unheard-of Stone stone"), ("i4", prose(4, 40)), (None, "NAÏVE naïve")]:
        weights = {t: weight(t) for t in terms(text)}
        scores = {i: sum(w * (10**9 * b[t] // (1000 * b[t] + 8 * (10 + 90 * sum(b.values()) * n // total))) for t, w in weights.items() if t in b) for i, b in bags.items()}
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    found = [tuple(r) for r in queries.benchmark_search(spark, folder).collect()]
    assert Counter(found) == Counter(want)
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert lexical_search.search_documents(none, items).count() == 0
    assert lexical_search.search_documents(spark.read.parquet(f"{folder}/documents.parquet"), items.limit(0)).count() == 0
