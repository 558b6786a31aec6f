"""Lexical search, benchmark passages and hard negatives against brute force on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tidemark.llm import contamination, hard_negatives, lexical_search

ASCII_LOWER = str.maketrans(contamination.UPPER, contamination.LOWER)
#: Made-up texts: null, empty, signs only, other alphabets, repeated rows and a long one.
ODD = [(None, "the a b"), (2, None), (3, ""), (4, "?! \x00 ."), (5, "ÄB äb É é 漢字 x1"), (5, "ÄB äb É é 漢字 x1"),
       (6, "the " * 30_000 + "c d"), (7, "The,the.THE")]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


@pytest.fixture(scope="module")
def texts():
    rng, vocabulary = random.Random(3), ["the", "a", "of", *"bcdefghij", "É", "é9"]
    items = [(f"i{i}", " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 25)))) for i in range(30)]
    items += [("i1", items[1][1]), ("short", "zebra"), ("none", None), ("signs", "!?"), (None, items[2][1])]
    docs = []
    for i in range(200):
        parts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 15)))]
        if i % 3 == 0:
            parts.append(rng.choice(items)[1] or "")
        docs.append((i + 10, rng.choice(["; ", " ", "\n"]).join(rng.sample(parts, len(parts))).title()))
    return docs + docs[:5] + ODD + [(900, "no Zebra here")], items


@pytest.fixture(scope="module")
def tables(spark, texts):
    docs, items = texts
    return (spark.createDataFrame([(*d, 1, 2, "w", 0) for d in docs],
                                  "doc_id long, text string, pos int, id int, word string, item int"),
            spark.createDataFrame([(*i, 1, 2, "w") for i in items],
                                  "item_id string, text string, doc int, term int, words string"))


def test_contamination_equals_a_scan_of_all_windows(texts, tables):
    docs, items = texts
    known: dict[tuple, set] = {}
    for item, text in items:
        own = words(text)
        for s in range(max(0, len(own) - 10) + 1 if own else 0):
            known.setdefault(tuple(own[s:s + 10]), set()).add(item)
    wanted, lengths = Counter(), {len(w) for w in known}
    for doc, text in docs:
        own, hit, ids = words(text), set(), set()
        for n in lengths:
            for s in range(len(own) - n + 1):
                if found := known.get(tuple(own[s:s + n])):
                    hit.update(range(s, s + n))
                    ids |= found
        ids = sorted(ids - {None})
        wanted[doc, len(own), len(hit), len(ids), sha256(",".join(ids).encode()).hexdigest(), bool(hit)] += 1
    rows = contamination.judge_contamination(*tables).collect()
    assert Counter(tuple(r)[:6] for r in rows) == wanted
    assert any(r.contaminated for r in rows) and all(r.n_near_items >= r.n_items for r in rows)


def test_passages_have_their_place_and_edited_copies_are_near(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, "x y " + item + " z"), (2, item.replace("four", "4").replace("nine", "so 9")),
                                  (3, "four nine four nine")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in contamination.find_passages(docs, items).collect()] == [(1, 7, 3, 12)]
    judged = {r.doc_id: (r.n_hit, r.n_near_items) for r in contamination.judge_contamination(docs, items).collect()}
    assert judged == {1: (12, 1), 2: (0, 1), 3: (0, 0)}


def test_contamination_without_rows(tables):
    docs, items = tables
    assert contamination.judge_contamination(docs.limit(0), items).count() == 0
    clean = contamination.judge_contamination(docs, items.limit(0))
    assert clean.count() == docs.count() and clean.filter("contaminated or n_items > 0").count() == 0


def test_search_equals_scores_of_every_document(texts, tables, monkeypatch):
    docs, items = texts
    bags = [(i, Counter(words(t))) for i, t in docs if words(t)]
    total, n = sum(sum(b.values()) for _, b in bags), len(bags)
    held = Counter(term for _, b in bags for term in b)
    wanted = Counter()
    for item, text in items:
        found = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(words(text)))
            if score > 0:
                found.append((-score, doc is None, doc))
        found.sort()
        wanted.update((item, rank, doc, -score) for rank, (score, _, doc) in enumerate(found[:10], 1))
    assert Counter(map(tuple, lexical_search.rank_documents(*tables).collect())) == wanted
    monkeypatch.setattr(lexical_search, "ITEMS_SIZE", 100)  # items in several parts
    monkeypatch.setattr(lexical_search, "CLASSES", 7)
    assert Counter(map(tuple, lexical_search.rank_documents(*tables).collect())) == wanted


def test_search_without_rows(tables):
    docs, items = tables
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("clustered", [False, True])
def test_hard_negatives_equal_a_scan_of_all_rows(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "FIRST_ROWS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8)) * (3 if clustered else 0)
    vectors = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8))
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(i + 900, rows[5][1], i % 3) for i in range(40)]  # copies of one vector
    odd = [(None, rows[0][1], 1), (2000, None, 1), (2100, rows[0][1], None), (2200, [None] * 8, 1),
           (2300, [math.nan] * 8, 1), (2400, [math.inf] * 8, 1), (2500, [1.0, 2.0], 1), (2600, [], 1), (2700, [0.0] * 8, 1)]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows + odd],
                               "vec_id long, embedding array<double>, label int, shard int, id int")
    found = hard_negatives.mine_hard_negatives(df, df.filter("vec_id % 100 = 5 or vec_id >= 2000"))
    rows.append(odd[-1])
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(np.array([r[1] for r in rows]) * 256).astype("i8")
    wanted = set()
    for a in np.flatnonzero((ids % 100 == 5) | (ids >= 2000)):
        score = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hard = [i for i in order if labels[i] != labels[a]
                    and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            wanted |= {(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(hard, 1)}
    assert {tuple(r) for r in found.collect()} == wanted and wanted


def test_hard_negatives_without_rows_and_cells_in_order(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(df, df).count() == 0
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(500, 6)) * 256)
    books = hard_negatives.fit_codebook(vectors[:, :3], 8), hard_negatives.fit_codebook(vectors[:, 3:], 8)
    index = hard_negatives.MultiIndex(np.arange(500), np.zeros(500, "i8"), vectors, books)
    cells = list(index.cells(vectors[0]))
    assert sum(last - first for _, first, last in cells) == 500
    assert [b for b, *_ in cells] == sorted((b for b, *_ in cells), reverse=True)
    assert all((index.vectors[first:last] @ vectors[0]).max() <= bound for bound, first, last in cells)
