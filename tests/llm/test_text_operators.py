"""The text operators against brute force, round trips and odd rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe,
    components,
    html_text,
    mixing,
    quality_rules,
    sharding,
    simhash,
    suffix_dedup,
    token_counts,
    token_files,
    vector_search,
)
from tidemark.llm.common import map_arrow

#: Made-up rows: null, empty, blank, repeated and long texts, repeated rows, clashing columns.
LONG = " ".join(f"word{i % 997}" for i in range(30_000))
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id here"), (5, LONG),
       (6, "a b  c\n\nd   e \x00 é漢🙂 <|endoftext|> 's 12½"), (7, "a b\x1f c")]
CLASHING = "doc_id long, text string, id int, row int, key string, n_tokens string, size int, _key int"


def read(path: str) -> bytes:
    with open(token_counts.tokenizer_path(path), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, 1, 2, "k", "x", 3, 4) for i, t in ODD], CLASHING)


def random_texts(n: int, seed: int = 0) -> list[str]:
    rng, signs = random.Random(seed), ["a", "b", " ", "  ", "\n", "the", "ing", "é", "漢", ".", "0", "▁"]
    return ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_token_counts_equal_the_library(spark, odd):
    from sentencepiece import SentencePieceProcessor

    model = read("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    counter = token_counts.MergeCounter.from_model(model)
    texts = random_texts(3000)
    assert [counter.count(t) for t in texts] == [len(x) for x in library.encode(texts)]
    rows = token_counts.count_tokens(odd, model, limit=2).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(len(library.encode(t or "")) for _, t in ODD)
    assert all(r.over_limit == (r.n_tokens > 2) for r in rows)
    assert token_counts.count_tokens(odd.limit(0), model).count() == 0


def test_encoding_equals_the_library_and_decodes_back(odd):
    from tokenizers import Tokenizer

    vocabulary = read("byte_bpe_50k.json")
    library = Tokenizer.from_str(vocabulary.decode())
    codec = bpe.Codec(bpe.Vocabulary(vocabulary))
    texts = random_texts(3000) + [t or "" for _, t in ODD]
    packed = list(codec.encode(texts))
    wanted = library.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [e.ids for e in wanted]
    assert [codec.decode(p) for p in packed] == texts
    encoded = bpe.encode_texts(odd, vocabulary)
    back = bpe.decode_texts(encoded.select("doc_id", "ids"), vocabulary).collect()
    assert Counter((r.doc_id, r.text) for r in back) == Counter((i, t or "") for i, t in ODD)


def test_encoder_keeps_little_memory_for_many_different_words():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(3000)]  # made up
    codec = bpe.Codec(bpe.Vocabulary(read("byte_bpe_50k.json")))
    tracemalloc.start()
    try:
        for start in range(0, len(words), 1000):
            list(codec.encode([" ".join(words[start:start + 1000])]))
        assert tracemalloc.get_traced_memory()[0] < 10e6
    finally:
        tracemalloc.stop()


def test_encoder_looks_up_few_tokens_for_each_letter():
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

        def __contains__(self, key):
            self.lookups += 1
            return super().__contains__(key)

    rng = random.Random(4)
    words = sorted("".join(rng.choices("aeinst", k=12)).encode() for _ in range(3000))  # made up
    vocabulary = bpe.Vocabulary(read("byte_bpe_50k.json"))
    trie = bpe.PrefixTrie(vocabulary)
    vocabulary.ids = ids = Counted(vocabulary.ids)
    for word in words:
        trie.encode(word)
    assert ids.lookups < 12 * len(words)


def test_encoder_may_forget_what_it_learnt(monkeypatch):
    from tokenizers import Tokenizer

    vocabulary = read("byte_bpe_50k.json")
    monkeypatch.setattr(bpe, "KEPT_PAIRS", 5)
    monkeypatch.setattr(bpe, "KEPT_STEPS", 5)
    texts = random_texts(500, seed=5)
    wanted = Tokenizer.from_str(vocabulary.decode()).encode_batch(texts, add_special_tokens=False)
    packed = bpe.Codec(bpe.Vocabulary(vocabulary)).encode(texts)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [e.ids for e in wanted]


def test_large_batches_are_mapped_in_parts(spark):
    def run(batch):
        return [[batch.num_rows] * batch.num_rows]

    rows = map_arrow(spark.range(0, 25, 1, 1), run, "n long", rows=10).collect()
    assert [(r.id, r.n) for r in rows] == [(i, 10 if i < 20 else 5) for i in range(25)]


def test_grammar_blocks_decode_at_random_places():
    rng = np.random.default_rng(0)
    for _ in range(300):
        ids = rng.integers(0, rng.integers(1, 5), rng.integers(1, 200)).astype("u4")
        rules, symbols = token_files.compress(ids, 10, least=2)
        lengths = token_files.rule_lengths(rules, 10)
        assert (token_files.decode(rules, lengths, symbols, 10) == ids).all()
        a, b = sorted(rng.integers(0, len(ids) + 1, 2).tolist())
        assert (token_files.decode(rules, lengths, symbols, 10, a, b) == ids[a:b]).all()
    rules, symbols = token_files.compress(np.tile(np.arange(8, dtype="u4"), 500), 10)
    assert len(symbols) < 1000


def test_no_frequent_pair_is_left():
    """Neither in long repeated passages nor among many rare pairs."""
    rng = np.random.default_rng(1)
    passages = np.tile(rng.integers(0, 40_000, 4000), 20)
    ids = np.concatenate([passages, rng.zipf(1.3, 300_000) % 40_000]).astype("u4")
    rules, symbols = token_files.compress(ids, 40_000)
    assert (token_files.decode(rules, token_files.rule_lengths(rules, 40_000), symbols, 40_000) == ids).all()
    pairs = Counter((a, b) for a, b in zip(symbols.tolist(), symbols[1:].tolist()) if a != b)
    assert max(pairs.values()) < token_files.LEAST_PAIRS


def test_library_encoder_equals_the_codec():
    """Also for runs of white space that are too long for the library's pattern."""
    vocabulary = read("byte_bpe_50k.json")
    encode, _ = token_files.library_encoder(vocabulary)
    texts = [*random_texts(2000), *(t or "" for _, t in ODD), "a" + " " * 300_000 + "<|endoftext|>b\n\n"]
    assert [encode(t) for t in texts] == list(bpe.Codec(bpe.Vocabulary(vocabulary)).encode(texts))


def test_token_files_round_trip(spark, odd, tmp_path):
    vocabulary = read("byte_bpe_50k.json")
    token_files.write_token_files(odd, str(tmp_path / "ids"), vocabulary, end_id=2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(),
                  key=lambda r: r.start)
    codec = bpe.Codec(bpe.Vocabulary(vocabulary))
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ODD), key=lambda i: i or 0)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert sorted(codec.decode(bytes(r.ids[:-4])) for r in rows) == sorted(t or "" for _, t in ODD)


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("ab#|cd\n") for _ in range(rng.randint(0, 60))) for _ in range(200)]
    rows = quality_rules.measure_texts(
        spark.createDataFrame(list(enumerate([*texts, None])), "doc_id int, text string")).collect()
    for row in rows:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(words), sum(map(len, words)), len(often), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text)))


def test_quality_limits_follow_the_group(spark, odd):
    """Texts full of signs are usual in one source and stand out in the other."""
    rng = random.Random(2)

    def text(mark: str) -> str:
        return " ".join(f"{rng.getrandbits(40):x}{mark}" for _ in range(80))

    rows = [(i, text("|||"), "en", "code") for i in range(300)] \
        + [(1000 + i, text("|||" if i < 10 else ""), "en", None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good_texts(docs).collect()}
    assert kept == set(range(300)) | set(range(1010, 1300))
    odd = odd.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s")})
    assert {r.doc_id for r in quality_rules.keep_good_texts(odd).collect()} <= {5}
    assert quality_rules.keep_good_texts(odd.limit(0)).count() == 0


def test_word_length_is_judged_by_language(spark):
    """Long words are usual in one language, also in a source with one text, and not in the other."""
    rng = random.Random(3)

    def text(letters: int) -> str:
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(letters + rng.randint(-1, 1)))
                        for _ in range(60))

    rows = [(i, text(5), "short", f"s{i % 3}") for i in range(90)] \
        + [(100 + i, text(12), None, "s0") for i in range(90)] \
        + [(200, text(12), None, "s9"), (201, text(12), "short", "s0"), (202, text(12), "short", "s9")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = quality_rules.judge(quality_rules.measure_texts(docs)).collect()
    assert {r.doc_id for r in judged if not r.kept} == {201, 202}
    for lang in ("short", None):
        lengths = sorted(r.word_length for r in judged if r.lang == lang)
        limit = {r.max_word_length for r in judged if r.lang == lang}
        median, lower = lengths[len(lengths) // 2], lengths[len(lengths) // 4]
        assert all(abs(x - (median + 3 * (median - lower) + 1.5)) < 0.08 * median for x in limit)


def story(rng: random.Random) -> list[str]:
    """A made-up title and up to twelve paragraphs."""
    def words(n: int) -> str:
        return " ".join(rng.choice("the of river old house a runs, seldom. quite".split()) for _ in range(n))
    return ["Title " + words(6), *(words(rng.randint(8, 150)) for _ in range(rng.randint(2, 12)))]


def test_main_text_of_pages():
    """Articles come out whole, also from held-out layouts that do not name them."""
    rng = random.Random(5)
    stories = [story(rng) for _ in range(250)]
    pages = ["<body><nav><a>Home</a></nav><article><h1>" + s[0] + "</h1><p>" + "</p><p>".join(s[1:])
             + "</article><footer>About us</footer></body>" for s in stories]
    model = html_text.MainText(pages[:150])
    assert model.extract(pages[150:]) == ["\n\n".join(s) for s in stories[150:]]
    held = [re.sub(' data-main="."', "", html_text.lay_out(s, stories[0], rng)) for s in stories[150:]]
    right = sum(t == "\n\n".join(s) for t, s in zip(model.extract(held), stories[150:]))
    assert right >= 85
    other = html_text.Page("<p>A &amp; B<br>c<script>no</script><p>Next\n  one<b>!</b></div>")
    assert [t for _, t in other.blocks] == ["A & B c", "Next one!"]


@pytest.mark.parametrize("start, end", [
    ("<head><title>T</title><body>", ""), ("<head><title>T</title>", ""),
    ("<head><noscript><img></noscript></head><body><form><input>", "</form></body>"),
    ("<body><form><div>", "</div></form>")])
def test_articles_in_open_heads_and_page_wide_forms(start, end):
    """A form inside the article is still left out."""
    rng = random.Random(7)
    stories = [story(rng) for _ in range(120)]
    pages = ["<nav><a>Home</a></nav><article><h1>" + s[0] + "</h1><p>" + "</p><p>".join(s[1:])
             + "</p>{}</article><footer>About us</footer>" for s in stories]
    model = html_text.MainText([p.format("") for p in pages[:100]])
    asked = "<form><p>Write to us</p><input></form>" if "<form>" not in start else ""
    found = model.extract([start + p.format(asked) + end for p in pages[100:]])
    assert found == ["\n\n".join(s) for s in stories[100:]]


def test_text_ends_an_open_head():
    page = html_text.Page("<head><meta><title>T</title>\n<script>s</script> A<p>B")
    assert [t for _, t in page.blocks] == ["A", "B"]


def test_pages_with_an_attribute_like_the_label():
    """Script loaders use the attribute that marks the main text of made-up layouts."""
    page = html_text.Page('<body data-main="x"><script data-main="js/main"></script><p data-main="1">A</p>')
    assert [t for _, t in page.blocks] == ["A"] and not any(page.labels)


def test_main_text_of_odd_pages(spark):
    rows = [(1, None, 1), (1, None, 1), (2, "", 2), (None, "<", 3), (4, "<p>" * 5000, 4)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    assert [r.n_chars for r in html_text.extract_main_text(pages, "page_id").collect()][:3] == [0] * 3
    assert html_text.extract_main_text(pages.limit(0), "page_id").count() == 0


def brute_repeats(docs: list[tuple], length: int) -> dict:
    seen, kept = set(), {}
    for i, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(data[at:at + length])
        kept[i] = bytes(b for b, g in zip(data, gone) if not g)
    return kept


def test_repeats_equal_brute_force(spark, odd, tmp_path):
    rng = random.Random(3)
    shared = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(90, 400))) for _ in range(6)]
    docs = [(i, "".join(rng.choice([*shared, f"{rng.getrandbits(99)}", "x" * rng.randint(1, 300)])
                        for _ in range(rng.randint(0, 8)))) for i in range(120)]
    spark.createDataFrame([*docs, (500, None)], "doc_id long, text string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    wanted = brute_repeats([*docs, (500, None)], 100)
    for row in suffix_dedup.document_repeats(spark, str(tmp_path)).collect():
        assert row.kept_sha256 == hashlib.sha256(wanted[row.doc_id]).hexdigest()
        assert row.n_bytes - row.n_removed == len(wanted[row.doc_id])
    left = suffix_dedup.remove_repeats(odd)
    assert left.columns == odd.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(i for i, _ in ODD)
    assert suffix_dedup.remove_repeats(odd.limit(0)).count() == 0


@pytest.mark.parametrize("shard_rows", [25_000, 70])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "LEAF", 16)
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(200, 5)), np.ones((60, 5))]).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(900, None), (950, [0.0] * 5), (1000, [1.0, None, 1.0, 1.0, 1.0]), (1050, [float("nan")] * 5), (None, [1.0] * 5)]
    table = spark.createDataFrame(rows + bad, "vec_id long, v array<double>")
    got = vector_search.nearest_vectors(table, table.filter("vec_id % 50 = 0"), "vec_id", "v").collect()
    norms = np.sqrt((vectors ** 2).sum(1))
    for q in range(0, 260, 50):
        score = (vectors * vectors[q]).sum(1) / (norms * norms[q])
        score[q] = -np.inf
        best = np.lexsort((np.arange(len(rows)), -score))[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == best.tolist()
    assert {r.query_id for r in got} == set(range(0, 260, 50))


def test_close_fingerprints_equal_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(50):
        n, radius = int(rng.integers(1, 300)), int(rng.integers(1, 7))
        prints = rng.integers(0, 2 ** 63, 4, dtype="u8")[rng.integers(0, 4, n)]
        for _ in range(5):
            prints = prints ^ (np.uint64(1) << rng.integers(0, 64, n).astype("u8"))
        ends = np.where(np.arange(n) < n // 2, n // 2, n)
        found = {tuple(p) for pairs in simhash.close_pairs(prints, ends, radius) for p in pairs.T.tolist()}
        bits = np.bitwise_count(prints[:, None] ^ prints[None, :])
        assert found == {(i, j) for i in range(n) for j in range(i + 1, ends[i]) if bits[i, j] <= radius}


@pytest.mark.parametrize("part", [2048, 8])
def test_near_duplicate_links_lose_no_pair(spark, monkeypatch, part):
    """Fingerprints along a path are one group, also where a bucket is compared in parts."""
    monkeypatch.setattr(simhash, "PART", part)
    path = [(1 << i) - 1 for i in range(0, 63, 3)] + [0x5555 << 40]
    prints = spark.createDataFrame([(p, i) for i, p in enumerate(path)], "fingerprint long, id long")
    groups = {r.fingerprint: r.component_id for r in simhash.print_groups(prints, 4).collect()}
    assert [groups[p] for p in path] == [0] * (len(path) - 1) + [len(path) - 1]


def test_one_of_each_group_stays(spark, odd):
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    rows = kept.collect()
    assert {1, 4, 5} <= {r.doc_id for r in rows} and not {2, 3} & {r.doc_id for r in rows}
    assert sum(r.doc_id == 4 for r in rows) == 1
    assert simhash.keep_one_of_each(odd.limit(0)).count() == 0


def test_components_of_long_and_wide_graphs(spark):
    links = [(i + 1, i) for i in range(100)] + [(1000 + i, 999) for i in range(200)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(1, 101)} | {
        (1000 + i, 999) for i in range(200)}


@pytest.mark.parametrize("n", [1, 2, 3, 17, 101, 1000])
def test_permutation_reaches_every_place_once(spark, n):
    places = [r[0] for r in spark.range(n).select(sharding.permute(F.col("id"), n)).collect()]
    assert sorted(places) == list(range(n))
    assert n < 17 or places != sorted(places)


def test_shards_are_even_and_reproducible(odd):
    def placed(df):
        return sorted((r.doc_id or 0, r.shard, r.slot) for r in
                      sharding.shuffle_into_shards(df, "doc_id", 4, tie=F.xxhash64("text")).collect())

    rows = placed(odd)
    assert rows == placed(odd.repartition(5))
    slots = {s: sorted(slot for _, shard, slot in rows if shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(odd.limit(0), "doc_id", 4).count() == 0


def test_mix_comes_near_its_targets(spark, odd):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([0, 3, 10, None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken, sizes, target = Counter(), Counter(), {}
    for r in mixing.mix_sources(docs, "doc_id", "source", "size").collect():
        assert 0 <= r.copies <= 3
        taken[r.source] += r["size"] * r.copies
        sizes[r.source] += r["size"]
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert target["a"] == pytest.approx(min(3 * sizes["a"], target["a"]))
    assert all(abs(taken[s] - t) <= 40 for s, t in target.items())
    mixed = mixing.mix_texts(odd.withColumn("source", F.lit(None).cast("string")))
    assert set(mixed.columns) == {*odd.columns, "source"} and mixed.count() > 0
    assert mixing.mix_sources(docs.limit(0), "doc_id", "source", "size").count() == 0
