"""Corpus operators against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridwise.llm import fingerprints, language, mixing, near_duplicates, packing, sharding, successors, token_counts, toxicity
from gridwise.llm.shingles import shingle_set

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [
    None, "", " ", "word", "a  b\n\n c", "it's we'll 'rx x's\n's", "<|endoftext|> a<|endoftext|>", "-" * 300,
    "日本語 ٣٤ é 😀", "tab\tand\x0bmore\x85x", "long " * 3000, "same text here", "same text here",
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with columns whose names the operators use themselves."""
    rows = [(i, t, ["b", "a", None][i % 3], "x", i, -1.0) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, bucket int, score double")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_token_counts_equal_the_library(spark, odd, library):
    got = {r.key: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(odd, VOCABULARY).collect()}
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD_TEXTS)}
    assert got == want
    assert token_counts.count_tokens(odd.limit(0), VOCABULARY).count() == 0


def test_token_counts_of_random_texts(library, monkeypatch):
    draw = random.Random(4)
    texts = ["".join(draw.choice("'strvelmd 1\n\t.é!  ") for _ in range(draw.randint(1, 60))) for _ in range(2000)]
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts.Counter(VOCABULARY).count(texts).tolist() == want
    monkeypatch.setattr(token_counts, "MAX_STATES", 500)
    assert token_counts.Counter(VOCABULARY).count(texts).tolist() == want


def test_long_texts_are_cut_where_no_token_crosses(library, monkeypatch):
    text = "some words, it's  spaced\n out " * 200
    whole = len(library.encode(text).ids)
    monkeypatch.setattr(token_counts, "TEXT_AT_ONCE", 100)
    parts = token_counts.slices(text)
    assert len(parts) > 10 and "".join(parts) == text
    assert token_counts.Counter(VOCABULARY).count(parts).sum() == whole


def test_packing_keeps_every_token(spark, odd, library):
    rows = packing.pack_documents(odd, VOCABULARY, capacity=64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.key].append((r.piece, r.start, r.length, r.ids_crc32))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    for key, text in enumerate(ODD_TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for n, (piece, start, length, check) in enumerate(sorted(texts[key])):
            assert (piece, start, check) == (n, at, zlib.crc32(ids[at : at + length].tobytes()))
            assert n == 0 or length == 64
            at += length
        assert at == len(ids)
    assert packing.pack_documents(odd.limit(0), VOCABULARY).count() == 0


def test_pieces_of_many_texts_come_in_small_batches():
    texts = ["some long text " * 4000, None, "a", "", "other words " * 9000] * 10
    batch = pa.record_batch({"key": pa.array(range(len(texts))), "text": pa.array(texts)})
    found = list(packing._pieces(iter([batch]), VOCABULARY, 2, 1024, True))
    assert len(found) > 1 and max(b.nbytes for b in found) < batch.nbytes / 2
    ids = defaultdict(list)
    for r in pa.Table.from_batches(found).to_pylist():
        assert (r["start"], r["length"]) == (len(ids[r["key"]]), len(r["ids"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        ids[r["key"]] += r["ids"]
    encode = packing.encoder(VOCABULARY).encode
    assert [ids[i] for i in range(len(texts))] == [[*encode(t or ""), 2] for t in texts]


def test_texts_are_sent_to_python_once(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = toxicity.ToxicityModel(np.zeros(2**toxicity.BITS + 1, np.int8), toxicity.Network())
    languages = language.fit([("some words here", "aa"), ("andere Worte hier", "bb")], steps=1, chains=2)
    rows = lambda df: sorted((r.record.doc_id, r.score) for r in df.collect())
    for operator, fitted in ((toxicity.score_toxicity, model), (language.identify_languages, languages)):
        found = operator(docs, fitted)
        sent = found._jdf.queryExecution().analyzed().children().head().output()
        assert [sent.apply(i).name() for i in range(sent.size())] == ["record"]
        assert rows(found) == rows(operator(docs, fitted, carry=["doc_id"]))


def test_sweeps_pack_as_tightly_as_one_best_fit(spark, monkeypatch):
    monkeypatch.setattr(packing, "AT_ONCE", 100)
    texts = spark.range(1500).selectExpr("id as doc_id", "repeat('word ', int(1 + (id * 7919) % 90)) as text")
    rows = packing.pack_documents(texts, VOCABULARY, capacity=100).collect()
    used = len({r.sequence_id for r in rows})
    sizes = sorted((r.length for r in rows), reverse=True)
    alone = len({p[2] for p in packing.pack([(s, i) for i, s in enumerate(sizes)], [], 100)})
    assert used <= alone * 1.03


def test_a_sweep_gives_the_smallest_gap_that_fits():
    placed, waiting, gaps = packing.sweep([(9, 1), (5, 2), (5, 3), (2, 4)], [(8, 10), (6, 11), (2, 12)], 10)
    assert placed == [(2, 5, 11, 4), (3, 5, 10, 2), (4, 2, 12, 8)]
    assert waiting == [(9, 1)] and sorted(gaps) == [(1, 11), (3, 10)]


def test_mixing_meets_its_targets(spark, odd):
    rows = mixing.mix_sources(odd).collect()
    assert len(rows) == len(ODD_TEXTS)
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        assert r.size == len([w for w in (r.record.text or "").encode().split()]) and r.taken <= 2 * r.size
        taken[r.record.source] += r.taken
        target[r.record.source], size[r.record.source] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in taken:
        assert target[source] <= 2 * size[source] and abs(taken[source] - target[source]) < 2
    again = {r.record.doc_id: r.taken for r in mixing.mix_sources(odd.repartition(5)).collect()}
    assert again == {r.record.doc_id: r.taken for r in rows}
    assert mixing.mix_sources(odd.limit(0)).count() == 0


def test_mixed_documents_hold_the_words_taken(spark, odd):
    want = sum(r.taken for r in mixing.mix_sources(odd).collect())
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns
    assert sum(len(r.text.encode().split()) for r in mixed.collect()) == want


def test_shards_hold_every_record_once(spark, odd, tmp_path):
    rows = sharding.write_shuffled_shards(odd, str(tmp_path / "shards"), shards=4, bucket_bytes=500).collect()
    assert sorted(r.record.doc_id for r in rows) == list(range(len(ODD_TEXTS)))
    assert {r.record.doc_id: r.record.text for r in rows} == dict(enumerate(ODD_TEXTS))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.write_shuffled_shards(odd.limit(0), str(tmp_path / "none")).count() == 0


def components(texts: dict[int, str]) -> dict[int, int]:
    """Groups of near-duplicates from every pair of texts."""
    sets = {k: set(shingle_set(t).tolist()) for k, t in texts.items()}
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(spark, odd):
    draw = random.Random(2)
    texts = dict(enumerate(ODD_TEXTS))
    for _ in range(12):
        words = [f"w{draw.randrange(5000)}" for _ in range(120)]
        for edits in range(6):
            for _ in range(edits % 3):
                words[draw.randrange(120)] = f"new{draw.randrange(9999)}"
            texts[len(texts)] = " ".join(words).upper() if edits == 2 else "  ".join(words)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates.near_duplicates(df).collect()
    assert {r.id: r.component_id for r in rows} == components(texts)
    assert all(r.kept == (r.id == r.component_id) and r.n_shingles == len(shingle_set(texts[r.id])) for r in rows)
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3000])
def test_near_duplicates_among_texts_of_one_template(spark, monkeypatch, block):
    """Made-up letters: two of each kind are alike, letters of two kinds not quite."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw = random.Random(3)
    new = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    template, texts = new(170), {}
    for _ in range(60):
        kind = new(12)
        for _ in range(2):
            texts[len(texts)] = " ".join(template + kind + new(20))
    want = components(texts)
    assert len(set(want.values())) == 60
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.id: r.component_id for r in near_duplicates.near_duplicates(df).collect()} == want


def test_only_copies_are_dropped_when_ids_repeat_or_lack(spark):
    """Made-up documents: clean texts under one id, and copies without any."""
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    rows = [(1, one), (1, two), (1, one), (None, three), (None, three), (2, three), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, one), (1, two), (2, three), (None, "alone")]


def test_shingles():
    assert len(shingle_set("a b c d e f")) == 2 and len(shingle_set("A b")) == 1
    assert shingle_set("A b").tolist() == shingle_set(" a\tB\n").tolist() and len(shingle_set(" \n")) == 0
    assert len(shingle_set("a " * 50)) == 1


def test_fingerprints_of_edited_texts(spark, odd):
    rows = {r.key: r for r in fingerprints.fingerprint_edits(odd).collect()}
    texts = [t or "" for t in ODD_TEXTS]
    for i, (text, following) in enumerate(zip(texts, texts[1:] + texts[:1])):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (text == edited)
    assert rows[11].near_next == 1 and rows[11].fingerprint == rows[12].fingerprint
    assert fingerprints.fingerprint_edits(odd.limit(0)).count() == 0


def test_fingerprints_with_keys_that_no_double_holds(spark, odd):
    want = {r.key: r[1:] for r in fingerprints.fingerprint_edits(odd).collect()}
    for first in (2**60 + 1, 2**60 - 1, -(2**62) + 1):
        large = odd.withColumn("doc_id", F.col("doc_id") * 3 + F.lit(first))
        assert {(r.key - first) / 3: r[1:] for r in fingerprints.fingerprint_edits(large).collect()} == want


def test_blocks_of_large_keys_end_with_their_followers(spark):
    keys = [2**60 + 1 + 7 * i for i in range(300)]
    df = spark.createDataFrame([(k, "x" * 50) for k in keys], "id long, text string")
    blocks = defaultdict(list)
    for r in successors.with_followers(df, "id", "text", block_bytes=1000).collect():
        blocks[r.block].append((r.follower, r.key))
    assert len(blocks) > 5
    after = {a: b for rows in blocks.values() for (f, a), (_, b) in zip(rows, rows[1:]) if not f}
    assert after == dict(zip(keys, keys[1:] + keys[:1]))


def test_a_block_without_follower_is_an_error():
    batch = pa.RecordBatch.from_pydict({"block": [0, 1], "follower": [0, 0], "key": [1, 2], "value": ["a", "b"]})
    for rows in (batch, batch.slice(1)):
        with pytest.raises(RuntimeError):
            list(fingerprints._stream(iter([rows])))


def test_peeling_finds_all_differences():
    draw = random.Random(6)
    texts = [" ".join(f"S{draw.randrange(400)}." for _ in range(n)) for n in (0, 1, 5, 60, 300)]
    digests = fingerprints.Digests(texts)
    sets = [{(d) for o, d in zip(digests.owner, digests.digest) if o == i} for i in range(5)]
    left, right = (np.repeat(np.arange(5), 5), np.tile(np.arange(5), 5))
    want = [len(sets[a] & sets[b]) / len(sets[a] | sets[b]) if sets[a] | sets[b] else 1 for a, b in zip(left, right)]
    assert fingerprints.likeness(digests, digests, left, right).tolist() == pytest.approx(want)


# Two invented languages, told apart by their syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ent", "ung", "erb"]}


def invented(lang: str, words: int, draw: random.Random) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(2, 4))) for _ in range(words))


def test_languages_of_held_out_and_mixed_texts(spark, odd):
    draw = random.Random(1)
    rows = [(i, invented(lang, 40, draw), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(i, invented(lang, 30, draw), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    found = language.identify_languages(spark.createDataFrame(tests, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == r.record.lang and 0.9 < r.score <= 1 for r in found)
    mixed = invented("aa", 300, draw) + " " + invented("bb", 100, draw)
    share = model.label(language.WordRows(model.scores), [mixed])[0]
    assert share.tolist() == pytest.approx([0.75, 0.25], abs=0.02)
    odd_found = {r.record.doc_id: r.lang_pred for r in language.identify_languages(odd, model).collect()}
    assert {odd_found[i] for i in (0, 1, 2, 7)} == {"und"} and odd_found[3] != "und"


def test_forward_backward_equals_all_paths():
    random_numbers = np.random.default_rng(3)
    scores, moves = random_numbers.normal(size=(1, 4, 3)), random_numbers.normal(size=(3, 3))
    want = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, k in enumerate(path):
            want[t, k] += weight
    got = language.probabilities(scores, np.ones((1, 4), bool), moves)[0]
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True))


def test_network_slopes_equal_small_steps():
    random_numbers = np.random.default_rng(5)
    x = random_numbers.normal(size=(5, 6, toxicity.INPUTS))
    truth = np.array([0, 1, 0, 1, 1, 0])
    network = toxicity.Network()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}

    def loss():
        p = network.run(x)
        return -np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p))

    slopes = network.slopes(x, truth)
    for name, values in network.weights.items():
        at = tuple(random_numbers.integers(n) for n in values.shape)
        kept = values[at]
        values[at] = kept + 1e-3
        above = loss()
        values[at] = kept - 1e-3
        below = loss()
        values[at] = kept
        assert slopes[name][at] == pytest.approx((above - below) / 2e-3, abs=2e-4)


def test_toxicity_of_held_out_texts(spark, odd):
    """Made-up texts are toxic when they hold forms of one invented stem."""
    draw = random.Random(8)
    rows = []
    for i in range(400):
        words = invented("aa", 80, draw).split()
        if i % 4 == 0:
            for _ in range(3):
                words[draw.randrange(80)] = "zorgg" + draw.choice(SYLLABLES["aa"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.drop("toxic"), df.where("doc_id < 300").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(df.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.score >= 0.7) == (r.record.toxic == 1) for r in found]) >= 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())


def test_rows_of_one_key_spread_over_the_buckets(spark, tmp_path):
    """A third of the rows share a key; a bucket's rows are neighbours in the shards."""
    rows = [(1 if i % 3 == 0 else 1000 + i, f"made-up text {i} " * 4) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    placed = sharding.write_shuffled_shards(df, str(tmp_path / "shards"), shards=4, bucket_bytes=2000).collect()
    assert sorted(r.record.text for r in placed) == sorted(t for _, t in rows)
    per_shard = [sum(r.shard == s and r.record.doc_id == 1 for r in placed) for s in range(4)]
    assert min(per_shard) > 25


def test_words_of_two_languages_take_that_of_their_neighbours():
    """Invented words: "omo" is as common in one language as in the other."""
    draw = np.random.default_rng(1)
    lexicon = {"one": ["kala", "kilu", "kesa", "omo"], "two": ["brund", "strov", "grelt", "omo"]}
    passages = [(" ".join(draw.choice(lexicon[lang], 40)), lang) for lang in lexicon for _ in range(30)]
    model = language.fit(passages)
    text = "kala kesa omo kilu kala brund strov omo grelt brund".split()

    def labels(transitions):
        scores = model.scores(text)[None, :, :-1]
        return language.probabilities(scores, np.ones((1, len(text)), bool), transitions)[0].argmax(axis=1).tolist()

    assert labels(model.transitions) == [0] * 5 + [1] * 5
    assert labels(np.zeros_like(model.transitions)) != [0] * 5 + [1] * 5


def test_a_language_without_spaces_is_learned():
    """Invented texts: one language writes no spaces."""
    model = language.fit([("kalakilukesa", "joined")] * 20 + [("brund strov grelt brund", "spaced")] * 20)
    assert model.languages == ["joined", "spaced"]
    assert model.scores(["kalakilukesa"])[0, :2].argmax() == 0
