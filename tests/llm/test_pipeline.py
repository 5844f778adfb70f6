"""Every stage of the corpus pipeline, and all of them, on texts made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline as cp
from gridwise.llm.packing import encoder

SCHEMA = "doc_id long, text string, lang string, source string, score double, record string"
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ent", "ung", "erb"]}


def invented(lang, words, draw):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents in two invented languages, a quarter toxic by an invented stem, some odd."""
    draw, rows, labels = random.Random(4), [], []
    for i in range(360):
        words = invented(["aa", "bb"][i % 2], draw.randint(30, 90), draw).split()
        toxic = i % 4 == 1
        if toxic:
            for at in draw.sample(range(len(words)), 4):
                words[at] = "zorgg" + draw.choice(SYLLABLES["aa"])
        rows.append((i, " ".join(words), ["aa", "bb"][i % 2], f"s{i % 3}", 1.0, "x"))
        labels.append((i, 1, int(toxic)))
    rows += [(400 + i, rows[0][1], "aa", "s1", 1.0, "x") for i in range(3)]
    rows += [(500, None, "aa", None, None, None), (501, "", None, "s0", None, None), (502, "12 34", "bb", "s0", None, None), (503, rows[2][1] + " mika", "aa", None, None, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(df):
    return Counter(r.doc_id for r in df.collect())


def test_documents_in_no_language_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = cp.known_language(spark, docs, tables)
    assert found.columns == docs.columns
    assert kept(docs) - kept(found) == Counter([500, 501, 502])


def test_toxic_documents_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("text is not null")
    found = cp.not_toxic(spark, docs, tables)
    gone = set(kept(docs)) - set(kept(found))
    toxic = set(range(1, 360, 4))
    assert found.columns == docs.columns and len(gone & toxic) >= 0.95 * len(toxic) and len(gone - toxic) <= 5


def test_sources_are_mixed_by_weight(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 360")
    mixed = cp.mixed_sources(spark, docs, tables)
    assert mixed.columns == docs.columns
    words, sizes = defaultdict(int), defaultdict(int)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in docs.collect():
        sizes[r.source] += len(r.text.split())
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
        assert texts[r.doc_id].startswith(r.text)
    total = sum(sizes.values())
    # Half of 150 % is more than twice the first source's size, so it stops there.
    share = lambda *weights: [1.5 * total * w / sum(weights) for w in weights]
    wanted = share(3, 1, 2)
    if wanted[0] > 2 * sizes["s0"]:
        rest = 1.5 * total - 2 * sizes["s0"]
        wanted = [2 * sizes["s0"], rest / 3, rest * 2 / 3]
    assert [words[f"s{i}"] for i in range(3)] == pytest.approx(wanted, abs=2)


def test_mix_sends_no_texts_to_one_task_per_source(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    plan = cp.mixed_sources(spark, docs, tables)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan


def sequences(rows):
    """Token ids of every sequence; fails if pieces overlap or leave gaps."""
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append((r.offset, r.ids))
    out = {}
    for sequence, pieces in found.items():
        out[sequence] = []
        for offset, ids in sorted(pieces):
            assert offset == len(out[sequence])
            out[sequence] += ids
    return out


def test_packed_rows_hold_the_texts(spark, tables):
    rows = [(1, "one text"), (1, "one text"), (1, "another text"), (2, None), (None, "no id"), (3, "long words " * 900)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], SCHEMA)
    packed = cp.packed_sequences(spark, docs, tables).collect()
    assert all(len(ids) <= 1024 for ids in sequences(packed).values())
    pieces = defaultdict(list)
    for r in packed:
        pieces[r.doc_id, r.copy].append((r.piece, r.ids))
    vocabulary = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = Counter()
    for (doc_id, _), parts in pieces.items():
        ids = [i for _, part in sorted(parts) for i in part]
        assert ids[-1] == 2
        texts[doc_id, vocabulary.decode(ids[:-1])] += 1
    assert texts == Counter((i, t or "") for i, t in rows)


def test_whole_pipeline(spark, tables):
    packed = cp.run(spark, tables).collect()
    found = {r.doc_id for r in packed}
    assert not found & {400, 401, 402, 500, 501, 502, 503} and 0 in found
    assert len(found & set(range(1, 360, 4))) <= 5
    assert len(found) >= 240
    sequences(packed)


def test_empty_tables(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in cp.STAGES:
        assert stage(spark, none, tables).count() == 0, name
