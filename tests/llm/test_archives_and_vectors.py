"""WARC round trips and exact vector search, on small rows made up for the tests."""

import datetime as dt
import hashlib

import numpy as np
import pytest

from gridwise.llm import vector_search, warc

LONG = "<p>copied page</p>" * 10
PAGES = [(5, "u5", LONG), (2, "u2", LONG), (3, None, "short"), (4, "u4", "short"), (6, "u6", None), (7, "u 7\r\nX: y", "é" * 5000 + "\r\n\r\nWARC/1.1\r\n")]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive"))
    warc.write_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    return path


def test_pages_come_back_whole(spark, archive):
    rows = {r.record_id: r for r in spark.read.format("warc").load(archive).collect()}
    assert len(rows) == len(PAGES)
    for key, _, html in PAGES:
        row, payload = rows[f"<urn:x-page:{key}>"], (html or "").encode()
        assert row.headers["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert row.type == ("revisit" if key == 5 else "response")
        assert row.payload == (b"" if key == 5 else payload)
    assert rows["<urn:x-page:5>"].headers["WARC-Refers-To"] == "<urn:x-page:2>"


def test_dates_are_in_utc_and_revisits_name_their_profile(spark, tmp_path):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        warc.write_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"), str(tmp_path))
        rows = spark.read.format("warc").load(str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    now = dt.datetime.now(dt.timezone.utc)
    for row in rows:
        assert abs(now - dt.datetime.fromisoformat(row.headers["WARC-Date"])) < dt.timedelta(minutes=5)
        assert row.headers.get("WARC-Profile", "").endswith("identical-payload-digest") == (row.type == "revisit")


def test_paths_of_object_stores():
    assert warc.arrow_uri("s3a://bucket/pages") == warc.arrow_uri("s3n://bucket/pages") == "s3://bucket/pages"
    assert warc.arrow_uri("/pages/s3a://x") == "/pages/s3a://x"


def test_filters_and_columns_are_pushed_down(spark, archive):
    records = spark.read.format("warc").load(archive)
    assert [r.record_id for r in records.where("type = 'revisit'").collect()] == ["<urn:x-page:5>"]
    assert records.where("target_uri like 'u4%' and type in ('response', 'revisit')").count() == 1
    heads = spark.read.format("warc").schema("record_id string, type string").load(archive)
    assert heads.count() == len(PAGES) and heads.columns == ["record_id", "type"]


def test_members_without_a_length_are_read_through(tmp_path):
    import gzip
    import io

    plain = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    stream = io.BytesIO(gzip.compress(plain) + warc.record_bytes({"WARC-Type": "response"}, b"x" * 9000) + gzip.compress(plain))
    found = list(warc.read_records(stream, lambda h: h["WARC-Type"] == "resource", True))
    assert [payload for _, payload in found] == [b"abc", b"abc"]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(plain)[:-20]), lambda h: True, True))


def test_empty_archive(spark, tmp_path):
    assert spark.read.format("warc").load(str(tmp_path)).count() == 0


def test_top_matches_equal_brute_force(spark):
    draw = np.random.default_rng(9)
    vectors = {i: draw.normal(size=40).round(2).tolist() for i in range(300)}
    vectors |= {i: vectors[1] for i in range(300, 330)}  # many ties
    rows = [*vectors.items(), (900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] * 40)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.select("vec_id", vector_search.quantised("embedding").alias("v"))
    got = vector_search.top_k(df, df.where("vec_id % 20 = 0"), "vec_id", "v", k=7, tile_candidates=50, tile_queries=4)
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in vectors.items()}
    want = set()
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
            want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in got.collect()} == want


def test_large_vectors_are_multiplied_as_whole_numbers():
    block = vector_search.Candidates(np.array([1, 2, 3]), np.array([[2**30, 2**30, 1], [1, 2, 3]]))
    ids, scores = block.best(9, np.array([2**30, 1]), 2)
    assert ids.tolist() == [2, 1] and scores.tolist() == [2**60 + 2, 2**60 + 1]


def test_few_candidates(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [3])], "vec_id long, v array<long>")
    assert [tuple(r) for r in vector_search.top_k(df, df, "vec_id", "v").orderBy("query_id").collect()] == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert vector_search.top_k(df.limit(0), df.limit(0), "vec_id", "v").count() == 0
