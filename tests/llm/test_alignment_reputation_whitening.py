"""Token alignment, address reputation and whitening against plain versions.

All rows are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridwise.llm import token_alignment, url_reputation, whitening
from gridwise.llm.token_counts import byte_symbols

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    None, "", " ", "word", "a  b\n\n c", "it's we'll 'rx", "<|endoftext|> a</s><s> <0x41>", "-" * 300, "日本語 ٣٤ é 😀",
    "a▁b", "tab\tand\x0bmore\x85x", "long worded " * 3000, "same text here", "same text here",
]


def plain_tokens(text):
    """Both tokenizers' (id, end) lists, by the libraries' own functions."""
    library = Tokenizer.from_file(A_PATH)
    library.encode_special_tokens = True
    signs = byte_symbols()
    a = [(i, bytes(signs[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids]
    model = sentencepiece.SentencePieceProcessor(model_file=B_PATH)
    b = [
        (i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())
        for i in model.encode(text)
    ]
    out = []
    for tokens in (a, b):
        if b"".join(t for _, t in tokens) != (" " + text).encode():
            return [], []
        out.append(list(zip([i for i, _ in tokens], np.cumsum([len(t) for _, t in tokens]).tolist())))
    return out


def test_alignment_equals_a_plain_merge(spark):
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choice("abth e\n.é1'") for _ in range(draw.randint(1, 90))) for _ in range(80)]
    rows = [(i if i else None, t, 1, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, links int, key string").repartition(3)
    got = {r.key or 0: r for r in token_alignment.link_statistics(df, A_PATH, B_PATH).collect()}
    cuts = {r.key or 0: r.cuts for r in token_alignment.align_tokens(df, A_PATH, B_PATH).collect()}
    links, groups, sizes, ends = defaultdict(list), {}, {}, {}
    for i, text in enumerate(texts):
        a, b = plain_tokens(text) if text else ([], [])
        sizes[i] = len(a), len(b)
        ends[i] = sorted({e for _, e in a} & {e for _, e in b})
        parts = []
        for start, end in zip([0, *ends[i]], ends[i]):
            inside = [[(t, e) for t, e in side if start < e <= end] for side in (a, b)]
            parts.append("|".join(",".join(str(t) for t, _ in side) for side in inside))
            links[i] += [(inside[0][-1][0], inside[1][-1][0])]
        groups[i] = hashlib.sha256(";".join(parts).encode()).hexdigest() if parts else ""
    counts = Counter(pair for found in links.values() for pair in found)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i in range(len(texts)):
        want = (*sizes[i], groups[i], len(links[i]), sum(counts[p] == highest[p[1]] for p in links[i]), sum(counts[p] for p in links[i]))
        assert tuple(got[i])[1:] == want, texts[i]
        assert cuts[i] == ends[i]
    assert sizes[0] == sizes[1] == sizes[9] == (0, 0) and sizes[11][0] > 5000
    assert token_alignment.link_statistics(df.limit(0), A_PATH, B_PATH).count() == 0


RULES = [("allow", "org", "/"), ("block", "bad.org", "/x/"), ("block", "com", "/de/")]


def test_rules_and_parts_of_addresses(spark):
    urls = {
        "http://A.Bad.org/x/1?q#f": ("a.bad.org", "/x/1", "bad.org/x/", "block"),
        "http://notbad.org/x/1": ("notbad.org", "/x/1", "org/", "allow"),
        "https://u@h.com:80/de/": ("u@h.com:80", "/de/", None, "allow"),
        "x://com/de/?/": ("com", "/de/", "com/de/", "block"),
        "http://org": ("org", "", None, "allow"),
        "http://É.org?a://b/c": ("É.org", "", None, "allow"),
        "a\nb://h\n.com/de/\nz": ("h\n.com", "/de/\nz", "com/de/", "block"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i if i else None, u, "x", 3) for i, u in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, bad int")
    none = spark.createDataFrame([], "page_id long, bad int")
    got = Counter(tuple(r)[:5] for r in url_reputation.judge_urls(pages, none, RULES).collect())
    assert got == {(i if i else None, *want): 2 for i, want in enumerate(urls.values())}
    assert url_reputation.judge_urls(pages.limit(0), none).count() == 0


def test_hosts_are_judged_by_their_pages_and_their_domain(spark):
    """A bad host is blocked on evidence; one bad page, or a hot good host, is not."""
    draw = random.Random(5)
    share = {"spam.net": 0.95, "fine.net": 0.02, "big.co.uk": 0.1}
    rows, outcomes = [], []
    for n in range(4000):
        domain = draw.choice(list(share))
        host = "www.big.co.uk" if domain == "big.co.uk" else f"h{draw.randint(1, 30)}.{domain}"
        rows.append((n, f"http://{host}/{n}"))
        outcomes.append((n, int(draw.random() < share[domain])))
    rows += [(5000, "http://new.spam.net/"), (5001, "http://new.fine.net/"), (5002, "http://once.org/"), (5003, "http://10.0.0.1:8080/")]
    outcomes += [(5002, 1), (5003, None), (None, 1)]
    judged = url_reputation.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(outcomes, "page_id long, bad int")
    ).collect()
    assert len(judged) == len(rows)
    for row in judged:
        assert row.verdict == ("block" if row.host.endswith("spam.net") else "allow"), row


def test_shares_are_shrunk_as_the_beta_binomial_says(spark):
    level = [(10, 9, 0.3), (40, 2, 0.3), (1, 1, 0.3), (0, 0, 0.3), (25, 20, 0.6)]
    got = url_reputation.shrink(spark.createDataFrame(level, "labelled long, bad long, prior double")).collect()
    n, bad, prior = np.array(level).T
    spread = prior * (1 - prior)
    shared = (((bad - n * prior) ** 2).sum() - (n * spread).sum()) / (n * (n - 1) * spread).sum()
    strength = 1 / min(max(shared, 0.001), 0.5) - 1
    assert np.allclose([r["mean"] for r in got], (bad + strength * prior) / (n + strength))


def test_cross_products_are_exact():
    draw = np.random.default_rng(1)
    for low, high, rows in ((-40, 40, 130), (0, 1, 3), (-(2**40), 2**40, 70), (2**50, 2**50 + 9, 64)):
        x = draw.integers(low, high, (rows, 5))
        with_ones = np.column_stack([np.ones(rows, np.int64), x]).astype(object)
        assert (whitening.cross_products(x) == with_ones.T @ with_ones).all()


@pytest.mark.parametrize("scale", [64.0, 2.0**40])
def test_whitened_vectors(spark, scale):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0], [1e38] * 6]
    df = spark.createDataFrame(rows + [(None, v, 0) for v in odd], "vec_id long, embedding array<float>, key int").repartition(4)
    model = whitening.fit_whitening(df, components=4, scale=scale)
    got = sorted(whitening.whiten(df, model).collect())
    assert model.rows == len(got) == 400
    x = np.floor(vectors.astype(float) * scale)
    exact = x.astype(np.int64).astype(object)
    away = 400 * exact - exact.sum(axis=0)
    assert [int(r.deviation) for r in got] == (away * away).sum(axis=1).tolist()
    white = np.array([r.whitened for r in got])
    assert white.shape == (400, 4)
    assert np.allclose(white.T @ white / 400, np.eye(4), atol=1e-9) and model.identity_error < 1e-9
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(plain), np.abs(white), atol=1e-8)
    assert np.allclose(model.explained, (values / values.sum())[::-1][:4])


def test_nothing_to_whiten(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.fit_whitening(empty) is None and whitening.whiten(empty, None).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(same, whitening.fit_whitening(same)).count() == 0
