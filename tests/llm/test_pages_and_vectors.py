"""Operators on pages, addresses, vectors and pieces. All pages and addresses are made up for the tests."""

import base64
import collections
import gzip
import hashlib
import itertools
import math
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import similar_vectors as V
from paddock.llm.components import components
from paddock.llm.labelled_pages import labelled_pages
from paddock.llm.main_text import PARTS, extract_main_text, main_text, parse, train
from paddock.llm.piece_encoding import decode, encode, encode_documents, load_pieces
from paddock.llm.url_filter import LETTERS, SMOOTHING, filter_urls
from paddock.llm.web_archives import archive_and_read, archive_pages, normalise, read_archives, record, split_records


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_archives_round_trip(spark):
    long = "<p>é \r\n\r\n WARC/1.1</p>" * 20
    rows = [(5, "http://a/\r\nx", long), (2, None, long), (9, "u", long), (3, "u", None), (4, "u", ""), (6, "u", "short"), (7, "u", "short"), (None, "u", long)]
    got = archive_and_read(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")).collect()
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    expected = {(i, len((t or "").encode()), digest(t), "revisit" if i in (5, 9) else "response", 2 if i in (5, 9) else None) for i, _, t in rows}
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected
    assert archive_and_read(spark.createDataFrame([], "page_id LONG, url STRING, html STRING")).count() == 0


def test_archive_of_another_writer(spark, tmp_path):
    """A record without HTTP message, folded headers, a base 32 digest, bare line ends between records; all made up for the test."""
    page = b"<p>\r\n\r\n</p>"
    sha1 = base64.b32encode(hashlib.sha1(page).digest()).decode()
    http = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + page
    content = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n"
        + f"WARC/1.0\r\nWARC-Type:response\r\nwarc-target-uri: http://a.org/b%20c?d=%2525\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:{sha1}\r\n".encode()
        + f"X-Note: two\r\n  lines\r\nContent-Length: {len(http)}\r\n\r\n".encode() + http + b"\r\n\r\n\r\n"
    )
    path = str(tmp_path / "other.warc.gz")
    with open(path, "wb") as out:
        out.write(gzip.compress(content[:90]) + gzip.compress(content[90:]))
    got = read_archives(normalise(spark.createDataFrame([(path,)], "archive STRING"))).collect()
    assert [(r.record_type, r.record_id, r.url, bytes(r.payload), r.payload_bytes) for r in got] == [
        ("warcinfo", None, None, b"a: b\n", 5), ("response", "<urn:uuid:1>", "http://a.org/b%20c?d=%2525", page, len(page)),
    ]


def test_archives_keep_addresses(spark, scratch):
    urls = ["http://a.org/b%20c", "http://é.org/ü?x=%25", "http://a/\r\nb", None]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id LONG, url STRING, html STRING")
    got = {r.record_id: r for r in read_archives(normalise(archive_pages(pages, scratch))).collect()}
    assert [got[f"<urn:page:{i}>"].url for i in range(4)] == [*urls[:2], "http://a/%0D%0Ab", None]
    assert all(r.date for r in got.values())


def test_small_records_are_split_in_one_pass():
    one = record({"WARC-Type": "resource"}, b"x" * 50)
    began = time.process_time()
    assert sum(1 for _ in split_records([one * 10_000] * 4)) == 40_000
    assert time.process_time() - began < 10


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


NAV, RIGHTS = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>", "<footer>&copy; The Harbour Post. All rights reserved.</footer>"
RELATED = "<div class='related'><h3>Related</h3><ul><li><a href=/a>Storm damages pier</a></li></ul></div>"
COMMENTS = "<section id='comments'><h3>Comments</h3><div class='comment'><p>Finally, I have been waiting for years for that wall to be mended!</p></div></section>"
TITLE = "Harbour wall to be repaired"
STORY = [
    "The council voted on Tuesday to repair the old harbour wall before the winter storms arrive.",
    "Work begins in May and will cost about two million, most of it paid by the region.", "So.",
]


@pytest.mark.parametrize("length", [1, 2, 3, 30])
@pytest.mark.parametrize(
    "layout",
    [
        "{nav}{story}{rights}", "{nav}{story}{related}{comments}{rights}", "{nav}<section>{story}</section>{comments}{rights}",
        "{nav}<article>{story}{related}{comments}</article>{rights}", "{nav}<div><div>{story}{related}</div><div class='sidebar'><p>Ten walks.</p></div></div>{rights}",
        "<header><h1>The Harbour Post</h1><p>News since 1921</p></header>{nav}<main>{story}</main>{comments}{rights}",
    ],
)
def test_main_text_of_layouts(model, layout, length):
    story = (STORY * 10)[:length]
    page = layout.format(nav=NAV, rights=RIGHTS, related=RELATED, comments=COMMENTS, story=f"<h1>{TITLE}</h1>" + "".join(f"<p>{x}</p>" for x in story))
    assert main_text(f"<html><head><title>T</title></head><body>{page}</body></html>", model).split("\n") == [TITLE, *story]


def test_marginals_match_all_labellings(model):
    nodes = parse(f"<body>{NAV}<div>{STORY[0]}</div></body>")
    total, main = 0.0, np.zeros(len(nodes))
    for labels in itertools.product((0, 1), repeat=len(nodes)):
        weight = math.exp(sum(model.weight.get(x, 0.0) for n, k in zip(nodes, labels, strict=True) if k for x in n.looks))
        for n, k in zip(nodes[1:], labels[1:], strict=True):
            weight *= (model.part if n.text or n.looks[0] in PARTS else model.other)[labels[n.parent]][k]
        total, main = total + weight, main + weight * np.array(labels)
    assert model.marginals(nodes) == pytest.approx(main / total, abs=1e-9)


def test_main_text_of_odd_pages(model):
    page = (
        "<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>Head &amp; line</h1><p>One\n two<br>three"
        "<p><b>Four<p>&#233;nd</article><script>var t='<p>x</p>'</script><footer>&copy; us</footer>"
    )
    assert main_text(page, model) == "Head & line\nOne two three\nFour\nénd"
    assert [main_text(x, model) for x in (None, "", "<", "<!-- x", "<article><p>cut &am")] == ["", "", "", "", "cut &am"]


@pytest.mark.parametrize(
    "start",
    [
        "<head><meta charset=utf-8><title>T</title><script>var t='<p>x</p></head>'</script><body>",
        "<head><title>T</title>",
        '<head></head><body><svg class="a>b" width="5"/>',
        "<head></head><body><math />",
        "<head></head><body><svg><svg><title/></svg></svg>",
        "<head></head><body><svg>",
        "<head></head><body><button>",
    ],
)
def test_main_text_after_silent_elements_without_end(model, start):
    page = f"<html>{start}<article><h1>Head</h1><p>One two three.</p><p>Four five.</p></article><svg><text>no</text></svg></body></html>"
    assert main_text(page, model) == "Head\nOne two three.\nFour five."


def test_main_text_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, None, "t"), (2, "<article><h1>Hi</h1><p>A story.</p></article>", "t")], "page_id LONG, html STRING, text STRING")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).select("row.page_id", "text", "n_chars").collect()}
    assert got == {1: ("", 0), 2: ("Hi\nA story.", 11)}


def test_url_rules_and_spelling(spark):
    urls = [
        None, "no address", "http://A.Example.org/en/2?x", "https://example.org/es/1", "https://b.example.org/en/17#t", "http://x.com/fr/", "http://x.com/de/1",
        "http://x.com", "http://myorg/", "http://org/a", "http://y.net/de/1", "",
    ]
    got = {r.i: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "i INT, url STRING")).select("row.i", "host", "path", "rule", "verdict").collect()}
    assert [got[i].rule for i in range(12)] == [None, None, "org/", "example.org/es/", "example.org/en/1", "com/fr/", "com/de/", None, None, "org/", None, None]
    assert (got[2].host, got[2].path, got[7].path, got[0].host) == ("a.example.org", "/en/2", "", "")
    assert [got[i].verdict for i in (2, 3, 4, 5, 6)] == ["allow", "block", "block", "allow", "block"]
    assert {r.verdict for r in got.values()} == {"allow", "block"}


def test_spelling_counts_every_context(spark):
    rnd = random.Random(4)
    name = lambda: "".join(rnd.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(12))
    urls = [(f"{name()}.{end}", end) for end in ("org/", "com/de/", "net/") for _ in range(150)]
    seen = collections.defaultdict(lambda: [0, 0])
    grams = lambda spelt: [f"^^^{spelt}$"[i : i + 4] for i in range(len(spelt) + 1)]
    for url, end in urls:
        for gram in grams(url) if end != "net/" else ():
            for size in range(4):
                for key in (gram[3 - size :], (gram[3 - size : 3],)):
                    seen[key][end == "org/"] += 1

    def ratio(gram):
        p, best = [1 / len(LETTERS)] * 2, 0.0
        for size in range(4):
            if (gram[3 - size : 3],) in seen:
                n, total = seen.get(gram[3 - size :], (0, 0)), seen[(gram[3 - size : 3],)]
                p = [(n[k] + SMOOTHING * p[k]) / (total[k] + SMOOTHING) for k in (0, 1)]
                best = math.log(p[1] / p[0])
        return best

    found = filter_urls(spark.createDataFrame([(f"http://{u}",) for u, _ in urls], "url STRING")).select("host", "path", "score").collect()
    assert len(found) == len(urls)
    for r in found:
        each = [ratio(g) for g in grams(r.host + r.path)]
        assert r.score == pytest.approx(sum(each) / len(each))


def test_similar_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(V, "TILE", 20)
    monkeypatch.setattr(V, "BLOCK_BYTES", 60 * 16 * 4)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base[rng.integers(0, 40, 200)] + rng.normal(size=(200, 16)) * 0.35, base[:9], base[:9], 2 * base[:3]]).astype(np.float32)
    rows = [(i * 2, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [(1001, None), (1003, [0.0] * 16), (1005, [None] + [1.0] * 15), (1007, [float("nan")] * 16), (1009, []), (None, rows[0][1]), (1011, [1.0, 2.0])]
    got = {r.vec_id: r for r in V.similar_vectors(spark.createDataFrame(rows + odd, "vec_id LONG, embedding ARRAY<FLOAT>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    root = np.arange(len(x))
    for _ in x:
        root = np.array([root[near[i]].min() for i in range(len(x))])
    assert len(got) == len(rows) + len(odd)
    assert [(got[i * 2].n_links, got[i * 2].component_id) for i in range(len(x))] == [(int(n) - 1, int(r) * 2) for n, r in zip(near.sum(1), root, strict=True)]
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_cosines_at_the_threshold(spark):
    """Cosines of exactly 0.6, and one just below it, in vectors whose numbers differ much in size."""
    rows = [(1, [1.0, 0.0]), (2, [3e200, 4e200]), (3, [-0.0, 1.0]), (4, [0.6 - 1e-14, -0.8])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in V.similar_vectors(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>"), 0.6).collect()}
    assert got == {1: (1, 1), 2: (2, 1), 3: (1, 1), 4: (0, 4)}
    assert V.similar_vectors(spark.createDataFrame([], "vec_id LONG, embedding ARRAY<DOUBLE>")).count() == 0


def test_components_of_chains_and_stars(spark):
    rnd = random.Random(1)
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    rnd.shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a LONG, b LONG")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 150)}


def test_pieces_decode_to_the_exact_text(spark, vocabulary):
    p = load_pieces(vocabulary)
    texts = ["Hello  world", "", None, " \n\n\tx ▁ ", "日本 😀 é\x00", "y" * 700, "<s> <0x41>"]
    assert decode(p, encode(p, pa.array(texts))).to_pylist() == [t or "" for t in texts]
    got = encode_documents(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "i INT, text STRING, pieces INT"), vocabulary)
    assert got.where("exact").count() == len(texts)


def test_pieces_have_the_best_score(vocabulary):
    from sentencepiece import SentencePieceProcessor

    p, model = load_pieces(vocabulary), SentencePieceProcessor(model_file=vocabulary)
    known = {model.id_to_piece(i): p.score[i] for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    for word in ("internationalisation", "ciónmente", "ab,***"):
        best = [0.0]
        for end in range(1, len(word) + 2):
            text = "▁" + word
            best.append(max([best[end - 1] + p.byte_score * len(text[end - 1].encode())] + [best[i] + known[text[i:end]] for i in range(end) if text[i:end] in known]))
        found = encode(p, pa.array([word]))[0].as_py()
        assert sum(p.score[i] for i in found) == pytest.approx(best[-1])
