"""The corpus pipeline as a whole, and operators on empty tables, clashing column names and very long texts. All rows are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm.main_text import TreeModel, extract_main_text
from paddock.llm.piece_encoding import encode_documents
from paddock.llm.similar_vectors import similar_vectors
from paddock.llm.url_filter import filter_urls
from paddock.llm.web_archives import archive_and_read

DOCUMENTS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, row STRING, class_id INT, row_key INT"
CLASHING = "text STRING, row STRING, id INT, host INT, score INT, lead INT, digest INT, archive INT, block INT, n_links INT"


def _corpus():
    """Clean texts, a near copy, a passage that two texts share, insults, symbols, and odd rows; and the labels of some."""
    rnd = random.Random(7)
    words = ["".join(rnd.choice("aeioulnrst") for _ in range(rnd.randint(2, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    passage = prose(60)
    texts = {i: prose(120) for i in range(1, 41)}
    texts[41] = texts[1] + " again"
    texts[42], texts[43] = f"{prose(70)} {passage} {prose(5)}", f"{prose(80)} {passage} {prose(9)}"
    texts |= {i: " ".join(rnd.choice(["vile", "scum", "filth", "idiots", *words[:60]]) for _ in range(120)) for i in range(50, 70)}
    texts |= {80: None, 81: "", 82: "short", 83: prose(60_000)}
    labels = [(i, 1, 0) for i in range(2, 30)] + [(i, 1, 1) for i in range(50, 64)] + [(82, 0, 0), (None, None, None), (999, 0, 1)]
    return texts, passage, labels


def _run(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder)


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    texts, passage, labels = _corpus()
    rows = [(i, t, None if i % 3 else "en", None, len(t or ""), "r", 1, 2) for i, t in texts.items()]
    done = _run(spark, scratch, [*rows, rows[4], (None, texts[42][::-1], None, None, None, None, None, None)], labels)
    got = done.select("doc_id", "n_chars", "n_pieces", "exact", "row").collect()
    ids = [r.doc_id for r in got]
    assert len(ids) == len(set(ids))
    assert {*range(1, 41), 42, 43, 83} <= set(ids) and not set(ids) & {41, 80, 81, 82, *range(50, 70)}
    assert all(r.exact and r.n_pieces > 0 for r in got)
    length = {r.doc_id: r.n_chars for r in got}
    assert length[42] == len(texts[42]) and length[43] == len(texts[43]) - len(passage) - 1


def test_pipeline_of_no_documents(spark, scratch):
    assert _run(spark, scratch, [], []).count() == 0


@pytest.mark.parametrize("rows", [0, 3])
def test_page_operators_with_clashing_names(spark, rows):
    extra = spark.createDataFrame([("t", "r", *range(8))] * rows, CLASHING).withColumn("n", F.monotonically_increasing_id())
    pages = extra.withColumns({"page_id": F.col("n"), "url": F.lit("http://a.org/b"), "html": F.lit("<p>" + "long " * 200_000), "vec_id": F.col("n"), "embedding": F.array(F.lit(1.0), F.lit(2.0))})
    model = TreeModel({"<p>": 5.0}, ((0.9, 0.1), (0.1, 0.9)), ((0.9, 0.1), (0.1, 0.9)))
    assert [r.n_chars for r in extract_main_text(pages, model=model).select("n_chars").collect()] == [999_999] * rows
    assert [(r.row.host, r.rule) for r in filter_urls(pages).select("row", "rule").collect()] == [(1, "org/")] * rows
    assert sorted(r.record_type for r in archive_and_read(pages).collect()) == ["response", "revisit", "revisit"][:rows]
    assert [r.n_links for r in similar_vectors(pages).collect()] == [2] * rows
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert encode_documents(pages, vocabulary, text_col="html").where("exact and row.lead = 3").count() == rows
