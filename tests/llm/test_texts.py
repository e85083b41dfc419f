"""Operators on documents against brute force, with odd rows. All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_class
from paddock.llm.mixing import CLEAN_FIRST, fit_rates, label_domains, mix
from paddock.llm.near_duplicates import near_duplicates
from paddock.llm.quality_rules import fit_rules, judge, measure
from paddock.llm.repeated_passages import remove_repeated_passages
from paddock.llm.text_classifier import quality_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id LONG, text STRING, lang STRING, row STRING, id LONG, matches INT"


def _texts():
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, base = prose(70), prose(300).split()
    texts = [None, None, "", " \n ", "one", "x " * 200, prose(40), prose(40), f"{prose(30)}\n{passage} {prose(9)}", f"{passage}\t{prose(60)}", prose(20) + "  " + passage]
    for edits in (0, 0, 1, 3, 6, 40):
        copy = list(base)
        for i in rnd.sample(range(300), edits):
            copy[i] = word() + "q"
        texts.append(" ".join(copy))
    texts += ["x " * 200, "### $$ " + prose(80), "a\nb b\na\n\nb b\n a"] + [prose(120) for _ in range(8)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with nulls, empty texts, copies, and columns named like those that the operators use themselves."""
    return spark.createDataFrame([(3 * i + 1, t, "en", "r", 7, None) for i, t in enumerate(_texts())], SCHEMA).repartition(3).cache()


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def _classes(rows):
    """The smallest id that links between texts lead to, for each id, by comparing all pairs."""
    runs = {}
    for i, t in rows:
        w = WORD.findall(t or "")
        k = min(5, len(w))
        runs[i] = collections.Counter(tuple(w[j : j + k]) for j in range(len(w) - k + 1)) if k else collections.Counter()
    links = []
    for n, (i, t) in enumerate(rows):
        for j, u in rows[:n]:
            both, all_ = (runs[i] & runs[j]).total(), (runs[i] | runs[j]).total()
            if (t is not None and t == u) or (all_ and both >= 0.8 * all_):
                links.append((i, j))
    best = {i: i for i, _ in rows}
    for _ in rows:
        for i, j in links:
            best[i] = best[j] = min(best[i], best[j])
    return best


def test_near_duplicates_match_brute_force(docs):
    got = _by_id(near_duplicates(docs))
    assert {i: r.class_id for i, r in got.items()} == _classes(sorted((r.doc_id, r.text) for r in docs.collect()))
    assert all(r.kept == (r.class_id == i) for i, r in got.items())


def test_large_families_lose_no_link_away_from_their_centre(spark):
    """Copies of copies: each differs a little from the one before it, and the last ones much from the first."""
    rnd = random.Random(11)
    words, rows = [f"w{rnd.randrange(10**6)}" for _ in range(400)], []
    for i in range(90):
        if i % 30 == 0 and i:
            words = list(words)
            for k in rnd.sample(range(400), 14):
                words[k] = f"n{i}x{k}"
        copy = list(words)
        for k in rnd.sample(range(400), rnd.randint(0, 5)):
            copy[k] = f"e{i}x{k}"
        rows.append((i, " ".join(copy)))
    got = _by_id(near_duplicates(spark.createDataFrame(rows, "doc_id LONG, text STRING")))
    assert {i: r.class_id for i, r in got.items()} == _classes(rows)


def test_one_row_of_each_class_stays_when_ids_repeat(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(80)) for w in ("a", "b", "c"))
    rows = [(7, one), (3, one), (7, two), (5, three), (5, three), (None, two)]
    got = keep_one_of_each_class(spark, spark.createDataFrame(rows, "doc_id LONG, text STRING"), "").collect()
    assert sorted(map(tuple, got)) == [(3, one), (5, three), (7, two)]


def test_repeated_passages_match_brute_force(docs):
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    first = {}
    for i, t in rows:
        w = WORD.findall(t or "")
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j : j + 50]), i)
    found = remove_repeated_passages(docs)
    got = _by_id(found.select("row.doc_id", "row.lang", "n_words", "n_removed", "kept_sha256", "text"))
    assert len(got) == len(rows)
    for i, t in rows:
        w = WORD.findall(t or "")
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j : j + 50])] < i for k in range(j, j + 50)}
        kept = [x for k, x in enumerate(w) if k not in gone]
        r = got[i]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest())
        assert WORD.findall(r.text) == kept and (gone or r.text == (t or ""))


def test_rule_counts_match_brute_force(docs):
    got = _by_id(judge(measure(docs)).select("row.doc_id", "row.text", "*").drop("row"))
    for r in got.values():
        t = r.text or ""
        w = WORD.findall(t)
        runs = collections.Counter(zip(w, w[1:], w[2:]))
        again = {k for j, g in enumerate(zip(w, w[1:], w[2:])) if runs[g] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 50 or 2 * len(again) > len(w)) and not (r.kept and r.base_failed)


def test_votes_reject_a_common_fault_but_not_a_rare_alarm():
    # Made-up votes of three rules: the first finds a fault of its own, the second and third find one together, the third also errs now and then.
    votes = np.array([[0, 0, 0], [1, 0, 0], [0, 1, 1], [0, 0, 1]])
    good = fit_rules(votes, np.array([9000.0, 600.0, 300.0, 5.0]))
    assert good[0] > 0.95 and good[1] < 0.5 and good[2] < 0.1 and good[3] > 0.5
    assert fit_rules(votes[:1], np.array([5.0]))[0] > 0.5


def test_votes_agree_with_labels_that_they_never_saw(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    judged = judge(measure(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])).where("not base_failed").select("row.doc_id", "kept")
    found = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in found.collect()}
    assert kept[0] <= 0.1 and kept[1] >= 0.99


def test_classifier_and_mixing_on_labelled_texts(spark):
    rnd = random.Random(9)
    rows = [(i, " ".join(rnd.choice(["red", "blue", "green"] if i % 3 else ["###", "$$$", "green"]) for _ in range(60)), int(i % 3 > 0), 0) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, None, None), (901, "", None, None)], "doc_id LONG, text STRING, quality INT, toxic INT")
    labels = docs.select("doc_id", "quality", "toxic")
    scores = _by_id(quality_scores(docs.select("doc_id", "text"), labels))
    assert len(scores) == 302 and all(0 <= r.score <= 1 for r in scores.values())
    held = [r for i, r in scores.items() if r.held_out and i < 300]
    assert held and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    mixed = mix(docs.select("doc_id", "text"), label_domains(labels), CLEAN_FIRST, most=1.0, never_drop="clean")
    rates = {r.doc_id: (r.rate, r.copies) for r in mixed.select("row.doc_id", "rate", "copies").collect()}
    assert all(rates[i] == (1.0, 1) for i in range(300) if i % 3)
    assert sum(rates[i][0] for i in range(0, 300, 3)) < 30


@pytest.mark.parametrize("most", [1.0, 4.0])
def test_rare_toxic_text_is_dropped(spark, most):
    rows = [(i, 100, [0.99, 0.005, 0.005]) for i in range(2000)] + [(i, 100, [0.05, 0.9, 0.05]) for i in range(2000, 2100)]
    rows += [(i, 100, [0.02, 0.03, 0.95]) for i in range(2100, 2103)]
    table = spark.createDataFrame(rows, "id INT, tokens LONG, posterior ARRAY<DOUBLE>")
    rates = {r.id: r.rate for r in table.select("id", fit_rates(table, CLEAN_FIRST, most, "clean").alias("rate")).collect()}
    assert [rates[i] for i in range(2100, 2103)] == [0.0] * 3
    assert all(rates[i] >= 1 for i in range(2000)) and 0 < rates[2000] < 1


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id LONG, quality INT, toxic INT")
    assert near_duplicates(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert judge(measure(none)).count() == 0
    assert quality_scores(none, labels).count() == 0
    assert quality_scores(docs, labels).where(F.col("score").isNull()).count() == 0
    assert mix(none, label_domains(labels), CLEAN_FIRST, never_drop="clean").count() == 0
