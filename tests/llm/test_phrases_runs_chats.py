"""Phrases, periodic runs and chat formatting against brute force. All texts and chat turns are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paddock.llm import collocations as C
from paddock.llm.chat_format import final_messages, format_chats, formatted, read_turns, trained_texts
from paddock.llm.collocations import collocations
from paddock.llm.periodic_runs import collapse_runs

TEXTS = "doc_id LONG, text STRING, lang STRING, row STRING, left INT, id INT, n INT, chunk STRING"


def _phrases(rows, least, most):
    """The expected phrases, by counting every phrase of every piece."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            counts["und" if lang is None else lang].update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = []
    for lang, c in counts.items():
        found = []
        for phrase, a in c.items():
            longer = [b for p, b in c.items() if len(phrase) < len(p) and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
            if len(phrase) > 1 and a >= least and not any(b >= least and 100 * b >= 80 * a for b in longer):
                score, k = min((2_000_000 * a // (c[phrase[:k]] + c[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), c[phrase[:k]], c[phrase[k:]]))
        n = sum(v for p, v in c.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return out


@pytest.mark.parametrize("most", [2000, 3])
def test_phrases_equal_counting_all(spark, most):
    rnd = random.Random(5)
    texts = [None, "", " .,;\n", "a", "Ab aB ab Ab ab. ab\x0bab", "É é É é", "x " * 300]
    texts += ["".join(rnd.choice(["a", "B", "c", "é", "dd"]) + rnd.choice([" ", " ", "\t", ", ", "\n"]) for _ in range(rnd.randint(1, 60))) for _ in range(60)]
    rows = [(i % 9, t, [None, "en", "en", "", "und"][i % 5], "r", 1, 2, 3, "c") for i, t in enumerate(texts)]
    got = collocations(spark.createDataFrame(rows, TEXTS).repartition(3), least=4, per_language=most)
    assert sorted(map(tuple, got.collect())) == sorted(_phrases([(r[1], r[2]) for r in rows], 4, most))


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], TEXTS)).collect() == []


def _runs(w):
    """Every maximal run with its smallest period, by trying all periods."""
    out = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            part = w[i : j + q]
            if len(part) >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                out.append((i, len(part), q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_trying_all_periods(spark):
    rnd = random.Random(8)
    texts = [None, "", " \n\t", "a", "a\na\x0ba a\ra a", "ab " * 5000, " ".join(str(i % 700) for i in range(5000))]
    for _ in range(250):
        words = []
        for _ in range(rnd.randint(1, 5)):
            part = [rnd.choice("ab" if rnd.random() < 0.5 else "aéißz") for _ in range(rnd.randint(1, 11))]
            words += (part * 8)[: rnd.randint(1, 8 * len(part))]
        texts.append("\n".join(words))
    docs = spark.createDataFrame([(i % 50, t, "en", "r", i, 2, 3, "c") for i, t in enumerate(texts)], TEXTS)
    found = {r.row.left: r for r in collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(w) if i != 5 else [(0, 5000, 1)]
        assert [tuple(r) for r in found[i].runs] == runs and found[i].n_words == len(w)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert collapse_runs(docs.where("false")).collect() == []


EVENTS = "conv_id LONG, message INT, seq INT, action STRING, role STRING, text STRING, turns STRING, segments STRING"


def test_events_lead_to_the_last_version(spark):
    log = [
        (1, 0, 0, "open", "user", ""), (1, 0, 1, "delta", None, "Hel"), (1, 0, 2, "delta", None, "lo"),
        (1, 1, 0, "open", "assistant", ""), (1, 1, 1, "delta", None, "Bad"), (1, 1, 2, "regenerate", None, None),
        (1, 1, 3, "delta", None, "Good"), (1, 1, 4, "delta", None, " day"),
        (1, 2, 0, "open", "user", ""), (1, 2, 1, "delta", None, "x"), (1, 2, 2, "edit", None, "y"), (1, 2, 3, "edit", None, "z"), (1, 2, 4, "delta", None, "!"),
        (1, 3, 0, "open", None, None), (None, 0, 0, "delta", "tool", "t"),
    ]
    events = log * 2
    random.Random(2).shuffle(events)
    rows = final_messages(spark.createDataFrame([(*e, "t", "s") for e in events], EVENTS).repartition(5)).collect()
    expected = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Good day"), (1, 2, "user", "z!"), (1, 3, None, ""), (None, 0, "tool", "t")]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_chats_are_read_back_exactly(spark):
    marks = ["<", "|", "\\", "<|", "<\\|", "<|eot_id|>", "<|end_header_id|>\n\n", "</s>[INST] ok [/INST]", "$1", "é🙂", "\n", ""]
    rnd = random.Random(6)
    text = lambda: "".join(rnd.choice(marks) for _ in range(rnd.randint(0, 7)))
    chats = {i: [(rnd.choice(["user", "assistant", "assistant", "", text()]), text()) for _ in range(rnd.randint(1, 9))] for i in range(300)}
    rows = [(i, j, 0, "", role, t, "t", "s") for i, turns in chats.items() for j, (role, t) in enumerate(turns)] + [(-1, 0, 0, "", None, None, "t", "s")]
    made = format_chats(spark.createDataFrame(rows, EVENTS).repartition(4))
    found = made.select("conv_id", read_turns(formatted(F.col("segments"))).alias("turns"), trained_texts(F.col("segments")).alias("trained")).collect()
    chats[-1] = [("", "")]
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == chats
    assert all(r.trained == [t for role, t in chats[r.conv_id] if role == "assistant"] for r in found)
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert format_chats(final_messages(spark.createDataFrame([], EVENTS))).collect() == []


def test_neighbouring_words_are_counted_in_blocks():
    """A table of rare pairs is as long as the texts, so they travel by bucket; equal pairs of several blocks add up."""
    words = [f"w{i}" for i in range(20_000)]
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(words), " ".join(words[:3])], "lang": ["en", "en"]})
    blocks = list(C._count_pairs(lambda ids: np.ones(len(ids), bool))([texts])) * 2
    assert all(b.num_rows <= C.BUCKETS for b in blocks)
    rows = pa.Table.from_batches(blocks).sort_by("bucket").to_batches()
    counts = [n for b in C._add_blocks(1)(rows) for n in b.column("n").to_pylist()]
    assert sorted(counts) == [2] * 19_997 + [4] * 2
    assert sum(b.num_rows for b in C._add_blocks(3)(rows)) == 2


def test_different_pairs_of_one_id_stay_apart():
    ids, left = np.array([7, 7, 7, 5], np.uint64), np.array([1, 2, 1, 9], np.uint64)
    found = C._sums(ids, left, np.array([10, 20, 30, 40]))
    assert [x.tolist() for x in found] == [[5, 7, 7], [9, 1, 2], [40, 40, 20]]
