"""Repeated lines and periodic runs against plain Python. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from stagehand.llm import periodic_runs
from stagehand.llm.line_runs import LineRuns, drop_repeated_lines, line_hashes, without_lines

# The columns after text have names that the operators use inside.
SCHEMA = "doc_id long, text string, line long, proof long, version long, place int, dropped int, runs int, n_words int"


def documents(spark, rows):
    return spark.createDataFrame([(*row, 1, 1, 1, 1, 1, 1, 1) for row in rows], SCHEMA)


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def first_holders_keep(rows):
    """Each document's lines without those that a document with a smaller id holds."""
    holder = {}
    for number, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            holder.setdefault(key(line), number)
    out = []
    for number, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if number is None or len(key(x)) < 10 or holder[key(x)] == number]
        out.append((number, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(out)


LINES = ["All rights reserved.", "  ALL RIGHTS reserved.\t", "Straße nach Köln", "STRAßE nach KÖLN", "short", "", "İstanbul by night", "one line of its own"]
NOTE = "This page was printed on paper."


def pages(n):
    draw = random.Random(3)
    texts = ["\n".join([*draw.choices(LINES, k=draw.randrange(6)), NOTE, f"text of page {k}"]) for k in range(n)]
    odd = [(None, NOTE), (n, None), (n + 1, ""), (n + 2, "\n\n"), (n + 3, f"{NOTE}\n" * 3000), (2, texts[2]), (3, NOTE + "\nanother text of page 3")]
    return [*enumerate(texts), *odd]


@pytest.mark.parametrize("batches", [1, 4])
def test_lines_stay_in_the_first_document_that_holds_them(spark, scratch, batches):
    rows = pages(40)
    found = drop_repeated_lines(documents(spark, rows), scratch, batches).collect()
    assert Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found) == first_holders_keep(rows)


def test_no_documents_lose_no_lines(spark, scratch):
    assert drop_repeated_lines(documents(spark, []), scratch).collect() == []


def test_runs_are_merged_and_found_again(spark, scratch):
    runs = LineRuns(spark, scratch)
    batch = lambda k: documents(spark, [(k, f"{NOTE}\ntext of page {k}")])
    for k in range(4):
        lost = runs.add(batch(k)).collect()
        assert [r["dropped"] for r in lost] == ([[0]] if k else [])
    assert [(r.first, r.last) for r in runs.runs] == [(0, 2), (3, 3)]
    again = LineRuns(spark, scratch)
    assert again.runs == runs.runs and len(again.replaced) == 3
    # The first batch once more: it keeps the line that it claimed.
    assert again.add(batch(0)).collect() == []
    kept = without_lines(batch(9), again.add(batch(9))).first()
    assert (kept["text"], kept["n_lines"], kept["n_dropped"]) == ("text of page 9", 2, 1)


def test_older_runs_are_not_shuffled(spark, scratch):
    runs = LineRuns(spark, scratch)
    runs.add(documents(spark, pages(5)))
    table, seen = runs._read(runs.runs[0], "bigint")
    new = line_hashes(documents(spark, pages(5))).groupBy("line", "proof").count()
    plan = new.join(seen.hint("merge"), ["line", "proof"], "left_anti")._jdf.queryExecution().executedPlan().toString()
    spark.sql(f"DROP TABLE {table}")
    assert plan.count("Exchange") == 1 and "SortMergeJoin" in plan


def all_runs(words):
    """Runs by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = None
        for k, equal in enumerate(same):
            if equal and start is None:
                start = k
            elif not equal and start is not None:
                if k - start + period >= max(12, 2 * period):
                    found.setdefault((start, k - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(seed):
    """Words in which some stretches repeat, with periods of any length."""
    draw = random.Random(seed)
    words = [draw.randrange(draw.choice([2, 3, 60])) for _ in range(draw.choice([0, 1, 13, 90, 500, 900]))]
    for _ in range(draw.randrange(4) if len(words) > 20 else 0):
        at, period = draw.randrange(len(words)), draw.randrange(1, len(words) // 2)
        for k in range(at, draw.randrange(at, len(words))):
            words[k] = words[at + (k - at) % period]
    return words


def test_all_runs_are_found():
    for seed in range(150):
        words = repetitive(seed)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == all_runs(words)


def test_one_word_repeated_is_one_run():
    assert periodic_runs.find_runs(np.zeros(100_000, np.int64)).tolist() == [[0, 100_000, 1]]


def test_runs_are_collapsed(spark):
    texts = [" ".join(f"w{k}" for k in repetitive(seed)) for seed in range(60)]
    texts += [None, "", " \n ", "a b " * 7, "x\ty\n" * 9, "x y " * 9, "x y " * 9, "Y y " * 3000]
    rows = periodic_runs.collapse_runs(documents(spark, [(k // 2, t) for k, t in enumerate(texts)])).collect()
    want = Counter()
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = all_runs(words) if len(words) < 2000 else [(0, len(words), 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        want[k // 2, len(words), tuple(runs), kept] += 1
    assert Counter((r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["text"]) for r in rows) == want


def test_no_documents_have_no_runs(spark):
    assert periodic_runs.collapse_runs(documents(spark, [])).collect() == []
