"""Matching, dominance counts, frequent pairs, cohorts and keywords against plain Python and SQL. All rows are made up for the tests."""

import random
from collections import Counter, defaultdict, deque
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stagehand.operators.dominance import count_weaker
from stagehand.operators.matching import match_first_in_first_out
from stagehand.operators.pairs import frequent_pairs
from stagehand.plans import purchases, reviews


def queue(moves):
    """Matches of one key's (name, quantity) in order."""
    stock, found = deque(), Counter()
    for name, quantity in moves:
        if quantity > 0:
            stock.append([name, quantity])
        while quantity < 0:
            source = stock[0] if stock else [None, -quantity]
            units = min(source[1], -quantity)
            found[name, source[0]] += units
            quantity += units
            source[1] -= units
            if stock and not source[1]:
                stock.popleft()
    return found


def test_matches_equal_a_queue(spark):
    draw = random.Random(4)
    moves = {key: [(f"m{k}", draw.choice([-9, -3, -1, 0, 1, 2, 8])) for k in range(draw.choice([1, 2, 30, 200]))] for key in range(60)}
    moves[99] = [("only", -5)]
    rows = [(key, k, name, q) for key, part in moves.items() for k, (name, q) in enumerate(part)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "item int, at int, name string, quantity long")
    found = match_first_in_first_out(df, ["item"], [F.col("at")], "name", "quantity").collect()
    want = {(key, *pair): units for key, part in moves.items() for pair, units in queue(part).items()}
    assert {(r["item"], r["taken_by"], r["taken_from"]): r["units"] for r in found} == want
    assert len(found) == len(want)


def test_returns_are_booked_against_earlier_invoices(spark, odd):
    lines = purchases._dated_customer_lines(spark, odd).select("_customer", "stock_code", "invoice_no", "_ts", "_qty").collect()
    sums, times = Counter(), {}
    for r in lines:
        key = r[0], r[1], r[2]
        sums[key] += r["_qty"]
        times[key] = min(times.get(key, r["_ts"]), r["_ts"])
    moves = defaultdict(list)
    for (customer, code, invoice), q in sorted(sums.items(), key=lambda x: (times[x[0]], x[1] < 0, x[0][2])):
        moves[customer, code].append((invoice, q))
    want = {(*key, *pair): units for key, part in moves.items() for pair, units in queue(part).items()}
    found = purchases.match_returns_to_purchases(spark, odd).collect()
    assert want and {tuple(r)[:4]: r["units"] for r in found} == want


@pytest.mark.parametrize("spread", [3, 60])
def test_weaker_points_equal_brute_force(spark, spread):
    draw = random.Random(spread)
    # One key holds most rows.
    point = lambda: (draw.choice("aaaaab"), draw.randrange(-2, spread), draw.randrange(spread))
    points, asked = [point() for _ in range(900)], [point() for _ in range(300)] + [("none", 1, 1)]
    schema = "key string, low long, high long"
    found = count_weaker(spark.createDataFrame(points, schema), spark.createDataFrame(asked, schema), ["key"], "low", "high").collect()
    want = {q: (sum(p[0] == q[0] for p in points), sum(p[0] == q[0] and p[1] <= q[1] and p[2] >= q[2] for p in points)) for q in asked}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want


def test_pairs_with_one_very_large_basket(spark):
    draw = random.Random(2)
    baskets = {k: set(draw.choices("abcdefgh", k=3)) for k in range(150)} | {999: {f"x{k}" for k in range(5000)} | set("abc")}
    rows = [(k, item) for k, items in baskets.items() for item in items for _ in range(2)]
    found = frequent_pairs(spark.createDataFrame(rows, "basket int, item string"), "basket", "item", 0.05).collect()
    single = Counter(i for items in baskets.values() for i in items)
    both = Counter(p for k, items in baskets.items() for p in combinations(sorted(items & set("abcdefgh")), 2))
    want = {(a, b, n, single[a], single[b], len(baskets)) for (a, b), n in both.items() if n >= 0.05 * len(baskets)}
    assert want and {tuple(r) for r in found} == want and len(found) == len(want)


def test_cohort_sizes_add_up_to_all_customers(spark, odd):
    rows = purchases.customer_cohort_retention(spark, odd).collect()
    first = [r for r in rows if r["months_since"] == 0]
    lines = purchases._dated_customer_lines(spark, odd).where("NOT startswith(invoice_no, 'C')")
    assert sum(r["cohort_size"] for r in first) == lines.select("_customer").distinct().count()
    assert all(r["retention"] == 1 for r in first)


def test_keyword_scores_equal_plain_python(spark, odd):
    tokens = reviews.review_content_tokens(spark, odd).collect()
    labels = {r["id_review"]: r["label"] == 1 for r in reviews.latest_labels(reviews._labels(spark, odd)).collect()}
    words = {(r["id_review"], w) for r in tokens if r["id_review"] in labels for w in r["content_tokens"] or [] if w}
    have = Counter((w, labels[k]) for k, w in words)
    positive = sum(labels.values())
    rows = reviews.review_keyword_candidates(spark, odd).collect()
    assert {r["word"]: (r["n_positive"], r["n_negative"]) for r in rows} == {w: (have[w, True], have[w, False]) for _, w in words}
    for r in rows:
        found = r["n_positive"] + r["n_negative"]
        assert r["precision"] == pytest.approx(r["n_positive"] / found)
        assert r["recall"] == pytest.approx(r["n_positive"] / positive)
        assert r["f1"] == pytest.approx(2 * r["n_positive"] / (found + positive))


def test_only_products_with_a_return_are_matched(spark, scratch, monkeypatch):
    line = lambda invoice, code, quantity, day: (invoice, code, "d", quantity, f"1/{day}/2023 9:00", "2.5", "7", "UK")
    rows = [line("1", "A", "5", 1), line("C2", "A", "-3", 2), line("3", "B", "4", 1)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in purchases.BUSINESS)).write.parquet(f"{scratch}/user_purchase.parquet")
    sorted_codes = []
    match = purchases.match_first_in_first_out

    def watched(moves, *args):
        sorted_codes.extend(r[0] for r in moves.select("stock_code").distinct().collect())
        return match(moves, *args)

    monkeypatch.setattr(purchases, "match_first_in_first_out", watched)
    assert [tuple(r) for r in purchases.match_returns_to_purchases(spark, scratch).collect()] == [(7, "A", "C2", "1", 3)]
    assert sorted_codes == ["A"]
