"""Near-duplicate groups equal an all-pairs brute force; components follow chains."""

import itertools
import os
import random
import re
import uuid

from stagehand.operators.similarity import candidate_pairs, connected_components
from stagehand.plans.reviews import review_near_duplicate_groups

WS = "[ \t\n\x0b\f\r]"


def brute_force(rows, num=4, den=5, min_tokens=5):
    def tokens(s):
        return frozenset(t for t in re.split(WS, re.sub(WS + "+$", "", s.lower())) if t)

    items = [(i, tokens(s)) for i, s in set(rows) if s is not None]
    items = [(i, s) for i, s in items if len(s) >= min_tokens]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i, _ in items:
        find(i)
    for (ia, sa), (ib, sb) in itertools.combinations(items, 2):
        inter = len(sa & sb)
        if ia == ib or den * inter >= num * (len(sa) + len(sb) - inter):
            ra, rb = find(ia), find(ib)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i, _ in items:
        groups.setdefault(find(i), set()).add(i)
    return {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}


def write_reviews(spark, scratch, rows):
    path = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(path)
    spark.createDataFrame([(1, s, i) for i, s in rows], "cid bigint, review_str string, id_review bigint").write.parquet(
        os.path.join(path, "movie_review.parquet")
    )
    return path


def test_groups_match_brute_force_on_built_reviews(spark, scratch):
    base = "the plot was warm and the actors were clever in every scene"
    rows = [(1, base), (2, base + " indeed"), (3, base.upper()), (4, "something else entirely different here now")]
    rows += [(5, "a b c d e f g h i j"), (6, "a b c d e f g h i x"), (7, "a b c d e f g h x y"), (8, "a b c d e f g x y z")]
    rows += [(9, "short text"), (10, None), (11, "   "), (12, "k l m n o p"), (12, "a b c d e f g h i j")]
    rows += [(100 + k, "same words over and over again here") for k in range(200)]  # a big group of copies
    got = {r.id_review: (r.group_id, r.group_size) for r in review_near_duplicate_groups(spark, write_reviews(spark, scratch, rows)).collect()}
    assert got == brute_force(rows)
    assert got[5] == got[8] == (5, 5)  # 5~6~7~8 is a chain; 12 joins through its second text


def test_groups_match_brute_force_on_small_scale(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(r.id_review, r.review_str) for r in spark.read.parquet(f"{source}/movie_review.parquet").collect()]
    got = {r.id_review: (r.group_id, r.group_size) for r in review_near_duplicate_groups(spark, source).collect()}
    assert got == brute_force(rows)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("x", "y")], "src string, dst string")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert set(labels[f"n{i:03d}"] for i in range(41)) == {"n000"}
    assert labels["x"] == labels["y"] == "x"


def test_sets_of_common_words_are_rarely_compared(spark):
    draw = random.Random(4)
    rows = [(k, [f"w{x}" for x in draw.sample(range(120), 30)], 30) for k in range(300)]
    sets = spark.createDataFrame(rows, "set bigint, tokens array<string>, size int")
    assert candidate_pairs(sets, 4, 5).count() < 50  # of 44,850 pairs
