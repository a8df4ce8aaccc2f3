import random
import re
from itertools import combinations

import numpy as np

from tallyline.llm.components import connected, roots
from tallyline.llm.near_dedup import candidates, near_duplicates, new_links, rare_shingles, shingles, signature

SCHEMA = "doc_id long, text string, node string, component_id int"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    """Components by comparing all pairs."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"w{pick.randrange(10**6)}"
    return " ".join(words)


def result(spark, texts):
    rows = near_duplicates(spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}


def test_components_match_all_pairs(spark):
    pick = random.Random(5)
    texts = {1: None, 2: "", 3: " \n", 4: "One two", 5: "one  TWO", 6: "É a b c d", 7: "é a b c d", 8: "a b c d e f", 9: "a b c d e"}
    i = 100
    for size, length, edits in [(1, 60, 0)] * 60 + [(2, 40, 1), (3, 200, 3), (5, 300, 6), (9, 120, 1)] * 6 + [(400, 150, 1), (250, 150, 4)]:
        words = [f"w{pick.randrange(10**6)}" for _ in range(length)]
        for _ in range(size):
            texts[i] = edited(pick, words, edits)
            i += pick.choice((1, 7))
    got, want = result(spark, texts), expected(texts)
    assert {i: got[i] for i in want if got[i] != want[i]} == {}


def test_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b", None, None), (4, "a b", None, 1), (4, "a b", None, 1), (None, None, None, None)], SCHEMA))
    got = sorted((tuple(r) for r in rows.collect()), key=str)
    assert got == [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True), (None, 1, 4, False)]


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 500), (7, 7)]
    got = dict(connected(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(201)} | {400: 400, 500: 400}


def test_roots_of_a_forest(spark):
    edges = [(i + 1, i) for i in range(50)] + [(70, 60), (80, 60), (90, 70)]
    got = dict(roots(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 51)} | {70: 60, 80: 60, 90: 60}


def test_a_pair_whose_signatures_agree_less_than_usual_is_linked():
    """The pair is at the threshold, but only 36 of 64 places of its signatures are equal."""
    same = [f"7w{i}" for i in range(64)]
    sets = [shingles(" ".join(same + [f"{end}{i}" for i in range(10)])) for end in "ab"]
    signatures = np.stack([signature(s) for s in sets])
    assert np.count_nonzero(signatures[0] == signatures[1]) == 36
    assert new_links(np.array([1, 2]), signatures, sets) == [{"a": 1, "b": 2}]


def test_documents_at_the_threshold_beside_a_large_group(spark):
    """Each is like just one member of a group of 1,500 near copies, at a similarity of 0.75 to 0.77."""
    pick = random.Random(8)
    base = [f"b{i}" for i in range(200)]
    texts = {i: edited(pick, base, 3) for i in range(1500)}
    for i in range(2000, 2120):
        words = texts[i - 2000].split()
        start, length = pick.randrange(5, 160), pick.choice((22, 23, 24))
        words[start : start + length] = [f"o{i}x{j}" for j in range(length)]
        texts[i] = " ".join(words)
        a, b = shingle_set(texts[i]), shingle_set(texts[i - 2000])
        assert 75 * len(a | b) <= 100 * len(a & b) < 78 * len(a | b)
    got = result(spark, texts)
    assert {i: r[1] for i, r in got.items() if r[1] != 0} == {}


def test_only_likely_partners_of_other_groups_are_compared():
    """1 and 2 are alike and apart, 3 and 4 are alike and already together, and 5 is like none."""
    pick = random.Random(4)
    base = [[f"{k}w{i}" for i in range(100)] for k in range(3)]
    texts = [edited(pick, base[k], edits) for k, edits in ((0, 1), (0, 1), (1, 1), (1, 1), (2, 0))]
    signatures = np.stack([signature(shingles(t)) for t in texts])
    assert candidates(np.arange(1, 6), np.array([1, 2, 3, 3, 5]), signatures) == [[1, 2]]
    assert candidates(np.arange(1, 6), np.array([1, 2, 3, 4, 5]), signatures) == [[1, 2], [3, 4]]


def test_edited_copies_beyond_the_threshold_are_not_compared(spark):
    """Each copy has over a quarter of its shingles to itself, so only the two that differ in a word are left to compare."""
    pick = random.Random(9)
    base = [f"b{i}" for i in range(100)]
    texts = [edited(pick, base[:4] + base, 9) for _ in range(300)] + [" ".join(base), " ".join([*base[:99], "end"])]
    sets = spark.createDataFrame([(i, shingles(t).view(np.int64).tolist()) for i, t in enumerate(texts)], "id long, set array<long>")
    left = {r.id for r in rare_shingles(sets).select("id").distinct().collect()}
    assert {300, 301} <= left and len(left) < 30
