import random

from tallyline.llm.packing import pack, pack_documents

SCHEMA = "doc_id long, text string, start int, bin_id string"


def test_bins_hold_all_pieces_and_are_as_small_as_permitted():
    pick = random.Random(1)
    lengths = [min(int(pick.lognormvariate(5, 1)) + 1, 1000) for _ in range(5000)]
    bins = pack(lengths, (250, 500, 1000))
    assert sorted(i for _, members in bins for i in members) == list(range(5000))
    for capacity, members in bins:
        used = sum(lengths[i] for i in members)
        assert used <= capacity == next(c for c in (250, 500, 1000) if c >= used)
    assert sum(lengths) > 0.99 * sum(c for c, _ in bins)


def test_the_cheapest_length_is_opened_and_then_downsized():
    assert pack([6, 6], (10, 12)) == [(12, [1, 0])]
    assert [c for c, _ in pack([3], (4, 100))] == [4]
    # A price that punishes long sequences splits what would fit in one.
    assert [c for c, _ in pack([5, 5], (5, 10), price=lambda c: c * c)] == [5, 5]
    assert pack([], (4,)) == []


def test_documents_are_cut_without_gaps(spark):
    texts = {1: "x" * 25, 2: "é" * 10, 3: None, 4: "", 5: "abc", None: "no id"}
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in texts.items()] + [(5, "abc", 7, "x")], SCHEMA)
    rows = pack_documents(docs, capacities=(5, 10)).collect()
    spans = {}
    for r in rows:
        spans.setdefault(r.doc_id, []).append((r.start, r.end))
    assert {k: sorted(v) for k, v in spans.items()} == {
        1: [(0, 10), (10, 20), (20, 25)], 2: [(0, 10)], 3: [(0, 0)], 4: [(0, 0)], 5: [(0, 3), (0, 3)], None: [(0, 5)],
    }
    for b in {r.bin_id for r in rows} - {None}:
        members = sorted((r.position, r.end - r.start, r.capacity) for r in rows if r.bin_id == b)
        assert [m[0] for m in members] == [sum(m[1] for m in members[:i]) for i in range(len(members))]
        assert sum(m[1] for m in members) <= members[0][2]
    assert pack_documents(docs.limit(0)).count() == 0
