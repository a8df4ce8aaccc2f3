import re

from tallyline.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string, run int"


def test_longest_original_then_smallest_id_stays(spark):
    texts = {1: "a b", 2: "a  b", 3: "ab", 4: "a\tb ", 5: None, 6: "", 7: " \r\n", 8: "é b", 9: "A b", None: "éb"}
    rows = exact_duplicates(spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)).collect()
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert got == {
        1: (2, 4, False), 2: (2, 4, True), 3: (2, 4, False), 4: (2, 4, False),
        5: (7, 3, False), 6: (7, 3, False), 7: (7, 3, True),
        8: (8, 2, True), None: (8, 2, False), 9: (9, 1, True),
    }


def test_one_text_in_most_rows_and_repeated_rows(spark):
    rows = [(i, "same text" if i % 3 else f"text {i}", None, None) for i in range(900)]
    got = exact_duplicates(spark.createDataFrame(rows + rows[:2], SCHEMA)).collect()
    assert len(got) == 902
    assert {r.group_size for r in got if r.keep_id == 1} == {601}
    assert {r.doc_id for r in got if r.kept} == {1, *range(0, 900, 3)}


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blanks_are_the_six_ascii_ones(spark):
    text = "".join(map(chr, [*range(1, 40), 0x85, 0xA0, 0x2003]))
    row = exact_duplicates(spark.createDataFrame([(1, text, None, None), (2, re.sub("[ \t-\r]", "", text), None, None)], SCHEMA)).first()
    assert row.group_size == 2
