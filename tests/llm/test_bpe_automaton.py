import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from tallyline.llm.bpe_automaton import codec, load_automaton

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def automaton():
    return load_automaton(PATH)


def texts():
    pick = random.Random(3)
    parts = ["the", "ing", "hello", " ", "  ", "\n", "\t", "aaaa", "a", "é", "ñó", "😀", "\x00", "\x1c", "\x85", "　", "'s", "'LL",
             "12345", "½", "Ⅷ", "==", "!!!", "zu", "keit", "<|endoftext|>", "ſ", "​", "é", "的", "ab" * 40]
    made = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(1500)]
    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and c % 7 == 0)
    return made + ["", " " * 999, "a" * 5001, "ha" * 3000, *("".join(pick.choices("abehnst i", k=90)) for _ in range(1500)), every[:60000]]


def test_ids_and_text_match_the_tokenizers_library(automaton):
    library = Tokenizer.from_file(PATH)
    for text in texts():
        want = library.encode(text, add_special_tokens=False).ids
        got = automaton.encode(text)
        assert list(memoryview(got).cast("I")) == want, text[:80]
        assert automaton.decode(got) == library.decode(want, skip_special_tokens=False) == text


def test_columns_with_odd_rows(spark):
    encode, decode = codec(spark, PATH)
    df = spark.createDataFrame([(1, None, None), (2, "", "x"), (3, "two words", "x"), (3, "two words", "x")], SCHEMA)
    rows = df.select("doc_id", encode("text").alias("e")).select("doc_id", "e", decode("e").alias("t")).collect()
    assert sorted((r.doc_id, len(r.e), r.t) for r in rows) == [(1, 0, ""), (2, 0, ""), (3, 8, "two words"), (3, 8, "two words")]
    assert df.limit(0).select(encode("text")).count() == 0
