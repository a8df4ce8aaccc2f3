import numpy as np
import pytest

from conftest import data_dir
from tallyline.llm import queries
from tallyline.llm.toxicity import Restorer, toxicity_scores, trigram_counts
from tallyline.sources.tables import read_table

SCHEMA = "doc_id long, text string, score string, toxic int"


@pytest.fixture(scope="module")
def restorer(spark):
    words = "you are a moron and an idiot with stupid clown manners the loser was pathetic ".split()
    rows = [(i, " ".join(words[i % 7 :]), None, None) for i in range(200)]
    return Restorer(trigram_counts(spark.createDataFrame(rows, SCHEMA), "text"))


@pytest.mark.parametrize(
    # Disguised insults made up for the test.
    ("disguised", "plain"),
    [("you 1d10t", "you idiot"), ("a l0$er", "a loser"), ("the m o r o n was", "the moron was"), ("stuuuupid\nclowwwwn", "stupid\nclown"),
     ("P@thetic!!", "pathetic"), ("an i-d-i-o-t", "an idiot"), ("You are, a clown. 2024", "you are, a clown. 2024"), ("", ""), (None, "")],
)
def test_disguises_are_undone(restorer, disguised, plain):
    assert restorer(disguised) == plain


def test_held_out_documents(spark):
    base = data_dir("sf0.1")
    rows = queries.toxicity_scores(spark, base).join(read_table(spark, base, "labels"), "doc_id").filter("held_out").collect()
    toxic, found = np.array([r.toxic for r in rows]), np.array([r.predicted for r in rows])
    assert found[toxic == 1].mean() > 0.8 and found[toxic == 0].mean() < 0.01


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "x", 1), (2, "", "x", 1), (2, "", "x", 1), (None, "a b", None, None)], SCHEMA)
    none = spark.createDataFrame([(1, None), (None, 1)], "id long, toxic int")
    unknown = toxicity_scores(docs, none).collect()
    assert len(unknown) == 4 and all(r.predicted == 0 and 0 <= r.score < 1e-9 for r in unknown)
    both = spark.createDataFrame([(1, 1), (2, 0), (9, 1)], "id long, toxic int")
    rows = toxicity_scores(docs, both).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert toxicity_scores(docs.limit(0), both).count() == 0
