import corpus_pipeline
from conftest import data_dir
from tallyline.sources.tables import read_table


def test_stages_keep_clean_documents(spark):
    base = data_dir("sf0.001")
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {r.doc_id for r in labels.filter("toxic = 0").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= ids and len(left) > 0.8 * len(ids), name
        if name == "toxicity":
            assert ids - left and len((ids - left) & clean) <= 1
        ids = left
    assert docs.select("text").distinct().count() == docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, base)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids


def test_run_reads_what_it_wrote(spark):
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).filter("bin_id is not null").count() > 0


def test_each_row_is_kept_or_dropped_by_its_own_text(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(80))
    near = words("a") + " end"
    rows = [(1, words("a")), (None, words("a")), (None, words("b")), (None, words("c")), (2, near), (2, words("d"))]
    rows += [(3, words("e"))] * 3 + [(None, words("f"))] * 2 + [(4, words("a")), (4, words("g"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda found: sorted(((r.doc_id, r.text[:2]) for r in found.collect()), key=str)
    alone = [(2, "d0"), (3, "e0"), (4, "g0"), (None, "b0"), (None, "c0"), (None, "f0")]
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert left(exact) == sorted([(1, "a0"), (2, "a0"), *alone], key=str)
    assert left(corpus_pipeline.drop_near_copies(spark, exact, "")) == sorted([(1, "a0"), *alone], key=str)
    assert left(corpus_pipeline.drop_near_copies(spark, docs, "")) == sorted([(1, "a0"), *alone], key=str)


def test_other_columns_and_odd_texts_pass_through_all_stages(spark):
    """Columns called like those that stages add, a very long text, a NULL one and an empty table."""
    schema = "doc_id long, text string, n_chars long, row_key string, score string, predicted int, secret_spans string, kept string, `a.b` int"
    long = " ".join(f"word{i * i}" for i in range(100_000))
    texts = {7: "some plain words", 3: "some plain  words", 5: long, 6: long + " end", 8: None, 9: ""}
    docs = spark.createDataFrame([(i, t, len(t or ""), f"k{i}", "s", 5, "x", "no", i) for i, t in texts.items()], schema)
    base = data_dir("sf0.001")
    for rows, ids in ((docs, {3, 5, 8}), (docs.limit(0), set())):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, base).checkpoint()
            assert rows.columns == docs.columns
        left = rows.collect()
        assert {r.doc_id for r in left} == ids
        assert all((r.text, r.n_chars) == (texts[r.doc_id], texts[r.doc_id] and len(texts[r.doc_id])) or not r.text for r in left)
        assert all(tuple(r)[3:] == (f"k{r.doc_id}", "s", 5, "x", "no", r.doc_id) for r in left)
