from startide.llm import mixing


def test_targets_share_out_what_full_sources_leave():
    got = mixing.targets({"a": 10, "b": 100, "c": 100}, [5, 2, 1])
    assert got["a"] == 20 and abs(got["b"] - 2 * got["c"]) < 1e-9 and abs(sum(got.values()) - 315) < 1e-9
    assert mixing.targets({"a": 0, None: 0}, [5, 2, 1]) == {"a": 0, None: 0}


def test_taken_words_meet_the_targets(docs, no_docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    text = {r.doc_id: r.text for r in docs.collect()}
    by_size = {}
    for r in rows:
        if r.doc_id is not None:
            assert r["size"] == len((text[r.doc_id] or "").encode().split())
        assert r.taken in (0, r["size"], 2 * r["size"])
        by_size.setdefault(r.source_size, []).append(r)
    for size, own in by_size.items():
        assert size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2
    assert sorted(map(str, mixing.mix(docs.repartition(5)).collect())) == sorted(map(str, rows))
    assert mixing.mix(no_docs).count() == 0


def test_mixed_documents_repeat_as_taken(docs):
    taken = sum(r.taken for r in mixing.mix(docs).collect())
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == taken


def test_a_source_of_many_even_documents_is_met_closely(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('w ', id) AS text", "if(id % 4 = 0, 'b', 'a') AS source")
    for r in mixing.mix(docs).groupBy("source_size", "target").sum("taken").collect():
        assert abs(r["sum(taken)"] - r.target) <= 2


def test_short_documents_fill_what_long_ones_leave(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat(repeat('w ', if(id % 20 = 0, 5000, 10)), id) AS text", "'a' AS source")
    for share in (0.11, 0.33, 0.57, 0.79):
        rows = mixing.mix(docs, share=share).collect()
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 0.001 * rows[0].target + 11
