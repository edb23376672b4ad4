"""All stages of the corpus pipeline in a row."""

import tempfile

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, docs, no_docs):
    for rows in (docs.where("doc_id IS NOT NULL"), no_docs):
        tables, left = tempfile.mkdtemp(prefix="tables-"), rows
        rows.write.parquet(f"{tables}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, tables)
            assert left.columns == rows.columns, name
        packed = corpus_pipeline.run(spark, tables)
        kept = {r.doc_id for r in left.collect()}
        assert {r.doc_id for r in packed.select("doc_id").collect()} == kept
        # The prose stays but for copies; texts without a letter go.
        assert not rows.count() or len(kept & set(range(60))) > 50 and not kept & {64, 65, 66}
