from pyspark.sql import functions as F

from startide.llm import languages
from startide.llm.columns import fold


def test_held_out_texts_get_their_language(docs):
    prose = docs.where("doc_id < 60")
    held_out = fold(4) == 2
    model = languages.learn(prose.where(~held_out).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "oo").otherwise("aa")))
    found = {r.doc_id: r for r in languages.identify(docs, model).where("doc_id IS NOT NULL").collect()}
    assert all(found[i].lang_pred == ("aa" if i % 2 else "oo") and found[i].score > 0.9 for i in range(60))
    assert [found[i].lang_pred for i in (64, 65, 66)] == ["und"] * 3


def test_unseen_words_use_their_letter_groups(spark):
    rows = spark.createDataFrame([(1, "thing thick", "en"), (2, "schon schick", "de")], "doc_id long, text string, lang string")
    model = languages.learn(rows)
    new = spark.createDataFrame([(1, "thith"), (2, "SCHOCK"), (3, "123 !"), (4, "ありがとう")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify(new, model).collect()}
    assert (found[1][0], found[2][0], found[3]) == ("en", "de", ("und", 0.0))
    assert found[4][1] == 0.5  # nothing speaks for either


def test_keeping_and_nothing_learned(docs, no_docs):
    kept = languages.keep_identified(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(range(60))
    assert languages.keep_identified(no_docs).count() == 0
    assert {r.lang_pred for r in languages.identify(docs, languages.learn(no_docs)).collect()} == {"und"}


def test_a_very_rare_language_is_learned(spark):
    common = spark.range(30_000).selectExpr("id AS doc_id", "concat('thing thick ', id % 7) AS text", "if(id % 2 = 0, 'en', 'xx') AS lang")
    rare = spark.createDataFrame([(30_000, "ありがとう ございます", "ja")], "doc_id long, text string, lang string")
    found = languages.identify(rare, languages.learn(common.union(rare))).first()
    assert found.lang_pred == "ja" and found.score > 0.9
    assert languages.keep_identified(common.union(rare)).where("lang = 'ja'").count() == 1
