import random

from pyspark.sql import functions as F

from startide.llm import multisets as m

PARTS = [f"paragraph number {i} says {i * i}" for i in range(40)]


def prints(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return rows.withColumn("p", m.fingerprint(F.col("text")))


def test_order_does_not_matter_but_everything_else_does(spark):
    texts = ["\n".join(PARTS), "\n".join(reversed(PARTS)), "\n".join(PARTS[1:]), "\n".join([*PARTS, PARTS[0]]), "", "\n\n"]
    p = [tuple(r.p) for r in prints(spark, texts).orderBy("i").collect()]
    assert p[0] == p[1] and p[4] == p[5] and len(set(p)) == 4


def test_paragraphs_can_be_added_and_taken(spark):
    a, b, both = ("\n".join(x) for x in (PARTS[:25], PARTS[25:], PARTS))
    row = spark.createDataFrame([(a, b, both)], "a string, b string, c string").select(*(m.fingerprint(F.col(c)).alias(c) for c in "abc"))
    got = row.select(m.insert(F.col("a"), F.col("b")) == F.col("c"), m.remove(F.col("c"), F.col("b")) == F.col("a")).first()
    assert tuple(got) == (True, True)


def test_likeness_is_about_the_common_share(spark):
    texts = ["\n".join(PARTS), "\n".join(PARTS[:30] + ["new %d" % i for i in range(10)]), "\n".join("other %d" % i for i in range(40)), ""]
    p = prints(spark, texts)
    pairs = p.alias("x").join(p.alias("y"), F.lit(True)).select("x.i", F.col("y.i").alias("j"), m.likeness(F.col("x.p"), F.col("y.p")).alias("n"))
    near = {(r.i, r.j): r.n for r in pairs.collect()}
    assert all(near[i, i] == 1 for i in range(4)) and abs(near[0, 1] - 0.75) < 0.2 and near[0, 2] < 0.3 and near[0, 3] == 0


def test_text_form_and_long_texts(spark, docs):
    got = docs.select("text", m.to_text(m.fingerprint(F.coalesce("text", F.lit("")))).alias("t")).collect()
    assert {len(r.t) for r in got} == {15 * 41}
    assert len({r.t for r in got}) == len({"\n".join(filter(None, (r.text or "").split("\n"))) for r in got})


def test_texts_of_one_long_paragraph_are_alike_by_their_common_share(spark):
    # Made up for the test: words without sentence ends, a script without spaces, code on one line, one word again and again.
    rng = random.Random(5)
    kinds = [lambda: "".join(rng.choices("abcdefgh", k=5)) + " ", lambda: chr(rng.randrange(0x4E00, 0x5E00)),
             lambda: "f%d(x);" % rng.randrange(10_000), lambda: "again "]
    for kind in kinds:
        text, other = ("".join(kind() for _ in range(2000)) for _ in range(2))
        cut = len(text) * 3 // 4
        p = prints(spark, [text, text[:cut] + "+" + other[cut:], "+" + text]).orderBy("i").collect()
        near = spark.createDataFrame([(p[0].p, p[1].p, p[2].p)], "a array<long>, b array<long>, c array<long>").select(
            m.likeness(F.col("a"), F.col("b")), m.likeness(F.col("a"), F.col("c"))).first()
        assert near[0] > 0.5
        assert near[1] > 0.8 or kind is kinds[3]
