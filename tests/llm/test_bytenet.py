import tempfile

import numpy as np
from pyspark.sql import functions as F

from startide.llm import bytenet


def test_the_network_learns_and_reads_whole_texts(docs, texts):
    prose = docs.where("doc_id < 60").withColumn("label", (F.col("doc_id") % 2).cast("int"))
    network = bytenet.learn(prose.where("doc_id % 5 <> 0"))
    score = bytenet.scorer(docs.sparkSession, network)
    found = {r.doc_id: r.s for r in docs.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("s")).collect()}
    held_out = range(0, 60, 5)
    assert min(found[i] for i in held_out if i % 2) > max(found[i] for i in held_out if not i % 2)
    assert all(0 <= s <= 1 for s in found.values())


def test_pooling_covers_every_chunk_and_blocks_agree(monkeypatch):
    network = bytenet.Network.fresh(np.random.default_rng(1))
    text = bytes(np.random.default_rng(2).integers(0, 256, 1003, np.uint8))
    whole, where, data = network.pooled(text)
    padded = text + bytes(8)
    every = [sum(network.filters[i, padded[s + i]] for i in range(8)) for s in range(0, 1000, 4)]
    assert np.allclose(whole, np.max(every, axis=0), atol=1e-5) and len(data) >= 1003
    monkeypatch.setattr(bytenet, "BLOCK", 7)
    assert np.allclose(network.pooled(text)[0], whole) and (network.pooled(text)[1] == where).all()


def test_gradient_equals_finite_differences():
    network = bytenet.Network.fresh(np.random.default_rng(3))
    texts, labels = [b"some text to try", b"another one", b""], [1, 0, 1]

    def loss():
        return -np.mean([np.log(s if y else 1 - s) for s, y in zip(map(network.score, texts), labels)])

    gradient = network.gradient(texts, labels)
    for array, own, at in ((network.output, gradient.output, 3), (network.bias, gradient.bias, 5), (network.offset, gradient.offset, 0)):
        before, array[at] = array[at], array[at] + 1e-2
        up, array[at] = loss(), before - 1e-2
        down, array[at] = loss(), before
        assert abs((up - down) / 2e-2 - own[at]) < 1e-3


def test_nothing_labelled(no_docs):
    network = bytenet.learn(no_docs.withColumn("label", F.lit(1)))
    assert 0 < network.score(b"text") < 1


def test_documents_may_have_a_column_of_labels(docs):
    tables = tempfile.mkdtemp(prefix="tables-")
    docs.withColumn("label", F.lit("x")).withColumn("quality", F.lit("y")).write.parquet(f"{tables}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")).write.parquet(f"{tables}/labels.parquet")
    assert bytenet.held_out_quality(docs.sparkSession, tables).count() == docs.count()
