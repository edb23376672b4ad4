import numpy as np
import pytest
from tokenizers import Tokenizer

from startide.llm import bestfit


def test_ids_are_the_tokenizers_own_and_only_long_documents_are_cut(docs, no_docs, tokenizer_dir):
    plain = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    want = sorted((str(r.doc_id), [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in docs.collect())
    whole, sequences = {}, {}
    for p in sorted(bestfit.pack_whole(docs).collect(), key=lambda r: (str(r.doc_id), r.start)):
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length and p.start == p.piece * 4096
        whole.setdefault(str(p.doc_id), []).extend(ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id in {d for d, _ in want}:
        own = [ids for d, ids in want if d == doc_id]
        assert whole[doc_id] == own[0] if len(own) == 1 else sorted(whole[doc_id]) == sorted(i for ids in own for i in ids)
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 4096
    assert bestfit.pack_whole(no_docs).count() == 0


def test_words_are_encoded_as_in_their_text(tokenizer_dir):
    """Texts made up of every kind of space, sign and case that could reach over a word's end."""
    plain, own = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json"), bestfit.word_encoder(tokenizer_dir)
    texts = ["a\x0bb\x0cc\x1cd\x1fe\x85f\xa0g h", "ΟΔΟΣ ΣΑΣ Σ ς", "e ́x é İI ı", "it's 'S <|endoftext|> <|endoftext|>x 12 3",
             "don 't", "日本語 テキスト", "", "  ", "\x00 \x00a"]
    import pyarrow as pa
    got = list(own.encode(pa.array(texts)))
    assert [g.tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_bins_keep_all_three_capacities(rule):
    rng = np.random.default_rng(5)
    lengths = np.concatenate([rng.integers(1, 900, 3000), np.ones(500, int)])
    capacity = np.array([1000, 40, 850_000])
    bins = bestfit.best_fit(lengths, capacity, rule)
    used = np.stack([np.bincount(bins, weights=w) for w in (lengths, np.ones(len(lengths)), lengths ** 2)])
    assert (used <= capacity[:, None]).all() and used.shape[1] <= 1.06 * max(lengths.sum() / 1000, (lengths ** 2).sum() / 850_000)


def test_few_sequences_when_the_pool_is_packed_in_rounds(monkeypatch):
    monkeypatch.setattr(bestfit, "POOLED", 50_000)
    rng, packer, made = np.random.default_rng(1), bestfit.Packer(4096, 512, "norm"), []
    sizes = rng.integers(1, 3000, 2000)
    for doc, size in enumerate(sizes):
        made += packer.add(doc, np.zeros(size, "<u4"))
    made += packer.pack(last=True)
    assert sorted(p.doc for s in made for p in s) == list(range(2000))
    assert len(made) <= 1.02 * sizes.sum() / 4096
