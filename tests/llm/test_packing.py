import time

import numpy as np
from tokenizers import Tokenizer

from startide.llm import packing
from startide.llm.tokens import encoder


def test_every_id_is_in_exactly_one_piece(docs, no_docs, tokenizer_dir):
    plain = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    want = sorted((str(r.doc_id), [*plain.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in docs.collect())
    pieces = sorted(packing.pack(docs).collect(), key=lambda r: (str(r.doc_id), r.start))
    found = {}
    for p in pieces:
        found.setdefault(str(p.doc_id), []).append(np.frombuffer(p.tokens, "<u4"))
        assert p.length == len(found[str(p.doc_id)][-1])
    for doc_id in {d for d, _ in want}:
        assert sorted(np.concatenate(found[doc_id])) == sorted(i for d, ids in want if d == doc_id for i in ids)
    unique = [(d, ids) for d, ids in want if sum(d == e for e, _ in want) == 1]
    assert all(np.concatenate(found[d]).tolist() == ids for d, ids in unique)
    assert packing.pack(no_docs).count() == 0


def test_sequences_are_gapless_and_nearly_full(docs):
    sequences = {}
    for p in packing.pack(docs.coalesce(1)).collect():
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length, p.window, p.step))
    steps, padding, total = {}, 0, 0
    for own in sequences.values():
        own.sort()
        length = sum(n for _, n, _, _ in own)
        assert [o for o, *_ in own] == [sum(n for _, n, _, _ in own[:i]) for i in range(len(own))] and length <= 1024
        padding += 0 if length & (length - 1) == 0 else 1024 - length
        total += length
        steps.setdefault(own[0][3], []).append(own[0][2])
    assert padding < 1024 and padding < 0.02 * total
    assert all(len(set(w)) == 1 and sum(w) <= packing.STEP_TOKENS for w in steps.values())
    assert sum(sum(w) < packing.STEP_TOKENS for w in steps.values()) <= len(packing.TIERS)


def test_long_white_space_is_encoded_like_short(tokenizer_dir):
    plain, space = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json"), " \n\u3000" * 400_000
    for text in ("a" + space + "b  c", "a " + space, space + "<|endoftext|> b" + space[:20_000] + "\x1cd"):
        ids = np.frombuffer(encoder(tokenizer_dir).encode(text), "<u4")
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_a_very_long_text_is_cut_without_copying_its_rest():
    packer, start = packing.Packer(packing.TIERS), time.perf_counter()
    packer.add(packing.Piece(1, 0, memoryview(bytes(4 * 16_000_000)), 16_000_000))
    packer.pack(last=True)
    assert sum(len(piece) for piece, *_ in packer.rows) == 16_000_000 and time.perf_counter() - start < 10
