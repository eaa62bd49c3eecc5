import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from stockwise.llm import packing, token_store
from stockwise.llm.encode import Encoder
from stockwise.llm.token_count import LongestMatch, count_tokens
from stockwise.sources.tables import stage_path


def test_pieces_give_the_ids_of_whole_texts(tokenizers):
    rng = random.Random(5)
    texts = ["".join(rng.choices(" \n\tab's1.éΣ́%İ", k=rng.randint(0, 14))) for _ in range(3000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        whole = Tokenizer.from_file(os.path.join(tokenizers, name)).encode_batch(texts, add_special_tokens=False)
        found = Encoder(os.path.join(tokenizers, name)).encode(texts)
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [e.ids for e in whole]


def test_words_of_letters_skip_the_steps_before_the_merges(tokenizers, monkeypatch):
    # Made-up words: only the first piece and each new ending need the whole tokenizer.
    text = "Start Straße, ovalino ovalinos, Éclat-7 ovalinos. ovalinos\nAnd naïve-7 Éclat,"
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(tokenizers, name)
        encoder, asked = Encoder(path), []
        monkeypatch.setattr(encoder, "_ids", lambda text, ids=encoder._ids: asked.append(text) or ids(text))
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert asked == ["Start", ",", "-7", ".", "\nAnd"]


def test_store_round_trip(spark, odd_docs, no_docs, tokenizers):
    path, file = stage_path(spark, "tokens"), os.path.join(tokenizers, "word_bpe_49k.json")
    token_store.write_tokens(odd_docs.repartition(3), path, file, end_id=2)
    expected = [[*Tokenizer.from_file(file).encode(r.text or "").ids, 2] for r in odd_docs.orderBy("doc_id").collect()]
    rows = token_store.read_tokens(spark, path).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == expected
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(expected))]
    sums = token_store.with_checksums(token_store.read_tokens(spark, path)).orderBy("doc_id").collect()
    assert [r.ids_crc32 for r in sums] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in expected]
    token_store.write_tokens(no_docs, empty := stage_path(spark, "tokens"), file, end_id=2)
    assert token_store.read_tokens(spark, empty).count() == 0


def test_plan_uses_every_piece_once():
    rng = random.Random(9)
    for _ in range(50):
        lengths = {rng.randint(1, 64): rng.randint(1, 50) for _ in range(rng.randint(0, 30))}
        plan, used = packing.plan_sequences(lengths, 64), Counter()
        for times, pieces in plan:
            assert times > 0 and sum(pieces) <= 64
            for p in pieces:
                used[p] += times
        assert used == lengths
    assert sum(t for t, _ in packing.plan_sequences({40: 10, 24: 4, 20: 6, 4: 6}, 64)) == 10


def test_packed_sequences_hold_all_ids(odd_docs, tokenizers):
    pieces = packing.token_pieces(odd_docs, os.path.join(tokenizers, "byte_bpe_50k.json"), end_id=0, capacity=128)
    placed = packing.place_pieces(pieces, 128)
    assert sorted(len(r.ids) for r in packing.packed_sequences(placed).collect())[-1] == 128
    rows = placed.orderBy("doc_id", "piece").collect()
    assert all(r.length == len(r.ids) and (r.piece == 0 or r.length == 128) for r in rows)
    spans = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(spans, spans[1:]))


def test_packing_nothing(no_docs, tokenizers):
    pieces = packing.token_pieces(no_docs, os.path.join(tokenizers, "byte_bpe_50k.json"), end_id=0, capacity=128)
    assert packing.place_pieces(pieces, 128).count() == 0


def test_longest_match_counts_equal_brute_force():
    rng = random.Random(2)
    for _ in range(500):
        tokens = [bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(rng.randint(0, 9))]
        text, at, n = bytes(rng.choices(b"abcd", k=rng.randint(0, 15))), 0, 0
        while at < len(text):
            at = max(e for e in range(at + 1, len(text) + 1) if e == at + 1 or text[at:e] in tokens)
            n += 1
        assert LongestMatch(tokens).count(text) == n


def test_token_counts_of_odd_documents(odd_docs, no_docs, tokenizers):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    found = {r.doc_id: r.n_tokens for r in count_tokens(odd_docs, file).collect()}
    assert found[0] == found[1] == 0 and found[5] == found[6] == 6 and len(found) == 10
    assert count_tokens(no_docs, file).count() == 0


def test_markers_in_texts_are_encoded_as_the_tokenizer_does(tokenizers):
    texts = ["a <|endoftext|> b", "a<|endoftext|>", "<|startoftext|> Word  two", "plain words, here.\n And more", "x <|endof text|>"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(tokenizers, name)
        plain = Tokenizer.from_file(path)
        ids = [np.frombuffer(found, "<u4").tolist() for found in Encoder(path).encode(texts)]
        assert ids == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_checksums_are_those_of_the_pieces(odd_docs, tokenizers):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    ids, sums = (packing.token_pieces(odd_docs, file, 0, 128, summed).collect() for summed in (False, True))
    assert [tuple(r) for r in sums] == [(*r[:4], zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in ids]
