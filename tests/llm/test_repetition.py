"""Repeated passages, periodic runs and spelling variants against brute-force versions on texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from stockwise.llm.periodic import find_runs, periodic_runs
from stockwise.llm.repeats import WINDOW, remove_repeats, suffix_ranks
from stockwise.llm.spelling import count_words, spelling_variants
from stockwise.llm import spelling


def _letters(rng, n):
    return "".join(rng.choice("abcdefgh äñ日") for _ in range(n))


def _passages():
    """Copies, near copies, shared passages, repeated letters, short, empty and missing texts."""
    rng = random.Random(3)
    base, shared = _letters(rng, 2000), _letters(rng, 160)
    texts = [_letters(rng, rng.randrange(400)) for _ in range(40)] + [None, "", "short", base, base]
    for _ in range(30):
        at, edited = rng.randrange(1800), list(base)
        for _ in range(5):
            edited[rng.randrange(2000)] = "Z"
        texts += [_letters(rng, 50) + base[at : at + rng.randrange(40, 600)], _letters(rng, 80) + shared + _letters(rng, 80)]
        texts += ["ab " * rng.randrange(200), "x" * rng.randrange(500) + base[:300], "".join(edited)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def _without_repeats(docs):
    seen, kept = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - WINDOW + 1):
            window = data[i : i + WINDOW]
            if window in seen:
                gone[i : i + WINDOW] = b"\1" * WINDOW
            seen.add(window)
        kept[doc_id] = bytes(byte for byte, g in zip(data, gone) if not g)
    return kept


@pytest.mark.parametrize("block, many", [(4 << 20, 16), (3000, 2)])
def test_repeats_are_those_of_a_search_of_all_windows(spark, block, many):
    docs = _passages()
    rows = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), block, many).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == _without_repeats(docs)
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"]) for r in rows)


def test_repeats_are_found_where_only_some_blocks_have_many_phrases(spark):
    # Made-up texts share one passage with different neighbours: many of them in the first block, three in the second.
    rng = random.Random(6)
    shared = _letters(rng, 130)
    docs = [(i, _letters(rng, 60) + shared + _letters(rng, 60)) for i in range(63)]
    block = sum(len(text.encode()) for _, text in docs[:60])
    rows = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), block).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == _without_repeats(docs)


def test_copied_rows_count_as_one_document(spark, odd_docs, no_docs):
    text = _letters(random.Random(1), 500)
    rows = remove_repeats(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], len(r["kept"])) for r in rows) == [(1, len(text.encode())), (1, len(text.encode())), (2, 0)]
    assert remove_repeats(odd_docs).count() == odd_docs.count()
    assert remove_repeats(no_docs).count() == 0


def test_suffixes_are_ranked_as_sorted_bytes():
    text = _letters(random.Random(2), 300).encode() * 2
    windows = [text[i : i + WINDOW] for i in range(len(text) - WINDOW + 1)]
    place = {window: i for i, window in enumerate(sorted(set(windows)))}
    assert suffix_ranks(text).tolist() == [place[window] for window in windows]


def _runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _periodic_words(rng):
    """Words in which short and long stretches repeat, also within each other."""
    kinds, words = rng.choice([1, 2, 3, 50]), []
    while len(words) < rng.randrange(20, 700):
        unit = [rng.randrange(kinds) for _ in range(rng.randrange(1, 120))]
        words += rng.choice([unit[:20], (unit * 6)[: rng.randrange(6 * len(unit))], (words[-rng.randrange(1, 200) :] * 4)[:500], [0] * 40 + [1]])
    return words[:900]


def test_runs_are_those_of_a_search_of_all_periods():
    rng = random.Random(4)
    for _ in range(300):
        words = _periodic_words(rng)
        assert find_runs(np.array(words), len(words)) == _runs(words)


def test_runs_of_documents_do_not_cross_and_collapse(spark, odd_docs, no_docs):
    rng = random.Random(5)
    docs = [(i, " \t".join(f"w{w}" for w in _periodic_words(rng))) for i in range(40)] + [(90, "a " * 20), (91, "a " * 20), (92, "b a " * 30)]
    rows = {r["doc_id"]: r for r in periodic_runs(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()}
    for doc_id, text in docs:
        words = text.split()
        expected = _runs(words)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(run) for run in rows[doc_id]["runs"]] == expected
        assert rows[doc_id]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert rows[90]["runs"] == [] and rows[92]["collapsed"] == "b a"
    odd = {r["doc_id"]: r for r in periodic_runs(odd_docs).collect()}
    assert odd[0]["n_words"] == odd[1]["n_words"] == 0 and odd[9]["collapsed"] == "word"
    assert periodic_runs(no_docs).count() == 0


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("tile", [1024, 20])
def test_variants_are_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    rng, tokens = random.Random(5), []
    for stem in ["".join(rng.choice("abcdeéÿ") for _ in range(rng.randrange(6, 14))) for _ in range(40)] + ["a" * k for k in range(6, 16)]:
        tokens += [stem] * rng.choice([1, 2, 30, 400])
        for _ in range(20):
            at = rng.randrange(len(stem))
            tokens += [stem[:at] + rng.choice(["", "x", "a"]) + stem[at + rng.randrange(2) :]] * rng.choice([1, 2, 3, 25])
    docs = [(i, "1 ".join(tokens[i::30])) for i in range(30)]
    counts = {word: n for word, n in Counter(tokens).items() if len(word) >= 7 and n >= 2}
    expected = {}
    for word, n in counts.items():
        near = [other for other in counts if _one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        expected[word] = (best if best and counts[best] >= 10 * n else None, n, len(near))
    rows = {r["word"]: r for r in spelling_variants(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {word: (r["form"], r["n"], r["n_near"]) for word, r in rows.items()} == expected
    for word, row in rows.items():
        while expected[word][0]:
            word = expected[word][0]
        assert row["root"] == word


def test_words_of_odd_texts(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "ÀBCDEFG àBCDEFG Àbcdefg short Straßen9straßen"), (2, None), (3, "")], "doc_id long, text string")
    assert {tuple(r) for r in count_words(docs).collect()} == {("Àbcdefg", 2), ("straßen", 2)}
    assert spelling_variants(odd_docs).count() == 0
    assert spelling_variants(no_docs).count() == 0
