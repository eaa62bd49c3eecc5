import math
import os
import random
import time
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwise.llm import decontaminate, html_text, language, language_model, syncmers, toxicity
from stockwise.llm.language_model import PitmanYor
from stockwise.llm.text import id_remainder


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


def test_languages_of_held_out_documents(docs, odd_docs, no_docs):
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    learned = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs.where(held_out), learned).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r.doc_id: r for r in language.identify_languages(odd_docs, learned).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].rejected for i in (0, 1, 2, 8)) and len(odd) == 10
    assert language.identify_languages(no_docs, learned).count() == 0


def test_languages_beside_one_with_little_text(spark, docs):
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    # Texts made up for the test: all that there is in two more languages.
    little = spark.createDataFrame([(-1, "Una frase breve.", "it"), (-2, "", "it"), (-3, "", "pt")], "doc_id long, text string, lang string")
    learned = language.learn_languages(docs.where(~held_out).select("doc_id", "text", "lang").unionByName(little))
    found = language.identify_languages(docs.where(held_out), learned).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred AND NOT rejected").count() > 0.95 * found.count()


def test_documents_in_a_language_not_learned_are_rejected(docs):
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    learned = language.learn_languages(docs.where(~held_out & (F.col("lang") != "fr")))
    found = language.identify_languages(docs.where(held_out), learned).join(docs.select("doc_id", "lang"), "doc_id")
    rejected = {r["french"]: r["share"] for r in found.groupBy((F.col("lang") == "fr").alias("french")).agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert rejected[True] > 0.9 and rejected[False] < 0.03


def test_texts_without_letters_or_learned_languages(spark, odd_docs):
    learned = language.learn_languages(odd_docs.selectExpr("doc_id", "text", "cast(NULL AS string) AS lang"))
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd_docs, learned).collect()} == {("und", 0.0)}
    assert language.identify("½ ² ③ 7", (("en", b" the and ", 1.0),)) == ("und", 0.0)


def test_toxicity_of_held_out_documents(spark, sf001, docs, odd_docs, no_docs):
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    model = toxicity.learn_toxicity(docs.where(~held_out), labels)
    found = toxicity.score_toxicity(docs.where(held_out), model).join(labels, "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in found)
    assert hits >= 0.9 * sum(r.predicted for r in found) and hits >= 0.7 * sum(r.toxic for r in found)
    assert all(r.spans for r in found if r.predicted)
    assert [r.predicted for r in toxicity.score_toxicity(odd_docs, model).collect()] == [0] * 10
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_leaks_also_with_changed_words(spark, odd_docs):
    item = "the copper kettle was invented near lisbon by a travelling clockmaker named ferreira during autumn"
    changed = item.replace("invented", "first built").replace("travelling", "wandering").upper()
    texts = [f"{'filler words go here ' * 40}{item} and more", f"Before. {changed}! After.", "the copper was near a kettle " * 9, None]
    rows = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    many = rows.unionByName(odd_docs.select("doc_id", "text"))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(many, benchmark).collect()} == {(100, 1), (101, 1)}
    assert decontaminate.find_leaks(many, benchmark.limit(0)).count() == 0


def test_leaks_of_an_item_in_a_third_of_the_documents(spark):
    # Words made up for the test.
    items = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(51)]
    beside = [" ".join(f"w{1 + (6 * i + k) % 50}x{(i + k) % 20}" for k in range(6)) for i in range(900)]
    texts = [f"{words} {items[0]} {words}" if i % 3 == 0 else f"nothing of {words}" for i, words in enumerate(beside)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(i, 0) for i in range(0, 900, 3)}


def test_leaks_of_a_long_item(spark):
    # Words made up for the test.
    item = " ".join(f"w{i}" for i in range(2000))
    texts = [f"before it {item} after it", "w5 w6 w7 alone " * 50, " ".join(item.split()[:900])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.find_leaks(docs, benchmark).collect()] == [(0, 7, 1.0)]


def test_common_subsequence():
    assert decontaminate.common_subsequence([b"a", b"b", b"a", b"c"], [b"b", b"x", b"a", b"a", b"c"]) == 3


def test_main_text(spark):
    # A page made up for the test.
    page = """<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
    <article><h1>Title &amp; more</h1><p>This is the <b>first</b>  line of the story, and it is long enough for a reader to
    see what it is about.<p>Short.<script>var t = "</p>"</script><div class="ad">Buy it now</div></article>
    <div id="comments"><p>I think that this is not the best of the stories that you have on the site, and it was too long.</div>
    <form>Name <input></form><footer>Imprint"""
    text = "Title & more\n\nThis is the first line of the story, and it is long enough for a reader to see what it is about.\n\nShort."
    rows = spark.createDataFrame([(1, page, "a"), (2, None, "b"), (3, "<p", "c")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in html_text.extract_text(rows).collect()}
    assert found[1] == text and found[2] == ""
    assert html_text.extract_text(rows.limit(0)).count() == 0


def test_linked_paragraphs_and_topics_inside_an_article():
    # A page made up for the test.
    linked = "This is the whole paragraph that the author has made a link to the source of the story."
    plain = "It was not easy to find the book in the library, and that is why it has a search of its own."
    page = f'<nav class="search">Find</nav><article><p><a href=x>{linked}</a></p><section class="search"><p>{plain}</p></section></article>'
    assert html_text.main_text(page) == f"{linked}\n\n{plain}"


def test_broken_tags_take_linear_time():
    started = time.monotonic()
    html_text.main_text("<p>" + "<a " * 300_000)
    assert time.monotonic() - started < 5


def test_main_text_in_a_language_without_stop_words():
    # A page made up for the test.
    text = "Старый мельник каждое утро выходил к реке и смотрел, как вода медленно поднимается к мосту."
    page = f"<body><div class=menu><a href=x>Главная</a></div><div><p>{text}</p><p>Коротко.</p></div><div class=footer>Контакты</div>"
    assert html_text.main_text(page) == f"{text}\n\nКоротко."


def test_fingerprints(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in syncmers.edited_fingerprints(odd_docs).collect()}
    assert rows[5].fingerprint == rows[6].fingerprint and rows[0].fingerprint == "" and len(rows) == 10
    assert rows[6].near_next == 1 and rows[4].near_next == 0
    assert syncmers.edited_fingerprints(no_docs).count() == 0
    assert syncmers.edited_fingerprints(odd_docs.union(odd_docs)).count() == 10


def test_likeness_by_common_passages(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared, long = words(60), words(3000)
    pairs = [
        (long, [*long[:1500], "new", *long[1500:]]), ([*words(2000), *shared, *words(900)], [*words(500), *shared, *words(2500)]),
        (words(500), words(500)), (["x" * 3000 + "".join(words(50))], ["x" * 3000 + "".join(words(50))]), (["a", "b"], ["a", "b"]), ([], []), ([], ["a"]),
        (["a"] * 90, ["a"] * 80), (["b", "c"] * 40 + shared, shared + ["b", "c"] * 40),
    ]
    rows = spark.createDataFrame([(i, " ".join(a), " ".join(b)) for i, (a, b) in enumerate(pairs)], "id int, a string, b string")
    both = rows.select("id", syncmers.anchors(F.col("a")).alias("a"), syncmers.anchors(F.col("b")).alias("b"))
    found = {r.id: r for r in both.withColumn("likeness", syncmers.likeness(F.col("a"), F.col("b"))).collect()}

    def expected(a, b):
        places = []
        for side in (a, b):
            places.append({})
            for x in side:
                places[-1].setdefault(x >> 32, x & 0xFFFFFFFF)
        common = [places[1][h] - p for h, p in places[0].items() if h in places[1]]
        if len(common) == len(places[0]) == len(places[1]):
            return 1.0
        return 2 * sum(n for n in Counter(common).values() if n > 1) / (len(places[0]) + len(places[1]))

    assert all(r.likeness == pytest.approx(expected(r.a, r.b)) for r in found.values())
    assert found[0].likeness > 0.99 and 0 < found[1].likeness < 0.05 and found[2].likeness == 0 and found[5].likeness == 1 and found[6].likeness == 0


def test_language_model(spark, odd_docs, no_docs):
    rows = [(i, "a b a c a b d" if i % 2 else "a b a b") for i in range(40)]
    model = PitmanYor(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = spark.createDataFrame([(0, "A b a b"), (1, "b b b b"), (2, "a b unseen")], "doc_id long, text string")
    score = {r.doc_id: r for r in model.score(texts).collect()}
    assert score[0].score > score[0].base_score and score[0].score > score[1].score
    assert (score[2].n_tokens, score[2].n_known) == (4, 3)
    odd = {r.doc_id: r for r in model.score(odd_docs).collect()}
    assert odd[0].n_tokens == 1 and odd[0].score == odd[1].score and odd[5].n_known == 7 and len(odd) == 10
    assert model.score(no_docs).count() == 0
    nothing = PitmanYor(no_docs)
    assert nothing.score(no_docs).count() == 0
    assert {(r.n_known, r.score, r.base_score) for r in nothing.score(texts).collect()} == {(0, 0.0, 0.0)}


def test_every_word_is_a_context(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", weights=[30, 9, 5, 3, 2, 1, 1, 1], k=rng.randint(0, 30))) for _ in range(60)]
    model = PitmanYor(spark.createDataFrame([(t,) for t in texts], "text string"))
    pairs = Counter(p for t in texts for p in zip(["", *t.split()], [*t.split(), ""]))
    assert model.rows.where("context <> 0").count() == len(pairs)
    rows = model.rows.collect()
    held = {(r.context, r.word): r.held for r in rows}
    words = {r.word: r for r in rows if r.context == 0}

    def chance(context, word):
        after, alone = words.get(context), words[word].alone if word in words else model.unseen
        shares = after.back_off if after else [1.0] * len(alone)
        return held.get((context, word), 0.0) / (1 + (after.held if after else 0)) + sum(a * b for a, b in zip(alone, shares)) / len(alone)

    for context in [*words, 5]:
        assert sum(chance(context, word) for word in [*words, 5]) == pytest.approx(1)
    asked = [*texts[:20], "a unseen b", "unseen", ""]
    table = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in model.score(table).collect()}
    for i, text in enumerate(asked):
        keys, token, before, _ = language_model._numbered([text])
        assert found[i] == pytest.approx(sum(math.log10(chance(keys[b], keys[t])) for b, t in zip(before, token)))


def test_toxic_words_that_few_toxic_texts_have(spark):
    rng = random.Random(1)
    # Invented words; two stand for insults, the second in one toxic text of 25, and one passage is copied into many toxic texts.
    words = [f"{a}{b}{c}o" for a in "bdfgklmn" for b in "aeiou" for c in "bdfgklmn"]
    rows = []
    for i in range(3000):
        toxic = i % 3 == 0
        text = rng.choices(words, k=60)
        if toxic:
            text[rng.randrange(60)] = "grumpf" if i % 75 else "snarkle"
        rows.append((i, " ".join(text) + (" the copied passage about harmless things" if toxic and i % 2 else ""), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.toxic_words(toxicity.stretches(table.select("toxic", "doc_id", "text"))) == ["grumpf", "snarkle"]
    model = toxicity.learn_toxicity(table, table.select("doc_id", "toxic"))
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(table, model).collect()}
    assert found == {doc_id: toxic for doc_id, _, toxic in rows}
    clean = toxicity.learn_toxicity(table, table.where("toxic = 0").select("doc_id", "toxic"))
    assert toxicity.score_toxicity(table, clean).where("predicted = 1").isEmpty()


def test_leak_index_counts_every_document_and_rests_on_no_selection(spark):
    # Made-up texts: the same words in each, once and with one of them many times.
    words = [f"word{i}" for i in range(12)]
    items = spark.createDataFrame([(i, " ".join(words[i : i + 4])) for i in range(8)], "item_id long, text string").collect()
    once, often = (spark.createDataFrame([(d, " ".join([*words[d : d + 6], *[words[d]] * n])) for d in range(7)], "doc_id long, text string") for n in (0, 40))
    found = [decontaminate.build_index(docs, items) for docs in (once, often)]
    assert (found[0].idf == found[1].idf).all() and abs(found[0].directions - found[1].directions).max() < 1e-6


def test_search_for_leaks_holds_little_for_each_word_of_a_long_text(spark):
    # Made-up items of several sizes, and a long text of their words in which one of them stands whole at the end.
    items = [[f"w{size}x{i}" for i in range(size)] for size in (12, 30, 60, 120, 200)]
    rows = [(i, " ".join(words)) for i, words in enumerate(items)]
    index = decontaminate.build_index(spark.createDataFrame([("other words",)], "text string"), spark.createDataFrame(rows, "item_id long, text string").collect())
    for i, words in enumerate(items):
        for before in range(0, 40, 3):
            assert decontaminate.leaks_in(" ".join(["other"] * before + words), index) == [(i, 1.0)]
    mixed = [w for k in range(500) for w in [words[k * 7 % len(words)] for words in items] * 20]
    at = index.lookup([w.encode() for w in mixed + items[0]])
    tracemalloc.start()
    found = decontaminate._candidates(index, at)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0][-1][1] == len(at) and peak < 1500 * len(at)
