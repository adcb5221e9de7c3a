"""Corpus operators against brute force, on small rows that each test makes up."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, disclosure, jaccard_join, language_id, quality_model, quality_rules, secret_scan
from ledgerlake.llm.components import connected_components

# Columns whose names clash with those that operators use inside.
SCHEMA = "doc_id long, text string, spans string, words int, size int, component string"


def table(spark, texts):
    rows = [(i, t, "x", 1, 2, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def prose():
    """Made-up texts: random words, near copies of some, exact copies, and odd rows."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice(["ka", "lo", "mi", "Tu", "é"]) for _ in range(draw.randint(1, 4)))
    texts = [" ".join(word() for _ in range(draw.choice([3, 12, 40, 150]))) for _ in range(60)]
    for original in texts[:25]:
        for changes in (1, 3):
            words = original.split()
            for _ in range(changes):
                words[draw.randrange(len(words))] = word()
            texts.append(" ".join(words))
    return [*texts, *texts[:5], None, "", " \n", "one", "ONE", "long " * 5000]


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (2, 60)])
def test_jaccard_join_equals_comparing_all_pairs(spark, prose, size, percent):
    def grams(text):
        words = (text or "").encode().lower().split()
        return set(zip(*(words[k:] for k in range(size)))) if len(words) >= size else {tuple(words)} if words else set()

    sets = [grams(t) for t in prose]
    links = {i: set() for i in range(len(sets))}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i].add(j)
                links[j].add(i)
    component = list(range(len(sets)))
    for _ in sets:
        component = [min([component[i], *(component[j] for j in links[i])]) for i in range(len(sets))]
    found = by_id(jaccard_join.link_documents(table(spark, prose), jaccard_join.Similarity(size, percent)))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (len(s), component[i], len(links[i])) for i, s in enumerate(sets)}


def test_sketches_never_part_similar_sets():
    draw = np.random.default_rng(3)
    sets = [draw.integers(0, 2**64, n, np.uint64) for n in (1, 5, 60, 64, 500, 520, 12_000) for _ in range(3)]
    sets += [np.append(s[: len(s) - len(s) // 10], draw.integers(0, 2**64, len(s) // 12, np.uint64)) for s in sets]
    possible = jaccard_join.may_be_similar(np.array([len(s) for s in sets]), [jaccard_join.parity_sketch(s) for s in sets], 80)
    held = [set(s.tolist()) for s in sets]
    similar = np.array([[a is not b and 100 * len(a & b) >= 80 * len(a | b) for b in held] for a in held])
    assert possible[similar].all() and (possible == similar).mean() > 0.95 and (possible == possible.T).all()


def test_a_shared_passage_keeps_no_large_cluster_together(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_SETS", 10)
    monkeypatch.setattr(jaccard_join, "CELL_SKETCHES", 15)
    draw = np.random.default_rng(4)
    sets = [draw.integers(0, 2**63, 200, np.uint64) for _ in range(40)]
    sets += [np.append(s[5:], draw.integers(0, 2**63, 5, np.uint64)) for s in sets[:8]]
    rows = [(i, len(s), i, jaccard_join.parity_sketch(s)) for i, s in enumerate(sets)]
    index = spark.createDataFrame(rows, "doc_id long, size long, set long, sketch binary")
    chained = spark.createDataFrame([(i, 0) for i in range(len(sets))] + [(90, 90), (91, 90)], "set long, cluster long")
    found = {tuple(r) for r in jaccard_join._split(chained, index, 80).collect()}
    assert found == {(i, i % 40) for i in (*range(8), *range(40, 48))} | {(90, 90), (91, 90)}


def test_jaccard_join_of_an_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.link_documents(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "c d"), (3, "a b")], "doc_id long, text string")
    assert jaccard_join.keep_one_of_each_group(rows).count() == 3


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80), (80, 80)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(51), 0), 80: 80, 90: 80}


def test_benchmark_windows_are_found_exactly(spark, prose):
    items = [" ".join(prose[3].split()[2:30]), "Ka! lo", "never seen anywhere", None, "", prose[8]]
    docs = [*prose, f"before, {items[0]} after", "x KA... LO y", "lo ka"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = by_id(
        decontamination.find_benchmark_passages(
            table(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
        )
    )
    for i, text in enumerate(docs):
        words, hit, names = split(text), set(), set()
        for name, item in enumerate(map(split, items)):
            size = min(10, len(item))
            for start in range(len(item) - size + 1) if item else ():
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == item[start : start + size]:
                        hit.update(range(at, at + size))
                        names.add(str(name))
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"]) == (len(words), len(hit), sorted(names))


def test_proximity_match_of_reordered_words(spark):
    docs = spark.createDataFrame([(1, "the red fox quickly jumps"), (2, "red and something else entirely, then a fox jumps")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "fox red jumps")], "item_id int, text string")
    found = by_id(decontamination.find_benchmark_passages(docs, items, slack=2))
    assert found[1]["near_item_ids"] == ["7"] and found[2]["near_item_ids"] == []


def test_secrets_known_and_random(spark):
    # All keys here are made up for the test.
    key = "q7Zp2LxV9mTr4KbW8sNd"
    texts = [
        f"é {key} end", "Password = 'hunter22' ok", "token=abc", "AKIA" + "Z9" * 8, "x " + "0a" * 12 + " y",
        "123e4567-e89b-12d3-a456-426614174000", "an-ordinary-name-2024-with-many-parts", None, "",
    ]
    found = {i: [tuple(s) for s in r["spans"]] for i, r in by_id(secret_scan.find_secrets(table(spark, texts))).items()}
    assert found == {
        0: [("entropy", 2, 22)], 1: [("assign", 0, 20)], 2: [], 3: [("access", 0, 20)], 4: [("hex", 2, 26)], 5: [], 6: [], 7: [], 8: [],
    }


def test_window_entropy_equals_recounting():
    draw = random.Random(1)
    text = "".join(draw.choice("abcdefgh0123") for _ in range(300))
    covered = set()
    for i in range(len(text) - 19):
        counts = collections.Counter(text[i : i + 20]).values()
        if -sum(c / 20 * np.log2(c / 20) for c in counts) >= 3.1:
            covered.update(range(i, i + 20))
    parts = secret_scan.random_parts(text, 20, 3.1)
    assert {x for a, b in parts for x in range(a, b)} == covered


def test_quality_measures_and_cascade(spark, prose):
    texts = [*prose, "a b c d e f " * 6, "THE BIG SALE IS ON NOW FOR ALL OF YOU GUYS!!", "w# " * 12, "same line here\n" * 4]
    docs = table(spark, texts)
    found = by_id(quality_rules.judge_documents(docs))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = collections.Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(5)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"], found[i]["word_chars"]) == (len(words), len(repeated), sum(map(len, words)))
        assert found[i]["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["kept"]}


def test_personal_data_and_the_name_beside_it(spark):
    # People and numbers are made up for the test.
    texts = [f"Report {i} w{i} by Quorlen <q@x.org> about water" for i in range(5)] + [f"About water {i}" for i in range(40)]
    texts += [None, "", "call +1 (555) 123-4567 or 4111 1111 1111 1111 at 10.0.0.256 and 10.0.0.1"]
    docs = table(spark, texts)
    hidden = by_id(disclosure.hide_personal_data(docs))
    assert "Quorlen" not in hidden[0]["text"] and "[EMAIL]" in hidden[0]["text"] and "water" in hidden[0]["text"]
    assert hidden[9]["text"] == texts[9] and hidden[45]["text"] is None
    kinds = [s["kind"] for s in by_id(disclosure.find_personal_data(docs))[47]["spans"]]
    assert kinds == ["phone", "card", "ip"]


def test_hiding_keeps_rows_with_null_and_repeated_ids(spark):
    # The addresses are made up for the test.
    rows = [(None, "to a@x.org"), (None, "to b@x.org now"), (1, "to a@x.org"), (1, "to a@x.org"), (1, "plain"), (2, None)]
    found = disclosure.hide_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(r[0], r[1] and r[1].replace("a@x.org", "[EMAIL]").replace("b@x.org", "[EMAIL]")) for r in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_a_name_far_from_a_rare_phone_number_is_hidden(spark):
    # People and numbers are made up for the test.
    letter = "Dear Zelvanor, about water {}" + " and water" * 100 + " call +1 (555) 123-4567"
    once = "Dear Morquist, about water" + " and water" * 100 + " call +1 (555) 765-4321"
    texts = [letter.format(1), letter.format(2), once, once, *(f"Dear reader, call about water and {i}" for i in range(40))]
    hidden = by_id(disclosure.hide_personal_data(table(spark, texts)))
    for i in (0, 1):
        assert hidden[i]["text"] == texts[i].replace("Zelvanor", "").replace("+1 (555) 123-4567", "[PHONE]")
    # Copies of one text are no more evidence than the text itself, unless a single text is enough.
    assert "Morquist" in hidden[2]["text"]
    strict = by_id(disclosure.hide_personal_data(table(spark, texts), disclosure.Thresholds(texts=1)))
    assert "Morquist" not in strict[2]["text"] and "water" in strict[2]["text"]


def test_classifiers_on_held_out_texts(spark):
    draw = random.Random(2)
    text = lambda words: " ".join(draw.choice(words) for _ in range(30))
    sides = (["the", "house", "of", "with"], ["der", "haus", "und", "mit"])
    rows = [(i, text(sides[i % 2]), ["en", "de"][i % 2], i % 2) for i in range(300)] + [(300, None, "en", 1), (301, "12 !", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    named = docs.withColumn("key", F.col("doc_id"))
    learn, held = named.filter("doc_id < 200"), docs.filter("doc_id >= 200")
    found = by_id(language_id.predict(held, language_id.train(learn)))
    assert all(found[i]["lang"] == ["en", "de"][i % 2] for i in range(200, 300))
    assert found[300]["lang"] == found[301]["lang"] == "und"
    scores = by_id(quality_model.score(held, quality_model.train(learn, learn)))
    assert all((scores[i]["probability"] > 0.5) == bool(i % 2) for i in range(200, 300))


def test_lists_of_shared_addresses(spark):
    # The name and all addresses are made up for the test.
    many = " ".join(f"user{i}@site.org" for i in range(300))
    texts = [f"water {i} {many} Zelvanor +1 (555) 123-4567" for i in "ab"] + [f"water and user {i}" for i in range(40)]
    hidden = by_id(disclosure.hide_personal_data(table(spark, texts)))
    for i in (0, 1):
        assert hidden[i]["text"] == f"water {'ab'[i]} " + "[EMAIL] " * 300 + " [PHONE]"
    assert all(hidden[i]["text"] == texts[i] for i in range(2, 42))


def test_characters_of_any_length():
    text = "Azé中\U0001f600Ж"
    codes, before = language_id._characters(np.frombuffer(text.encode(), np.uint8))
    assert codes.tolist() == [int.from_bytes(c.encode(), "big") for c in text.replace("A", "a")]
    assert before.tolist() == [len(text.encode()[:i].decode(errors="ignore")) + (i not in (0, 1, 2, 4, 7, 11, 13)) for i in range(14)]
    assert len(language_id.text_slots(np.frombuffer(text.encode(), np.uint8))) == 6 + 5 + 4
