"""Conversation repair against trying all edits. All chat turns here are made up for the tests."""

import functools
import hashlib
import random

from ledgerlake.llm import turn_repair, turn_tables

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def try_all(symbols):
    """Least (cost, letters) over all edits, with at most three inserts in a row."""

    @functools.lru_cache(None)
    def rest(i, state, inserts):
        found = [(0, "")] if i == len(symbols) and state in ("", "a") else []

        def add(cost, letter, then):
            found.append((cost + then[0], letter + then[1]))

        if inserts < 3:
            add(2, "I", rest(i, DUE[state], inserts + 1))
        if i < len(symbols):
            role, cut = symbols[i].lower(), symbols[i].isupper()
            add(3, "D", rest(i + 1, state, 0))
            if role != "x":
                add(2 + cut, "R", rest(i + 1, DUE[state], 0))
                if role == DUE[state] or (role, state) == ("s", ""):
                    add(cut, "K", rest(i + 1, role, 0))
        return min(found, default=(999, ""))

    return rest(0, "", 0)


def test_edits_equal_trying_all():
    draw = random.Random(2)
    for _ in range(5000):
        symbols = "".join(draw.choice("suaoSUAOx" + "ua" * 5) for _ in range(draw.randint(0, 13)))
        assert turn_tables.cheapest_edits(symbols) == try_all(symbols), symbols


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 1, "user", "Two"), (2, 4, "assistant", " \n"), (2, 5, "user", "One."),
    (3, None, "assistant", "No question."), (3, 7, None, "Who is this?"),
    (None, 1, "user", None), (None, 1, "user", None),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_repaired_turns_and_summary(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], SCHEMA + ", edits string").repartition(3)
    rows = sorted(turn_repair.repair_turns(turns).collect(), key=lambda r: (r["conv_id"] or 0, r["place"]))
    assert [tuple(r) for r in rows] == [
        (1, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Hello?"), (1, 2, "K", "assistant", "Hi."),
        (2, 0, "K", "user", "One."), (2, 1, "R", "assistant", "Two"),
        (3, 0, "R", "user", "No question."), (3, 1, "R", "assistant", "Who is this?"),
    ]
    more = spark.createDataFrame([(9,), (1,)], "conv_id long")
    found = {r["conv_id"]: r for r in turn_repair.summarise_repairs(turns, more.union(turns.select("conv_id"))).collect()}
    counts = lambda r: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["edits"])
    assert counts(found[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts(found[2]) == (2, 1, 1, 1, 1, 9, "KRDD")
    assert counts(found[None])[:3] == (0, 2, 0) and found[None]["edits"] == "DD"
    assert counts(found[9]) == (0, 0, 0, 0, 0, 0, "") and found[9]["sha256"] == hashlib.sha256(b"").hexdigest()
    for conv in (1, 2, 3, None):
        lines = "\n".join(f"{r['role']}:{r['text']}" for r in rows if r["conv_id"] == conv)
        assert found[conv]["sha256"] == hashlib.sha256(lines.encode()).hexdigest()


def test_a_long_conversation_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "_CHUNK_BITS", 4)
    draw = random.Random(8)
    given = [(5, i, draw.choice(["user", "assistant"]), f"Turn {i % 190}.") for i in range(200)]
    row = turn_repair.summarise_repairs(spark.createDataFrame(given, SCHEMA).repartition(7)).first()
    seen, symbols = set(), ""
    for _, _, role, text in given:
        symbols += "x" if (role, text) in seen else role[0]
        seen.add((role, text))
    assert (row["cost"], row["edits"]) == try_all(symbols) and row["duplicate"] == symbols.count("x")


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_turns(none).count() == 0 and turn_repair.summarise_repairs(none).count() == 0
