"""Personal data in texts, and the words that give it away, in built-in Spark SQL functions only.

Protected entities are e-mail addresses, IP addresses, card numbers and phone numbers, found by
pattern. Masking them isn't enough if a word beside them, such as a rare surname, tells whose they
are. How much a word t reveals about an entity e is measured on the corpus: its pointwise mutual
information log(p(e, t) / (p(e) p(t))), as a share of the entity's own information -log p(e). A word
that occurs with the entity alone reveals all of it (share 1), an unrelated word nothing. Words above
a threshold are generalised, and above a higher one removed, in every text that has the entity.

Words count wherever they stand in the text, since a letter may have the name at its top and the phone
number at its end. A pair of entity and word only counts if several different texts have both. In a
single text, and in its copies, nothing tells a name from any other rare word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.columns import let, totals_before
from ledgerlake.llm.spans import SPANS_TYPE
from ledgerlake.session import new_work_dir

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

# Possessive repeats keep long runs from being tried again from every later start. \G allows a match
# to begin where the one before it ended.
_NAME = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_NAME}]))[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A cheap sign that a text can hold the kind at all.
_HINTS = {
    "email": "@[A-Za-z0-9]|@-",
    "ip": r"[0-9]\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){13}",
    "phone": r"\+[0-9]",
}


@dataclass(frozen=True)
class Thresholds:
    """``generalise`` and ``remove``: shares of an entity's information. ``texts``: different texts that
    must have both the entity and the word. With 1, all rare words beside an entity are hidden."""

    generalise: float = 0.8
    remove: float = 0.95
    texts: int = 2


def matches(text: Column, pattern: Column) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, value), in code points."""

    def place(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, value: gap + F.length(value))
        return let(
            totals_before(steps),
            lambda before: F.transform(
                F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), before, lambda gap, start: gap + start),
                lambda start, i: F.struct(
                    start.alias("start"), (start + F.length(F.get(found, i))).alias("end"), F.get(found, i).alias("value")
                ),
            ),
        )

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    return let(found, lambda values: F.when(F.size(values) == 0, none).otherwise(place(values)))


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    figures = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda d: d.cast("int"))
    doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        significant = lambda part: F.length(F.regexp_replace(part, "^0+", ""))
        return F.forall(
            F.split(value, r"\."), lambda part: (significant(part) < 3) | (significant(part) == 3) & (part.substr(-3, 3) <= "255")
        )
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _of_kind(text: Column, rank: int, kind: str) -> Column:
    found = F.filter(matches(text, F.lit(PATTERNS[kind])), lambda m: _holds(kind, m["value"]))
    typed = F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")
        ),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    return F.when(text.rlike(_HINTS[kind]), typed).otherwise(none)


def find_entities(text: Column) -> Column:
    """Personal data in a text: array of (start, rank, end, kind, value), sorted by start and kind."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*(_of_kind(text, rank, kind) for rank, kind in enumerate(KINDS))))


def _words(text: Column) -> Column:
    """Distinct words of three or more letters and digits, in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) >= 3))


def _pairs(found: DataFrame, key: str) -> DataFrame:
    """Every entity of a text with every word of it: (key, entity, word)."""
    return found.select(key, "words", F.explode("entities").alias("entity")).select(key, "entity", F.explode("words").alias("word"))


def _in_groups(found: DataFrame, texts: int) -> DataFrame:
    """``found`` (row, text_hash, entities, words) with groups of entities in place of single ones.

    Entities that occur in the same rows, such as the addresses of one mailing list, have the same revealing words. They
    form a group, known by a digest of its rows. An entity that fewer than ``texts`` different texts have can't have a
    revealing word, and most are of that kind. So few groups are left to meet all words of a text.
    """
    entities = found.select("row", "text_hash", F.explode("entities").alias("entity"))
    marks = {"a": F.xxhash64("row"), "b": F.xxhash64("row", F.lit(1))}
    groups = (
        entities.groupBy("entity", "text_hash")
        .agg(*(F.bit_xor(mark).alias(c) for c, mark in marks.items()))
        .groupBy("entity")
        .agg(F.count("*").alias("texts"), *(F.bit_xor(c).alias(c) for c in marks))
        .filter(F.col("texts") >= texts)
        .select("entity", F.xxhash64("a", "b").alias("group"))
    )
    kept = entities.join(groups, "entity").groupBy("row").agg(F.collect_set("group").alias("entities"))
    return found.drop("entities").join(kept, "row")


def revealing_words(docs: DataFrame, found: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Words that reveal an entity: (entity, word, share).

    ``found`` has a row (text_hash, entities, words) for each text with entities, both arrays without
    repeats. Frequencies are counted over all texts of ``docs``.
    """
    together = (
        _pairs(found, "text_hash")
        .groupBy("entity", "word", "text_hash")
        .agg(F.count("*").alias("copies"))
        .groupBy("entity", "word")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= thresholds.texts)
    )
    of_entity = found.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    of_word = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))
    n = docs.agg(F.count("*").alias("n"))
    information = F.log(F.col("n") / F.col("n_entity"))
    mutual = F.log(F.col("n_both") * F.col("n") / (F.col("n_entity") * F.col("n_word")))
    return (
        together.join(of_entity, "entity")
        .join(of_word, "word")
        .join(F.broadcast(n))  # one row
        .select("entity", "word", F.when(information > 0, mutual / information).otherwise(0.0).alias("share"))
        .filter(F.col("share") >= thresholds.generalise)
    )


def find_personal_data(docs: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Personal data and revealing words in every text: (doc_id, spans, removed).

    ``spans`` is sorted by start and then kind: ``email``, ``ip``, ``card``, ``phone``, ``term``.
    ``removed`` lists the words that are to be removed and not only generalised. Null and empty
    texts have no spans. There is one row for each row of ``docs``; rows that share an id are
    searched for the revealing words of all of them. Other columns are ignored.
    """
    path = new_work_dir(docs.sparkSession, "personal-data")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    docs.select("doc_id", find_entities(F.col("text")).alias("found"), "text").select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.transform("found", lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(SPANS_TYPE).alias("spans"),
        F.array_distinct(F.transform("found", lambda s: F.xxhash64(s["kind"], F.lower(s["value"])))).alias("entities"),
        F.xxhash64("text").alias("text_hash"),
        F.when(F.size("found") > 0, _words(F.col("text"))).alias("words"),
    ).write.parquet(f"{path}/found")
    found = docs.sparkSession.read.parquet(f"{path}/found")
    entities = found.filter(F.size("entities") > 0).select("row", "doc_id", "text_hash", "entities", "words")
    _in_groups(entities, thresholds.texts).write.parquet(f"{path}/groups")
    with_entities = docs.sparkSession.read.parquet(f"{path}/groups")
    revealing = revealing_words(docs, with_entities, thresholds)
    hidden = (
        _pairs(with_entities, "doc_id")
        .join(revealing, ["entity", "word"])
        .groupBy("doc_id")
        .agg(
            F.collect_set("word").alias("words"),
            F.collect_set(F.when(F.col("share") >= thresholds.remove, F.col("word"))).alias("removed"),
        )
    )
    one_of = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("words", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    terms = docs.join(hidden, "doc_id").select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.transform(matches(F.col("text"), one_of), lambda m: F.struct(F.lit(TERM), m["start"], m["end"])).cast(SPANS_TYPE).alias("terms"),
        "removed",
    )
    rank = F.create_map(*(F.lit(x) for i, k in enumerate((*KINDS, TERM)) for x in (k, i)))
    outside = lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    ordered = F.sort_array(
        F.transform(
            F.concat("spans", F.filter(F.coalesce("terms", F.array().cast(SPANS_TYPE)), outside)),
            lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
    )
    per_id = terms.groupBy("doc_id").agg(F.first("terms").alias("terms"), F.first("removed").alias("removed"))
    return found.select("doc_id", "spans").join(per_id, "doc_id", "left").select(
        "doc_id",
        F.transform(ordered, lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(SPANS_TYPE).alias("spans"),
        F.coalesce("removed", F.array().cast("array<string>")).alias("removed"),
    )


def hide_spans(text: Column, spans: Column, removed: Column) -> Column:
    """``text`` with every span replaced by its kind in capitals, such as ``[EMAIL]``, and removed words left out."""

    def piece(s: Column, reached: Column) -> Column:
        value = F.lower(F.substring(text, s["start"] + 1, s["end"] - s["start"]))
        label = F.when((s["kind"] == TERM) & F.array_contains(removed, value), "").otherwise(
            F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        )
        return F.concat(
            F.when(s["start"] > reached, F.substring(text, reached + 1, s["start"] - reached)).otherwise(""),
            F.when(s["end"] > reached, label).otherwise(""),
        )

    # Spans of different kinds may overlap, so each begins where the earlier ones have reached.
    reached = totals_before(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    pieces = let(reached, lambda ends: F.transform(spans, lambda s, i: piece(s, F.get(ends, i))))
    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    hidden = F.concat(F.array_join(pieces, ""), F.substring(text, last + 1, F.length(text)))
    return F.when(F.size(spans) > 0, hidden).otherwise(text)


def hide_personal_data(docs: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """``docs`` with personal data and revealing words hidden in ``text``; all else stays as it is.

    What is hidden depends on the text alone, so rows are matched to their spans by its digest: null and repeated
    ids don't matter, and equal rows stay as many as they are. Texts without spans are unchanged.
    """
    by_text = docs.select(F.md5(F.col("text").cast("string")).alias("doc_id"), "text")
    found = (
        find_personal_data(by_text, thresholds)
        .filter(F.size("spans") > 0)
        .groupBy(F.col("doc_id").alias("_text"))
        .agg(F.first(F.struct("spans", "removed")).alias("_found"))
    )
    joined = docs.join(found, F.md5(docs["text"].cast("string")) == found["_text"], "left")
    text = F.when(
        found["_found"].isNotNull(), hide_spans(docs["text"], found["_found"]["spans"], found["_found"]["removed"])
    ).otherwise(docs["text"])
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
