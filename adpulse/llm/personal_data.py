"""Personal data in texts: exact patterns, and numbers, names and addresses judged by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers follow from patterns. Other numbers
of a person (local phone numbers, account, tax or passport numbers), names of people and street addresses have no
exact form. Labelers vote on each: its format, lists of names, places and cue words, and what stands around it.
Expectation maximisation finds how reliable each labeler is without any labels; its verdicts then train a classifier
that also reads the span's length and the word in front. Everything is made of Spark's own functions.

Defined cases: a null text counts as empty; places are code points with an exclusive end; spans of one kind don't
overlap; spans judged by the classifier never overlap exact ones; without candidates the classifier stays unused.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.staging import read_corpus, stage

KINDS = ["email", "ip", "card", "phone", "number", "name", "address"]
ROUNDS = 8
_SPAN = "struct<start:int,kind:int,end:int>"

# A match begins where a run of its characters begins, or where the last match ended; repetition never gives
# back what it took. Neither changes what is found, and both keep time in proportion to the text.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_NUMBER = r"(?<![\w.+-])(?:[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}|\(?[0-9](?:[\x20()/.-]{0,2}[0-9]){5,17})(?![\w-])"

_NAMES = r"(?i)(phone|mobile|cell|tel|fax|call|ssn|social security|passport|iban|account|tax id|licen[cs]e|konto|telefon|téléphone|teléfono|cuenta|compte)[^\n]{0,12}$"
_OTHER_NAMES = r"(?i)(version|isbn|issn|page|order|price|total|year|chapter|section|[$€£#=:/])\s*$"
_UNITS = r"(?i)^\s*(%|[$€£]|kg|km|cm|mm|ms|mb|gb|px|items|pages|times|years|people)"

#: Common given names and large cities, for labelers only: a name or address is a candidate with or without them.
GIVEN_NAMES = """Adam Ahmed Alexander Alice Amy Andrea Andrew Angela Anna Anne Anthony Antonio Barbara Benjamin Brian Carlos Carmen
Caroline Catherine Charles Charlotte Christian Christine Claire Claudia Daniel David Deborah Diego Dorothy Edward Elena Elizabeth
Emily Emma Eric Fatima Felix Francisco Frank George Hannah Hans Heather Helen Henry Isabel Ivan Jack Jacques James Jan Jane Javier
Jean Jennifer Jessica John Jonathan Jorge José Joseph Juan Julia Karen Karl Katharina Kevin Klaus Laura Lauren Linda Lisa Louis
Lucy Luis Manuel Margaret Maria María Mark Martin Mary Matthew Michael Michelle Miguel Mohammed Monika Nancy Nicole Olivia Pablo
Patricia Paul Pedro Peter Philip Pierre Rachel Rebecca Richard Robert Rosa Ruth Samuel Sandra Sarah Sophie Stefan Stephen Steven
Susan Thomas Timothy Ursula Victoria William Wolfgang""".split()
PLACES = """Amsterdam Atlanta Barcelona Berlin Birmingham Bogotá Bordeaux Boston Bristol Brussels Chicago Cologne Dallas Denver Dublin
Edinburgh Frankfurt Geneva Glasgow Hamburg Houston Köln Leeds Leipzig Lille Lima Liverpool London Lyon Madrid Manchester Marseille
Melbourne Miami Montreal München Munich Nantes Paris Philadelphia Phoenix Portland Seattle Sevilla Stuttgart Sydney Toronto Toulouse
Valencia Vancouver Vienna Washington Wien Zürich""".split()
_STREETS = "Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Boulevard|Blvd|Court|Square"
_NAME = (rf"(?<![\p{{L}}\p{{N}}_.,])(?:[0-9]{{1,5}}\x20(?:\p{{Lu}}\p{{Ll}}++\x20){{1,3}}(?:{_STREETS})"
         r"|(?!(?:Dear|Hello|Hi|Mr|Mrs|Ms|Dr|The|And)\b)\p{Lu}\p{Ll}++(?:[\x20-]\p{Lu}\p{Ll}++){1,2})(?![\p{L}\p{N}_])")
_PERSONS = r"(?i)\b(name is|i am|mrs?|ms|dr|dear|contact|regards|sincerely|signed|lives? (at|in)|address|herr|frau|señora?|madame|monsieur)[\s.,:]*$"
_THINGS = r"(?i)\b(the|a|an|of|by|version|der|die|das|la|le|el)\s+$"

#: Labelers by name: (votes personal when, votes other when) over a candidate span; else they abstain.
NUMBER_LABELERS = {
    "format": (lambda s: s["text"].rlike(r"^(\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}.*)$"),
               lambda s: s["text"].rlike(r"^([0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}.*|[0-9]{1,3}(,?[0-9]{3})+|0+)$")),
    "names": (lambda s: s["before"].rlike(_NAMES), lambda s: s["before"].rlike(_OTHER_NAMES)),
    "context": (lambda s: s["before"].rlike(r"(?i)\b(my|his|her|your|at|under|mein|mon|mi)\b[^\n]{0,16}$"), lambda s: s["after"].rlike(_UNITS)),
    "digits": (lambda s: F.length(F.regexp_replace(s["text"], "[^0-9]", "")).between(9, 12),
               lambda s: ~F.length(F.regexp_replace(s["text"], "[^0-9]", "")).between(7, 15)),
}
NAME_LABELERS = {
    "format": (lambda s: s["text"].rlike("^[0-9]"), lambda s: s["text"].rlike(r"^(\p{L}+)[\x20-]\1\b")),
    "lists": (lambda s: s["text"].rlike(rf"^({'|'.join(GIVEN_NAMES)})\b") | s["after"].rlike(rf"^,?\s*({'|'.join(PLACES)})\b"),
              lambda s: s["text"].rlike(r"\b(License|Public|University|Company|Software|Foundation|Act|January|March|Monday|Sunday)\b")),
    "before": (lambda s: s["before"].rlike(_PERSONS), lambda s: s["before"].rlike(_THINGS)),
    "after": (lambda s: s["after"].rlike(r"^(,?\s*(born|aged|wrote|said|lives|lived|[0-9]{5})\b|['’]s\b)"),
              lambda s: s["after"].rlike(r"^,?\s*(Inc|Ltd|GmbH|LLC|Version|License)\b")),
}
#: A span's features are numbered: three for each labeler's vote, then its length, then the word in front.
VOTES = 3 * len(NUMBER_LABELERS)
LENGTHS, WORDS = 8, 32


def _with(value: Column, use) -> Column:
    return F.transform(F.array(value), use)[0]


def find_spans(text: Column, pattern: str, kind: int, valid=None, context: bool = False) -> Column:
    """Places of a pattern's matches: what stands between them is split off, and lengths are added up.

    valid drops matches. With context, spans carry their text and what stands around them.
    """
    fields = f"{_SPAN[:-1]},text:string,before:string,after:string>" if context else _SPAN
    none = F.array().cast(f"array<{fields}>")

    def place(found: Column) -> Column:
        def from_parts(parts: Column) -> Column:
            def add(done: Column, k: Column) -> Column:
                match = F.get(found, k)
                start = done["at"] + F.length(F.get(parts, k))
                end = start + F.length(match)
                span = [start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")]
                if context:
                    span += [match.alias("text"), F.right(F.get(parts, k), F.lit(40)).alias("before"),
                             F.left(F.get(parts, k + 1), F.lit(16)).alias("after")]
                keep = valid(match) if valid else F.lit(True)
                spans = F.when(keep, F.concat(done["spans"], F.array(F.struct(*span)).cast(f"array<{fields}>"))).otherwise(done["spans"])
                return F.struct(end.alias("at"), spans.alias("spans"))
            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
        return F.when(F.size(found) == 0, none).otherwise(_with(F.split(text, pattern, -1), from_parts))

    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def exact_spans(text: Column) -> Column:
    """E-mail, IP, card and phone spans, by start and then kind as listed."""
    small = r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"
    return F.array_sort(F.concat(
        find_spans(text, _EMAIL, 0),
        find_spans(text, _IP, 1, lambda m: F.forall(F.split(m, r"\."), lambda part: part.rlike(small))),
        find_spans(text, _CARD, 2, lambda m: F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m))),
        find_spans(text, _PHONE, 3, lambda m: F.length(_digits(m)).between(10, 15))))


def features(span: Column, labelers: dict) -> Column:
    """Numbers of a span's features: one for each labeler's vote (other, none, personal), its length and the word in front."""
    votes = [F.when(F.coalesce(yes(span), F.lit(False)), 3 * k + 2).when(F.coalesce(no(span), F.lit(False)), 3 * k).otherwise(3 * k + 1)
             for k, (yes, no) in enumerate(labelers.values())]
    length = F.least(F.floor(F.length(span["text"]) / 4), F.lit(LENGTHS - 1)) + VOTES
    word = F.pmod(F.xxhash64(F.lower(F.regexp_extract(span["before"], r"(\p{L}+)\P{L}*$", 1))), F.lit(WORDS)) + VOTES + LENGTHS
    return F.array(*votes, length.cast("int"), word.cast("int"))


def fit_classifier(patterns: DataFrame) -> tuple[float, list[float]]:
    """An intercept, and the weight of every feature, learned from how many spans have which features.

    patterns has one row (features, n) for spans that agree in all features, so its size has a bound: 3 ** labelers x
    LENGTHS x WORDS. A round turns votes into chances that a span is personal, then those into each labeler's
    reliability. The last chances train the classifier: log odds of every feature between personal and other spans.
    """
    n = VOTES // 3
    vote = [F.get("features", F.lit(k)) - (3 * k + 1) for k in range(n)]
    prior, right = 0.5, [0.8] * n
    for _ in range(ROUNDS):
        log_odds = F.lit(math.log(prior / (1 - prior)))
        for k in range(n):
            log_odds = log_odds + vote[k] * math.log(right[k] / (1 - right[k]))
        judged = patterns.withColumn("chance", 1 / (1 + F.exp(-log_odds)))
        agrees = [F.sum(F.when(vote[k] != 0, F.col("n") * F.when(vote[k] == 1, F.col("chance")).otherwise(1 - F.col("chance"))))
                  .alias(f"right{k}") for k in range(n)]
        given = [F.sum(F.when(vote[k] != 0, F.col("n"))).alias(f"given{k}") for k in range(n)]
        row = judged.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("chance")).alias("personal"), *agrees, *given).first()
        if not row["n"]:
            return -math.inf, [0.0] * (VOTES + LENGTHS + WORDS)
        prior = min(max((row["personal"] + 1) / (row["n"] + 2), 0.01), 0.99)
        right = [min(max(((row[f"right{k}"] or 0) + 4) / ((row[f"given{k}"] or 0) + 5), 0.55), 0.98) for k in range(n)]
    personal, other = row["personal"], row["n"] - row["personal"]
    weights = [0.0] * (VOTES + LENGTHS + WORDS)
    seen = judged.select(F.explode("features").alias("feature"), "n", "chance").groupBy("feature").agg(
        F.sum(F.col("n") * F.col("chance")).alias("personal"), F.sum(F.col("n") * (1 - F.col("chance"))).alias("other"))
    for found in seen.collect():  # one row per feature
        weights[found["feature"]] = math.log((found["personal"] + 1) / (personal + 3) * (other + 3) / (found["other"] + 1))
    return math.log(prior / (1 - prior)), weights


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, exact, spans) of every row; both hold an array of (start, kind, end), kind by its place in KINDS."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select("doc_id", exact_spans(text).alias("exact"), find_spans(text, _NUMBER, 4, context=True).alias("numbers"),
                             find_spans(text, _NAME, 5, context=True).alias("names"))

    def judged(spans: str, labelers: dict, kind) -> Column:
        apart = F.filter(spans, lambda m: ~F.exists("exact", lambda e: (e["start"] < m["end"]) & (m["start"] < e["end"])))
        return F.transform(apart, lambda m: F.struct(m["start"].alias("start"), kind(m).cast("int").alias("kind"), m["end"].alias("end"),
                                                     features(m, labelers).alias("features"))).alias(spans)

    found = stage(found.select("doc_id", "exact", judged("numbers", NUMBER_LABELERS, lambda m: m["kind"]), judged(
        "names", NAME_LABELERS, lambda m: F.when(m["text"].rlike("^[0-9]"), 6).otherwise(5))), "personal-data")
    patterns = stage(found.select(F.explode(F.array(*[F.struct(F.lit(c).alias("spans"), F.col(f"{c}.features").alias("all")) for c in (
        "numbers", "names")])).alias("of")).select("of.spans", F.explode("of.all").alias("features"))
        .groupBy("spans", "features").agg(F.count("*").alias("n")), "feature-patterns")

    def learned(spans: str) -> Column:
        base, weights = fit_classifier(patterns.where(F.col("spans") == spans))
        total = lambda m: F.aggregate(m["features"], F.lit(base), lambda sum_, f: sum_ + F.get(F.lit(weights), f))
        # Some labeler must speak for it: length and the word in front alone make nothing personal.
        named = lambda m: F.exists(F.slice(m["features"], 1, VOTES // 3), lambda f: f % 3 == 2)
        return F.transform(F.filter(spans, lambda m: named(m) & (total(m) > 0)),
                           lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))

    return found.select("doc_id", "exact", F.array_sort(F.concat("exact", learned("numbers"), learned("names"))).alias("spans"))


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of the whole documents table: counts, a digest of the exact spans and all spans."""
    found = find_personal_data(read_corpus(spark, folder))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("exact")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
