"""Find licence mentions with ordered signature rules, in DataFrame operations only.

One regular expression over the raw text tells which texts hold any keyword at all; the
others need no further work. The rest are brought to lower-case words with single spaces.
There, only the rules whose keyword occurs are matched. Of overlapping detections, one that
lies inside another is dropped, and of equal ones the rule with the better priority stays.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.llm.license_rules import PHRASES, gate_words, rules

BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _gate(keywords: list[str]) -> str:
    """One expression that finds any keyword in a raw text; keywords that hold another one are left out."""
    least = [k for k in sorted(set(keywords)) if not any(o != k and o in k for o in keywords)]
    return "(?i)" + "|".join(k.replace(" ", BREAK + "+") for k in least)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0), lambda a, b: a + b)


def _places(words: Column, pattern: Column) -> Column:
    """(start, stop) word positions of all matches; ``words`` begins and ends with a space."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    hits = F.transform(F.regexp_extract_all(words, whole, F.lit(0)), lambda h: _spaces(h))
    gaps = F.transform(F.split(words, whole, -1), lambda g: _spaces(g))

    def place(length: Column, k: Column) -> Column:
        start = _total(F.slice(gaps, F.lit(1), k + 1)) + _total(F.slice(hits, F.lit(1), k)) - 1
        return F.struct(start.alias("start"), (start + length + 1).alias("stop"))
    return F.transform(hits, place)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and a struct ``licenses``.

    Its fields: n_words; phrases, an array of (start, stop, label) with all places of the
    fixed phrases; detections, an array of (start, stop, label) of the rules' matches that
    no other match contains; score, from 0 (nothing found) towards 1 with the length of the
    longest detection. Positions count words from 0. Null and empty texts have no words,
    empty arrays and score 0. Repeated rows get equal results.
    """
    found = rules()
    labels, keywords, patterns = (F.lit(list(c)) for c in zip(*found))
    text = F.coalesce(F.col(text_col), F.lit(""))
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    words = F.concat(F.lit(" "), F.btrim(F.regexp_replace(lower, BREAK + "+", " ")), F.lit(" "))
    gate = _gate(gate_words())
    rows = docs.withColumn("_words", F.when(text.rlike(gate), words))
    w = F.col("_words")

    def labelled(pattern: Column, label: Column, priority: Column) -> Column:
        return F.transform(_places(w, pattern), lambda p: F.struct(
            p["start"].alias("start"), (-p["stop"]).alias("back"), priority.alias("priority"), label.alias("label")))

    phrases = F.flatten(F.array(*[F.when(F.contains(w, F.lit(f" {p} ")), labelled(F.lit(p), F.lit(v), F.lit(i)))
                                  .otherwise(F.array().cast("array<struct<start:int,back:int,priority:int,label:string>>"))
                                  for i, (p, v) in enumerate(PHRASES.items())]))
    relevant = F.filter(F.sequence(F.lit(1), F.lit(len(found))), lambda i: F.contains(w, F.element_at(keywords, i))
                        & F.regexp_like(w, F.element_at(patterns, i)))
    every = F.array_sort(F.flatten(F.transform(relevant, lambda i: labelled(
        F.element_at(patterns, i), F.element_at(labels, i), i))))
    # in order of start, the longest first, a match lies inside an earlier one if it ends no later than all before it
    kept = F.aggregate(
        every, F.struct(F.lit(0).alias("reach"), F.slice(every, 1, 0).alias("out")),
        lambda a, d: F.struct(F.greatest(a["reach"], -d["back"]).alias("reach"),
                              F.when(-d["back"] > a["reach"], F.concat(a["out"], F.array(d))).otherwise(a["out"]).alias("out")),
        lambda a: a["out"])

    def shown(places: Column) -> Column:
        return F.transform(places, lambda d: F.struct(d["start"].alias("start"), (-d["back"]).alias("stop"), d["label"].alias("label")))

    none = F.array().cast("array<struct<start:int,stop:int,label:string>>")
    rows = (rows.withColumn("_phrases", F.when(w.isNotNull(), shown(phrases)).otherwise(none))
            .withColumn("_detections", F.when(w.isNotNull(), shown(kept)).otherwise(none)))
    longest = F.coalesce(F.array_max(F.transform("_detections", lambda d: d["stop"] - d["start"])), F.lit(0))
    return rows.withColumn("licenses", F.struct(
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("n_words"), F.col("_phrases").alias("phrases"),
        F.col("_detections").alias("detections"), (longest / (longest + 1.0)).alias("score"),
    )).drop("_words", "_phrases", "_detections")
