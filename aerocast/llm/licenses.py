"""Licence scan: a text is a known licence if both are the same once case,
punctuation, line ends, copyright statements, names of holders and spelling
variants are levelled out.  What stands before a licence's opening words is its
heading and doesn't count.  Documents and licences meet in a join on the digest
of what is left.

Notices that grant a licence by name are a finding of their own, wherever their
words stand in a row.
"""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.text import full

#: Spellings that count as equal in licence texts, as (variant, form used).
SPELLINGS = (
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("analyse", "analyze"),
    ("artefact", "artifact"), ("authorisation", "authorization"), ("authorised", "authorized"),
    ("calibre", "caliber"), ("cancelled", "canceled"), ("catalogue", "catalog"),
    ("categorise", "categorize"), ("centre", "center"), ("copyright holder", "copyright owner"),
    ("emphasised", "emphasized"), ("favour", "favor"), ("favourite", "favorite"),
    ("fulfil", "fulfill"), ("fulfilment", "fulfillment"), ("https", "http"),
    ("initialise", "initialize"), ("judgement", "judgment"), ("labelling", "labeling"),
    ("labour", "labor"), ("licence", "license"), ("maximise", "maximize"), ("modelled", "modeled"),
    ("modelling", "modeling"), ("noncommercial", "non commercial"), ("offence", "offense"),
    ("optimise", "optimize"), ("organisation", "organization"), ("organise", "organize"),
    ("per cent", "percent"), ("practise", "practice"), ("programme", "program"),
    ("realise", "realize"), ("recognise", "recognize"), ("signalling", "signaling"),
    ("sub license", "sublicense"), ("utilisation", "utilization"), ("whilst", "while"),
    ("wilful", "willful"),
)

#: One-line notices that grant a licence by name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

#: Words before a licence's name that make it a notice.
GRANTS = ("under", "under the", "under a", "under the terms of the", "under the terms and conditions of the", "subject to the terms of the",
          "under either of", "OSI Approved ::")

#: Full texts by licence, each with a heading in a paragraph of its own.
TEXTS = {
    path.name.removesuffix(".txt"): path.read_text("utf-8")
    for path in sorted((files("aerocast.llm") / "license_texts").iterdir(), key=lambda path: path.name)
}
MIT, ISC = TEXTS["MIT"], TEXTS["ISC"]

#: The line after which many copies of a licence end.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Words by which the start of a licence is told from its heading.
OPENING_WORDS = 6

#: A levelled line that states a copyright: the word or sign, then (c), a year
#: or a placeholder of it.  Licences also have lines that only start with the word.
_STATEMENT = r"(?m)^ (?:portions )?(?:copyright (?:c|\d{4}|year|yyyy)|c (?:\d{4}|year|yyyy)) [^\n]*$"

#: Places where copies of a licence differ: names of holders, marks of lists,
#: addresses and older wordings, as (pattern, form used).
_FREE_WORDS = (
    (r" provided by .+? as is ", " provided as is "),
    (r" provided as is and .+? disclaims? all ", " provided as is and disclaims all "),
    (r" in no event shall .+? be liable ", " in no event shall be liable "),
    (r" neither the names? of .+? nor ", " neither the name nor "),
    (r" (?:\d|[a-c]|i{1,3}) (redistributions? (?:of|in)|neither the name) ", " $1 "),
    (r" modify and or distribute ", " modify and distribute "),
    (r" including the next paragraph ", " "),
    (r" if not (?:write to the free software foundation inc .{1,80}? usa|see http www gnu org licenses) ", " if not see "),
)

def _notices() -> list[tuple[str, str]]:
    names = json.loads((files("aerocast.llm") / "license_names.json").read_text("utf-8"))
    granted = [(license, f"{grant} {name}") for license, known in names.items() for name in known for grant in GRANTS]
    return [*NOTICES.items(), *granted, *((license, f"SPDX-License-Identifier: {license}") for license in {*names, *TEXTS})]


def known_licenses(spark: SparkSession) -> DataFrame:
    """(``license``, ``text``, ``notice``) of the common licences, without
    their headings, and of the notices that name them.  A table of the same
    columns with more texts can take its place."""
    texts = [(name, text.partition("\n\n")[2], False) for name, text in TEXTS.items()]
    texts += [(name, text.partition(_END_OF_TERMS)[0] + _END_OF_TERMS, False) for name, text, _ in texts if _END_OF_TERMS in text]
    notices = [(name, text, True) for name, text in _notices()]
    return spark.createDataFrame(texts + notices, "license string, text string, notice boolean")


def _level_lines(text: Column) -> Column:
    """The text in lower case without punctuation, spelling variants replaced;
    line ends stay, with a space on both sides."""
    signs = F.replace(F.lower(text), F.lit("©"), F.lit("(c)"))
    level = F.regexp_replace(signs, r"[^\p{L}\p{N}\n]+", " ")
    level = F.concat(F.lit(" "), F.replace(level, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    return _respell(F.regexp_replace(level, "  +", " "), SPELLINGS)


def _respell(text: Column, spellings: tuple[tuple[str, str], ...]) -> Column:
    for variant, form in spellings:
        text = F.replace(text, F.lit(f" {variant} "), F.lit(f" {form} "))
    return text


def _one_line(level: Column) -> Column:
    """A levelled text as its words with a space on both sides of each."""
    single = F.regexp_replace(level, r"[ \n]+", " ")
    # variants of two words may have stood across a line end
    return _respell(single, tuple(pair for pair in SPELLINGS if " " in pair[0]))


def _without_free_words(words: Column) -> Column:
    for pattern, form in _FREE_WORDS:
        words = F.regexp_replace(words, pattern, form)
    return words


def _level(texts: DataFrame) -> DataFrame:
    """Adds ``all_words`` of ``text``, and ``words`` without copyright statements.
    Each step is a projection of its own, so that none is worked out twice."""
    lines = texts.withColumn("level", _level_lines(full("text"))).drop("text")
    kept = lines.withColumn("kept", F.regexp_replace("level", _STATEMENT, " "))
    words = kept.withColumn("words", _one_line(F.col("kept")))
    same = F.col("kept") == F.col("level")
    return words.withColumn("all_words", F.when(same, F.col("words")).otherwise(_one_line(F.col("level")))).drop("level", "kept")


def _constant(rows: list, kind: str) -> Column:
    """Rows as an array that is the same for all documents."""
    return F.from_json(F.lit(json.dumps([row.asDict() for row in rows])), f"array<struct<{kind}>>")


#: Words that take back the grant they stand before.
_DENIAL = r" (?:not|never) (?!only )(?:\S+ ){0,3}?(?:under|subject to) "


def _body_digest(words: Column, start: Column) -> Column:
    """Digest of the levelled words from a place on."""
    return F.sha2(_without_free_words(F.substr(words, start)), 256)


def license_digests(licenses: DataFrame) -> DataFrame:
    """``opening``, ``digest`` and ``license`` of each whole text."""
    words = _level(licenses.where("not notice")).where("words != ' '")
    # a line that often goes with the copyright statement
    body = words.withColumn("words", F.regexp_replace("words", "^ all rights reserved ", " "))
    return body.select(
        F.regexp_extract("words", rf"^ (?:\S+ ){{1,{OPENING_WORDS}}}", 0).alias("opening"),
        _body_digest(F.col("words"), F.lit(1)).alias("digest"), "license",
    )


def _named(licenses: DataFrame) -> Column:
    """Sorted names of the licences that notices in ``all_words`` grant."""
    # few texts speak of licences, so the others skip the notices that do
    speaks = F.contains("all_words", F.lit(" licens"))
    known = _level(licenses.where("notice")).where("all_words != ' '")
    short = known.select("license", F.col("all_words").alias("words"), speaks.alias("speaks")).distinct().collect()
    kinds = "license string, words string, speaks boolean"
    silent = [row for row in short if not row.speaks]
    # of these, the last words are few and seldom met
    last_words = F.from_json(F.lit(json.dumps(sorted({f" {row.words.split()[-1]} " for row in silent}))), "array<string>")
    likely = F.when(speaks, _constant(short, kinds)).when(
        F.exists(last_words, lambda word: F.contains("all_words", word)), _constant(silent, kinds)
    )

    found = F.transform(F.filter(likely, lambda notice: F.contains("all_words", notice["words"])), lambda notice: notice["license"])
    return F.coalesce(F.sort_array(F.array_distinct(found)), F.array().cast("array<string>"))


def scan(docs: DataFrame, licenses: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences found in each document, every row judged by its own text.

    Returns ``doc_id``, ``text_digest`` (SHA-256 of the levelled text, null if
    nothing is left of it), ``licenses`` (sorted names of those whose text the
    whole document is, but for a heading) and ``notices`` (of those that a
    notice in it grants, and none that it says not to be "released under").
    Null and blank texts have neither.  The notices, and the opening words of
    the licences, go to every task: a few words for each known licence.
    """
    known = license_digests(licenses)
    openings = sorted(row.opening for row in known.select("opening").distinct().collect())
    names = known.groupBy("digest").agg(F.sort_array(F.collect_set("license")).alias("licenses"))

    level = _level(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).withColumn(
        "all_words", F.when(F.contains("all_words", F.lit(" licens")), F.regexp_replace("all_words", _DENIAL, " ")).otherwise(F.col("all_words"))
    )
    places = F.transform(F.from_json(F.lit(json.dumps(openings)), "array<string>"), lambda opening: F.position(opening, F.col("words")))
    found = level.select(
        "doc_id", "words", F.when(F.col("words") != " ", F.sha2(F.trim("words"), 256)).alias("text_digest"),
        F.array_min(F.filter(places, lambda place: place > 0)).alias("start"), _named(licenses).alias("notices"),
    )
    # texts without an opening match nothing; their own digests spread them over the tasks
    digest = F.when(F.col("start").isNotNull(), _body_digest(F.col("words"), F.col("start"))).otherwise(F.col("text_digest"))
    keyed = found.select("doc_id", "text_digest", "notices", F.coalesce(digest, F.col("doc_id").cast("string")).alias("digest"))
    return keyed.join(names, "digest", "left").select(
        "doc_id", "text_digest", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), "notices"
    )
