"""Quality rules by distribution divergence.

Clean prose of a language has a typical mix of character classes and of its
commonest words.  Reference histograms of both are added up by language, over
those documents that look like prose by plain rules; a document is kept if its
own histograms lie near those of the other documents of its language by
Jensen-Shannon distance.  Short documents have ragged histograms, so each
comparison needs a minimum length, below which it isn't held against the
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.llm.text import full, split_words
from aerocast.session import cut_lineage

#: Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "a", "and", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "das", "dem", "den", "der", "des", "die", "ein", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "dans", "de", "des", "en", "est", "et", "la", "le", "les", "pas", "pour", "que", "qui", "un", "une",
    "como", "con", "el", "los", "no", "para", "por", "se", "su", "y",
)
#: Character classes as patterns; what none of them takes is the last class.
CLASSES = (r"\p{Ll}+", r"\p{Lu}+", r"\p{L}+", r"\s+", r"\p{N}+", r"\p{P}+", r"\p{S}+")

MIN_CHARS = 300
MIN_WORDS = 100
MAX_CHAR_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.25
WINDOW_WORDS = 5
#: A language with fewer examples is compared with all languages together.
REFERENCE_CHARS = 10 * MIN_CHARS
REFERENCE_WORDS = 10 * MIN_WORDS


def character_histogram(text: Column) -> Column:
    """Number of characters of each class, one class removed after the other."""
    rests = [text]
    for pattern in CLASSES:
        rests.append(F.regexp_replace(rests[-1], pattern, ""))
    lengths = [F.length(rest) for rest in rests] + [F.lit(0)]
    return F.array(*(a - b for a, b in zip(lengths, lengths[1:]))).cast("array<double>")


def word_histogram(words: Column) -> Column:
    """Number of each common word, then of all others."""
    vocabulary = sorted(set(COMMON_WORDS))
    common = F.filter(F.transform(words, F.lower), lambda word: word.isin(vocabulary))
    # a blank on either side of each word, so that one replacement finds every one
    line = F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" "))
    counts = [(F.length(line) - F.length(F.replace(line, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2) for w in vocabulary]
    return F.array(*counts, F.size(words) - F.size(common)).cast("array<double>")


def _window_hashes(words: Column) -> Column:
    """Hash of each window of five words, by position."""
    last = F.size(words) - WINDOW_WORDS
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda k: F.xxhash64(*(F.get(words, k + j) for j in range(WINDOW_WORDS)))
    ))


def with_repeated_words(docs: DataFrame, words: str = "words") -> DataFrame:
    """``docs`` with ``n_repeat_words``: the words that lie in a window of five
    words found twice or more in the text.  The steps are columns of their own,
    so that each is worked out once; texts without a repeat skip most."""
    names = docs.columns
    docs = docs.withColumn("_windows", _window_hashes(F.col(words)))
    docs = docs.withColumn("_windows", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, k: F.struct(h.alias("h"), k.alias("at")))),
    ))
    docs = docs.withColumn("_next", F.zip_with(
        "_windows", F.slice("_windows", 2, F.greatest(F.size("_windows") - 1, F.lit(0))),
        lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)),
    ))
    repeated = F.zip_with("_next", F.concat(F.array(F.lit(False)), F.slice("_next", 1, F.size("_next") - 1)), lambda a, b: a | b)
    docs = docs.withColumn("_starts", F.sort_array(F.array_compact(
        F.zip_with("_windows", repeated, lambda window, found: F.when(found, window["at"]))
    )))
    covered = F.zip_with(
        "_starts", F.slice("_starts", 2, F.greatest(F.size("_starts") - 1, F.lit(0))),
        lambda at, after: F.least(F.coalesce(after - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)),
    )
    count = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return docs.select(*names, F.coalesce(count, F.lit(0)).cast("long").alias("n_repeat_words"))


def measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts and histograms of each document: ``doc_id``, ``lang``, ``n_chars``, ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words``, ``classes`` and ``common``."""
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).cast("string").alias("lang"), full(text).alias("text"))
    blank = r"[ \t\n\x0B\f\r]+"
    worded = narrow.withColumn("words", split_words(F.col("text"))).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    )
    found = worded.select(
        "doc_id", "lang", "words", F.length("text").cast("long").alias("n_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", blank, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        character_histogram(F.col("text")).alias("classes"), word_histogram(F.col("words")).alias("common"),
    )
    return with_repeated_words(found).drop("words")


def fails_base_rules() -> Column:
    """Whether a measured document is too short or too repetitive."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def is_example() -> Column:
    """Whether a measured document may stand for its language: it passes the
    base rules, and few of its characters are symbols."""
    return ~fails_base_rules() & (10 * F.col("n_symbols") <= F.col("word_chars"))


def _sum_arrays(histogram: str, size: int, example: Column) -> Column:
    return F.array(*(F.sum(F.when(example, F.get(histogram, F.lit(k))).otherwise(0.0)) for k in range(size)))


def references(measured: DataFrame) -> DataFrame:
    """The examples' histograms added up for each ``lang`` of the documents
    (``lang_classes``, ``lang_common``) and over all of them (``all_classes``,
    ``all_common``).  Documents without a language have no sums of their own."""
    sizes = {"classes": len(CLASSES) + 1, "common": len(set(COMMON_WORDS)) + 1}
    sums = measured.groupBy("lang").agg(*(_sum_arrays(*item, is_example()).alias(f"lang_{item[0]}") for item in sizes.items()))
    own = [F.when(F.col("lang").isNotNull(), F.col(f"lang_{name}")).alias(f"lang_{name}") for name in sizes]
    # one row a language
    together = sums.agg(
        F.collect_list(F.struct("lang", *own)).alias("languages"),
        *(_sum_arrays(f"lang_{name}", size, F.lit(True)).alias(f"all_{name}") for name, size in sizes.items()),
    )
    return together.select(F.inline("languages"), "all_classes", "all_common")


def _total(histogram: str) -> Column:
    return F.aggregate(histogram, F.lit(0.0), lambda total, n: total + n)


def with_usual_shares(compared: DataFrame, least: dict[str, int]) -> DataFrame:
    """Add ``usual_<histogram>``, the shares of each document's reference, with
    the document itself left out: that of its language if this holds the
    ``least`` characters or words, else that of all languages.  The steps are
    columns of their own, so that each is worked out once a document."""
    def others(sums: str, histogram: str) -> Column:
        return F.when(F.col("example"), F.zip_with(sums, histogram, lambda n, own: n - own)).otherwise(F.col(sums))

    found = compared.withColumn("example", is_example())
    found = found.withColumns({f"near_{name}": others(f"lang_{name}", name) for name in least})
    found = found.withColumns({f"size_{name}": _total(f"near_{name}") for name in least})
    found = found.withColumns({
        f"near_{name}": F.when(F.col(f"size_{name}") >= enough, F.col(f"near_{name}")).otherwise(others(f"all_{name}", name))
        for name, enough in least.items()
    })
    found = found.withColumns({f"size_{name}": _total(f"near_{name}") for name in least})
    return found.withColumns({f"usual_{name}": shares(F.col(f"near_{name}"), F.col(f"size_{name}")) for name in least})


def shares(histogram: Column, total: Column) -> Column:
    """A histogram as shares of its total, null if that is 0."""
    return F.when(total > 0, F.transform(histogram, lambda n: n / total))


def jensen_shannon(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two distributions given as shares."""
    part = lambda p, q: F.when(p > 0, p / 2 * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(a, b, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term), F.lit(0.0)))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          max_char_distance: float = MAX_CHAR_DISTANCE, max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """The measures of each document and the verdict on it.

    Adds ``char_distance`` and ``word_distance`` to the other documents of its
    language, and ``typical``, false if either exceeds its limit.  A distance is
    null below ``MIN_CHARS`` characters or ``MIN_WORDS`` words, or if no other
    document can be an example; such documents are typical.  Null texts count as
    empty, and every copy of a repeated row is judged as a document of its own.
    """
    measured = cut_lineage(measures(docs, doc_id, text, lang))
    usual = references(measured).withColumnRenamed("lang", "of")
    compared = with_usual_shares(
        measured.join(usual, F.col("lang").eqNullSafe(F.col("of"))), {"classes": REFERENCE_CHARS, "common": REFERENCE_WORDS}
    )
    chars, words = F.col("n_chars"), F.col("n_words")
    far = {
        "char_distance": F.when((chars >= MIN_CHARS) & F.col("usual_classes").isNotNull(),
                                jensen_shannon(shares(F.col("classes"), chars), F.col("usual_classes"))),
        "word_distance": F.when((words >= MIN_WORDS) & F.col("usual_common").isNotNull(),
                                jensen_shannon(shares(F.col("common"), words), F.col("usual_common"))),
    }
    return compared.select(
        *(c for c in measured.columns if c not in ("lang", "classes", "common")), *(c.alias(name) for name, c in far.items())
    ).withColumn("typical", F.coalesce(F.col("char_distance") <= max_char_distance, F.lit(True))
                 & F.coalesce(F.col("word_distance") <= max_word_distance, F.lit(True)))
