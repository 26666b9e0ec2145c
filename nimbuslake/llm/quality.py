"""Quality rules for documents, written in Spark SQL functions only.

Two histograms of a document are compared with those of ordinary prose by
Jensen-Shannon distance: the shares of character classes, and the shares of a
language's most common words. The closest reference language counts, so a
document needs no language label. Tables, symbol noise and text in capitals
lie far from all of them. Short texts vary a lot, so each comparison has a
minimum length below which it lets the document pass.

Each document is judged on its own, in the partition where it is read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake.llm.arrow import documents, free_prefix

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
DIGITS = "0123456789"
PUNCTUATION = ".,;:!?'\"()-"

#: Rounded shares in prose, by language: small letters, capitals, digits,
#: blanks, punctuation, other ASCII characters, characters beyond ASCII.
CHARACTER_SHARES = {
    "en": (0.785, 0.025, 0.005, 0.160, 0.025, 0.0, 0.0),
    "de": (0.755, 0.045, 0.005, 0.145, 0.025, 0.0, 0.025),
    "fr": (0.735, 0.025, 0.005, 0.160, 0.030, 0.0, 0.045),
    "es": (0.750, 0.025, 0.005, 0.165, 0.025, 0.0, 0.030),
}
#: Rounded shares of common words among all words of prose, by language.
WORD_SHARES = {
    "en": {"the": 0.060, "of": 0.030, "and": 0.028, "to": 0.026, "in": 0.021},
    "de": {"der": 0.034, "die": 0.035, "und": 0.028, "in": 0.017, "den": 0.015},
    "fr": {"de": 0.045, "la": 0.030, "le": 0.025, "et": 0.022, "les": 0.019},
    "es": {"de": 0.060, "la": 0.037, "que": 0.030, "el": 0.028, "en": 0.026},
}
COMMON_WORDS = sorted({w for shares in WORD_SHARES.values() for w in shares})


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _distance(shares: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance (root of the divergence in bits, 0 to 1)."""
    total = F.lit(0.0)
    for p, q in zip(shares, reference, strict=True):
        m = (p + q) / 2
        total = total + F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
        if q:
            total = total + q * F.log2(F.lit(q) / m)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in
    the array. Windows are compared by a 64-bit hash within one document.

    A first sort of plain numbers, the upper hash bits with the window's place
    below, finds the few windows worth comparing in full."""
    place_bits = 24
    low = (1 << place_bits) - 1
    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                     1, F.greatest(F.size(words) - 2, F.lit(0)))

    def suspects(h: Column) -> Column:
        numbers = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("bigint"))))
        near = lambda x, y: F.coalesce(x.bitwiseXOR(y).between(0, low), F.lit(False))
        found = _let(numbers, lambda z: F.filter(z, lambda x, i: near(x, F.get(z, i + 1)) | near(x, F.get(z, i - 1))))
        few = F.transform(found, lambda x: x.bitwiseAND(F.lit(low)).cast("int"))
        return F.when(F.size(h) <= low, few).otherwise(F.sequence(F.lit(0), F.size(h) - 1))

    def covered(h: Column) -> Column:
        windows = F.sort_array(F.transform(suspects(h), lambda at: F.struct(F.get(h, at).alias("h"), at.alias("at"))))
        twice = _let(windows, lambda z: F.filter(
            z, lambda x, i: (x["h"] == F.get(z, i + 1)["h"]) | (x["h"] == F.get(z, i - 1)["h"])))
        places = F.sort_array(F.transform(twice, lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda a, at: F.struct(
            (a["n"] + at + 3 - F.greatest(a["end"], at)).alias("n"), (at + 3).alias("end")), lambda a: a["n"])

    return _let(hashes, covered)


def _text_counts(text: Column) -> Column:
    """Counts that need the words and lines of a text."""
    listed = [*COMMON_WORDS, *map(str.capitalize, COMMON_WORDS)]
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(BLANKS)) != "")
    return _let(F.array_remove(F.split(text, "[ \t-\r]+"), ""), lambda words: F.struct(
        F.size(words).alias("words"),
        F.when(F.size(words) > 3, repeated_words(words)).otherwise(0).alias("repeat_words"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("dup_lines"),
        F.concat(F.lit(" "), F.lower(F.array_join(F.filter(words, lambda w: w.isin(listed)), "  ")), F.lit(" ")).alias("common")))


def with_quality(docs: DataFrame, text: str = "text", most_character_distance: float = 0.28,
                 most_word_distance: float = 0.24, least_characters: int = 200, least_words: int = 150) -> DataFrame:
    """``docs`` with ``quality``, a struct of counts, distances and verdicts.

    A text fails the base rule if it has fewer than 50 words or more than half
    of its words lie in repeated three-word windows. A null text has no words
    and fails. A column named ``quality`` is replaced."""
    t = F.coalesce(F.col(text), F.lit(""))
    own = free_prefix(docs)
    # each further count looks only at what the one before left over
    counted = docs.drop("quality").withColumns({f"{own}size": F.length(t), f"{own}rest": _without(t, LOWER), f"{own}counts": _text_counts(t)})
    counted = counted.withColumn(f"{own}marks", _without(F.col(f"{own}rest"), BLANKS))
    rest, marks, size, counts = (F.col(c) for c in (f"{own}rest", f"{own}marks", f"{own}size", f"{own}counts"))
    classes = {"upper": UPPER, "digits": DIGITS, "punctuation": PUNCTUATION, "symbols": SYMBOLS}
    counted = counted.withColumns(
        {f"{own}{name}": F.length(marks) - F.length(_without(marks, characters)) for name, characters in classes.items()}
        | {f"{own}blanks": F.length(rest) - F.length(marks), f"{own}beyond": F.length(F.regexp_replace(marks, "[\\x00-\\x7F]+", ""))})
    known = [size - F.length(rest), *[F.col(f"{own}{n}") for n in ("upper", "digits", "blanks", "punctuation")]]
    parts = F.array(*known, size - sum(known, F.lit(0)) - F.col(f"{own}beyond"), F.col(f"{own}beyond"))
    by_character = _let(F.transform(parts, lambda n: n / size), lambda p: F.least(
        *[_distance([p[i] for i in range(len(q))], list(q)) for q in CHARACTER_SHARES.values()]))
    common, words = counts["common"], counts["words"]
    found = F.array(*[(F.length(common) - F.length(F.replace(common, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2) / words
                      for w in COMMON_WORDS])

    def from_language(p: Column, shares: dict[str, float]) -> Column:
        found = [p[COMMON_WORDS.index(w)] for w in shares]
        return _distance([*found, F.greatest(1 - sum(found, F.lit(0.0)), F.lit(0.0))], [*shares.values(), 1 - sum(shares.values())])

    by_word = _let(found, lambda p: F.least(*[from_language(p, q) for q in WORD_SHARES.values()]))
    counted = counted.withColumn(f"{own}far", F.struct(
        F.when(size >= least_characters, by_character).alias("characters"),
        F.when(words >= least_words, by_word).alias("words")))
    far = F.col(f"{own}far")
    failed = (words < 50) | (100 * counts["repeat_words"] > 50 * words)
    far_off = F.coalesce(far["characters"] > most_character_distance, F.lit(False)) | F.coalesce(
        far["words"] > most_word_distance, F.lit(False))
    long = lambda c, name: c.cast("bigint").alias(name)
    return counted.withColumn("quality", F.struct(
        long(words, "n_words"), long(size - F.col(f"{own}blanks"), "word_chars"), long(F.col(f"{own}symbols"), "n_symbols"),
        long(counts["dup_lines"], "n_dup_lines"), long(counts["repeat_words"], "n_repeat_words"),
        failed.alias("base_failed"), (~failed & ~far_off).alias("kept"),
        far["characters"].alias("character_distance"), far["words"].alias("word_distance"),
    )).drop(f"{own}size", f"{own}rest", f"{own}counts", f"{own}marks", f"{own}blanks", f"{own}beyond", f"{own}far", *[f"{own}{n}" for n in classes])


def good_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged = with_quality(docs, **options)
    # a filter on the verdict itself would move down and compute all counts once for each mention
    return judged.withColumn("quality", F.explode(F.array("quality"))).where("quality.kept").select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, histogram distances and the verdict for every document."""
    return with_quality(documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "quality.*")
