"""Quality rules that clean a text line by line before judging it.

Each line is held against rules on punctuation, navigation, repetition and
boilerplate. Lines that fail are removed, and a document is rejected when it
loses too much of its text that way, or fails the base rules on its length and
on repeated passages. Everything is built-in expressions: no Python runs on the
executors, and no step needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import SPACE_CHARS, table

MIN_WORDS = 10
WINDOW = 5  # words in a passage that may repeat
MAX_REPEATED_PERCENT = 20
MAX_LOST_PERCENT = 50
LONG_LINE = 100  # words, from which on running text may repeat most of its words
PHRASE_SHARE = 6  # a boilerplate phrase counts in lines of up to so many times its length

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Phrases that mark a line as legal or site boilerplate, whatever the text is about.
BOILERPLATE = ("all rights reserved", "licensed under", "released under the", "terms of use",
               "privacy policy", "cookie policy", "accept cookies", "enable javascript", "lorem ipsum")


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; none for an empty text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE_CHARS}]+"))


def occurrences(text: Column, char: str) -> Column:
    """How often one character stands in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def symbol_count(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))


def passages_repeat(words: Column) -> Column:
    """Whether over half of the passages of ``WINDOW`` words repeat an earlier one."""
    n = F.size(words) - (WINDOW - 1)
    passages = F.transform(F.sequence(F.lit(1), n), lambda at: F.xxhash64(F.slice(words, at, WINDOW)))
    return 2 * F.size(F.array_distinct(passages)) < n


def line_fails(line: Column) -> Column:
    """Whether a line is anything but running text.

    * punctuation: over a tenth of its characters are symbols, or over a third
      of its words are exclamations;
    * navigation: a bar for every four words or fewer, three bars at least;
    * repetition: ten words or more, of which under a third are distinct. Running
      text also gets there when it is long, so in long lines over half of the
      passages must repeat an earlier one as well;
    * boilerplate: known phrases make up a sixth of it or more.
    """

    def fails(held: Column) -> Column:
        words, lower = held["words"], held["lower"]
        bars, n = occurrences(line, "|"), F.size(words)
        phrase = lower.contains(BOILERPLATE[0])
        for text in BOILERPLATE[1:]:
            phrase = phrase | lower.contains(text)
        phrase_chars = F.length(lower) - F.length(F.regexp_replace(lower, "|".join(BOILERPLATE), ""))
        return ((10 * symbol_count(line) > F.length(line))
                | ((occurrences(line, "!") >= 3) & (3 * occurrences(line, "!") > n))
                | ((bars >= 3) & (4 * bars >= n))
                | ((n >= 10) & (3 * F.size(F.array_distinct(words)) < n) & ((n <= LONG_LINE) | passages_repeat(words)))
                | (phrase & (PHRASE_SHARE * phrase_chars >= F.length(line))))

    # an array of one entry, so that the words are split once and not for every rule
    held = F.array(F.struct(words_of(line).alias("words"), F.lower(line).alias("lower")))
    return F.get(F.transform(held, fails), F.lit(0))


def repeated_words(windows: Column) -> Column:
    """Words that lie in a window found twice or more.

    Windows are sorted by hash, so equal ones are neighbours. The positions of
    these, sorted again, give the words covered, each counted once.
    """
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = F.filter(
        F.transform(F.arrays_zip(ordered.alias("x"), F.slice(ordered, 2, F.size(windows)).alias("next"),
                                 F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), ordered).alias("last")),
                    lambda z: F.when((z["x"]["h"] == z["next"]["h"]) | (z["x"]["h"] == z["last"]["h"]), z["x"]["i"])),
        lambda i: i.isNotNull())
    at = F.sort_array(same)
    gaps = F.zip_with(at, F.slice(at, 2, F.size(windows)),
                      lambda here, following: F.least(F.lit(WINDOW), F.coalesce(following - here, F.lit(WINDOW))))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def quality_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``measures`` and ``clean_text``; a null text has no words.

    ``measures`` is a struct of ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``, all of the
    text as it came. ``clean_text`` is the text without its failing lines,
    null if the text fails the base rules.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long = "long"
    words = docs.select(F.struct("*").alias("doc"), text.alias("text"), words_of(text).alias("words"))
    hashed = words.select("doc", "text", "words", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    windows = hashed.select("doc", "text", "words", "hashes", F.when(
        F.size("hashes") >= WINDOW, F.transform(
            F.slice("hashes", F.lit(1), F.size("hashes") - (WINDOW - 1)),
            lambda h, i: F.xxhash64(h, *[F.get(F.col("hashes"), i + k) for k in range(1, WINDOW)]))
    ).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    def filled(line: Column) -> Column:
        return F.btrim(line, F.lit(SPACES)) != ""

    def chars(lines: str) -> Column:
        return F.aggregate(lines, F.lit(0), lambda total, line: total + F.length(line))

    counted = windows.select(
        "doc", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        symbol_count(F.col("text")).alias("n_symbols"),
        F.split("text", "\n").alias("all_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
               repeated_words(F.col("windows"))).otherwise(0).alias("n_repeat_words"))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words").cast(long) > MAX_REPEATED_PERCENT * F.col("n_words").cast(long)))
    counted = counted.select("*", F.filter("all_lines", filled).alias("lines"), F.when(
        ~base_failed, F.filter("all_lines", lambda line: ~(filled(line) & line_fails(line)))).alias("good_lines"))
    lost = chars("all_lines") - chars("good_lines")
    # Exploding one entry keeps filters on the measures above this step. Pushed
    # below it, they would work out the hashes anew for every window.
    return counted.select("doc.*", F.explode(F.array(F.struct(
        F.col("n_words").cast(long).alias("n_words"), F.col("word_chars").cast(long).alias("word_chars"),
        F.col("n_symbols").cast(long).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast(long).alias("n_dup_lines"),
        F.col("n_repeat_words").cast(long).alias("n_repeat_words"), base_failed.alias("base_failed"),
        F.when(base_failed, False).otherwise(100 * lost <= MAX_LOST_PERCENT * chars("lines")).alias("kept")))).alias("measures"),
        F.array_join("good_lines", "\n").alias("clean_text"))


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns; ``text`` is without its failing lines."""
    judged = quality_measures(docs.select(F.struct("*").alias("row"), "text")).where("measures.kept")
    return judged.select(*[F.col("clean_text").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_measures(docs).select("doc_id", "measures.*")
