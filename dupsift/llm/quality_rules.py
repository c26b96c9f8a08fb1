"""Line-first quality rules.

Every line is judged on its own: symbol-stuffed or shouted lines, menu lines
and boilerplate notices are removed. A document is then rejected when it has
lost too much of its text, or when the whole text fails the base limits
(too few words, or mostly repeated three-word windows).

Everything is computed inside the row that holds the text: no shuffle, no
Python, and a very long document costs n log n in its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupsift.llm.expressions import WHITE_SPACE, bind, count_of, without, word_array

SYMBOLS = "#*$%&|<>"
# Marks that prose uses sparingly; a line with one in ten characters of these is not prose.
LOUD_MARKS = SYMBOLS + "{}[]\\^~=_!?"
MENU_SEPARATORS = "|»›•·"
# Notices of pages and licences. A line is one when these make up a thirtieth of it or more; in longer lines they are mentions.
NOTICES = (
    "all rights reserved|licensed under|creative commons|copyright|©( ?[0-9]{4})?|cookie|javascript"
    "|terms of (use|service)|privacy policy|click here|sign (in|up)|log ?in|subscribe"
)
NOTICE_SHARE = 30

WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST_PERCENT = 40

ADDED = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "lost_chars", "clean_text", "base_failed", "kept",
)


def _covered(starts: Column) -> Column:
    """Words under the windows that begin at the ascending positions ``starts``."""
    steps = F.transform(
        starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)))
    )
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _repeated_starts(hashes: Column) -> Column:
    """Positions whose value occurs at least twice, ascending: equal values are neighbours once sorted."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def pick(rows: Column) -> Column:
        twin = lambda x, j: F.coalesce(F.get(rows, j)["h"] == x["h"], F.lit(False))
        found = F.transform(rows, lambda x, j: F.when(twin(x, j - 1) | twin(x, j + 1), x["i"]))
        return F.sort_array(F.filter(found, lambda i: i.isNotNull()))

    return bind(ordered, pick)


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows found twice or more in the text, first ones included.

    Windows are compared by a 64-bit hash. ``words`` must be a bound value.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        1,
        F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)),
    )
    return bind(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            bind(_repeated_starts(h), _covered)
        ),
    )


def line_passes(line: Column) -> Column:
    """Punctuation, navigation and boilerplate rules for one line; blank lines pass."""
    loud = count_of(line, LOUD_MARKS) * 10 > F.length(line)
    separators = count_of(line, MENU_SEPARATORS)
    menu = (separators >= 3) & (separators * 30 >= F.length(line))
    told = F.length(line) - F.length(F.regexp_replace(F.lower(line), NOTICES, ""))
    notice = (told > 0) & (told * NOTICE_SHARE >= F.length(line))
    return ~(loud | menu | notice)


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE)) != ""


def _measures(text: Column) -> Column:
    def of_lines(lines: Column) -> Column:
        worded = F.filter(lines, _has_word)
        return F.struct(
            bind(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("bigint").alias("n_dup_lines"),
            F.array_join(F.filter(lines, line_passes), "\n").alias("clean_text"),
        )

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("bigint").alias("n"), repeated_words(words).cast("bigint").alias("repeated"))

    def of_parts(t: Column) -> Column:
        return F.struct(bind(word_array(t), of_words).alias("w"), bind(F.split(t, "\n"), of_lines).alias("l"))

    word_chars = lambda t: F.length(F.translate(t, WHITE_SPACE, "")).cast("bigint")

    def row(t: Column) -> Column:
        return bind(
            of_parts(t),
            lambda p: F.struct(
                p["w"]["n"].alias("n_words"),
                word_chars(t).alias("word_chars"),
                count_of(t, SYMBOLS).cast("bigint").alias("n_symbols"),
                p["l"]["n_dup_lines"].alias("n_dup_lines"),
                p["w"]["repeated"].alias("n_repeat_words"),
                (word_chars(t) - word_chars(p["l"]["clean_text"])).alias("lost_chars"),
                p["l"]["clean_text"].alias("clean_text"),
            ),
        )

    return F.transform(F.array(F.coalesce(text, F.lit(""))), row)


def apply_quality_rules(docs: DataFrame, text_col: str = "text", max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """Every document with its measures, its cleaned text and the verdict ``kept``.

    Adds the columns named in ``ADDED``; input columns of those names are
    replaced. Null and empty texts have no words and fail. Repeated rows are
    judged alike, each on its own. ``lost_chars`` counts non-space characters
    of removed lines; a document is kept when they are at most
    ``max_lost_percent`` of its non-space characters and ``base_failed`` is false.
    """
    # inline() computes the measures once and hands them on as plain columns.
    measured = without(docs, *ADDED).select("*", F.inline(_measures(F.col(f"`{text_col}`"))))
    few = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return measured.withColumn("base_failed", few | repetitive).withColumn(
        "kept", ~F.col("base_failed") & (100 * F.col("lost_chars") <= max_lost_percent * F.col("word_chars"))
    )
