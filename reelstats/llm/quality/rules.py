"""Rules that reject short, repetitive and boilerplate documents, in built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import sanitize_text, with_struct_fields
from reelstats.llm.quality.expressions import bind_once, total, words_of
from reelstats.llm.quality.lines import LineLimits, remove_frequent_lines

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3


def apply_quality_rules(
    docs: DataFrame,
    limits: LineLimits = LineLimits(),
    host: str = "source",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the columns of :func:`with_text_measures` and :func:`remove_frequent_lines`.

    ``kept`` is true for a document that neither fails on its own text nor is depleted by losing
    its host's frequent lines. Null and empty texts are not kept; repeated rows share a verdict.
    """
    cleaned = remove_frequent_lines(
        with_text_measures(docs, text), limits, host, key, text
    )
    # Not an AND: a filter on that would be split and pushed down, and measure each text again.
    return cleaned.withColumn("kept", ~F.greatest("base_failed", "depleted"))


def with_text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what each text shows on its own; all are zero for a null or empty text.

    ``n_words`` counts runs between ASCII white space, ``word_chars`` their code points and
    ``n_symbols`` the characters ``#*$%&|<>``. ``n_dup_lines`` counts lines that have a word and
    equal an earlier line. ``n_repeat_words`` counts words inside any three-word window that occurs
    more than once. ``base_failed`` marks texts under 50 words, or with over half of them repeated.
    The work per text is that of sorting its words. Columns of the same names are replaced.
    """
    content = sanitize_text(text)
    lines = F.filter(
        F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )

    def measures(words: Column) -> Column:
        figures = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(F.regexp_replace(content, "[^#*$%&|<>]+", "")),
            "n_dup_lines": bind_once(
                lines, lambda each: F.size(each) - F.size(F.array_distinct(each))
            ),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
        }
        return F.struct(
            *(figure.cast("long").alias(name) for name, figure in figures.items())
        )

    too_short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    measured = with_struct_fields(docs, bind_once(words_of(content), measures))
    return measured.withColumn("base_failed", too_short | repetitive)


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Sort the windows to bring equal ones together, then measure what their places cover."""

    def window(word: Column, start: Column) -> Column:
        following = (words[start + ahead] for ahead in range(1, WINDOW_WORDS))
        return F.struct(
            F.concat_ws(" ", word, *following).alias("words"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (item["words"] == before["words"]) | (
                item["words"] == after["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def own_words(start: Column, place: Column) -> Column:
            return F.least(F.get(starts, place + 1) - start, F.lit(WINDOW_WORDS))

        return total(F.transform(starts, own_words))

    firsts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
    return bind_once(
        bind_once(F.sort_array(F.transform(firsts, window)), repeated_starts), covered
    )
