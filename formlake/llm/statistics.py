"""Document-level text statistics for quality filtering in any whitespace-delimited language."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    explode,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
)

from formlake.llm.frames import text_or_empty


def with_statistics(docs: DataFrame) -> DataFrame:
    """Return each input row as a ``row`` struct, with a ``statistics`` struct computed from its ``text``.

    Ratios with a zero denominator are 0, so every statistic is finite, even for null and empty texts.
    """
    texts = docs.select(struct("*").alias("row"), text_or_empty())
    tokenized = texts.withColumns(
        {
            "words": array_remove(split("text", r"\s+"), ""),
            "lines": array_remove(split("text", "\n"), ""),
        }
    )
    # Exploding a one-element array stops the optimiser from inlining these expressions into every downstream rule.
    return tokenized.select("row", explode(array(_statistics())).alias("statistics"))


def _statistics() -> Column:
    n_chars = length("text")
    n_words = size("words")
    n_lines = size("lines")

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    metrics = {
        "words": n_words.cast("double"),
        "chars_per_word": ratio(n_chars, n_words),
        "words_per_line": ratio(n_words, n_lines),
        "capital_share": ratio(count_matches(r"\p{Lu}"), n_chars),
        "digit_share": ratio(count_matches(r"\p{N}"), n_chars),
        "symbol_share": ratio(count_matches(r"[\p{S}#%&*@_\\{}\[\]]"), n_chars),
        "exclamations_per_word": ratio(count_matches("[!?…]"), n_words),
        "stops_per_word": ratio(count_matches("[.,;:]"), n_words),
        "repeated_word_share": ratio(n_words - size(array_distinct("words")), n_words),
        "repeated_line_share": ratio(n_lines - size(array_distinct("lines")), n_lines),
    }
    return struct(*(metric.alias(name) for name, metric in metrics.items()))
