"""Sample a corpus to match several target marginal distributions, using iterative proportional fitting.

Tokens are summed per *cell*, a combination of margin values such as source, language and topic.
Raking rescales the cells to each margin in turn until all are met (Deming and Stephan, 1940).
A cell's weight, capped at 1, is the sampling probability of its documents. Cells stay in a
DataFrame throughout, so their number is not limited, and only built-in Spark SQL functions are used.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    col,
    create_map,
    expr,
    greatest,
    least,
    lit,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from formlake.llm.frames import tokenize_words, text_or_empty, deterministic_uniform
from formlake.session import configure, materialize

# Keywords for topic classification. Not needed if the corpus already has topic labels.
TOPIC_KEYWORDS = {
    "business": ("market", "company", "revenue", "profit", "investors", "customers"),
    "computing": ("software", "server", "database", "compiler", "password", "token"),
    "health": ("patient", "disease", "therapy", "symptoms", "clinical", "vaccine"),
    "law": ("license", "licensed", "copyright", "court", "statute", "liability"),
    "science": (
        "experiment",
        "theorem",
        "molecule",
        "hypothesis",
        "species",
        "quantum",
    ),
    "sport": ("league", "tournament", "coach", "championship", "goalkeeper", "olympic"),
}


@dataclass(frozen=True)
class MarginalTarget:
    """The target token distribution over the values of one column.

    ``weights`` are relative, and unlisted values get 0. If omitted, each value is weighted by its
    token count to the power ``exponent``: 1 preserves the distribution, 0 makes it uniform.
    """

    column: str
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if any(weight < 0 for weight in (self.weights or {}).values()):
            raise ValueError(f"The weights of {self.column} can't be negative.")

    def wanted(self, value: Column, token_count: Column) -> Column:
        """Return the target weight for a value with the given token count, or 0 if it has no tokens."""
        if self.weights is None:
            weight = F.pow(token_count, self.exponent)
        else:
            pairs = (
                (lit(str(name)), lit(float(weight)))
                for name, weight in self.weights.items()
            )
            weight = try_element_at(create_map(*chain(*pairs)), value.cast("string"))
        return zeroifnull(when(token_count > 0, weight))


def with_topic_and_tokens(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add ``n_tokens``, the word count of ``text``, and the ``topic`` with the most matching keywords.

    Ties go to the topic that sorts first. Null texts and texts without keywords are labelled "general".
    Existing columns with either name are replaced.
    """
    docs = docs.drop("topic", "n_tokens")
    tokenized = docs.select(
        struct("*").alias("row"), tokenize_words(text_or_empty()).alias("words")
    )
    matches = array_intersect("words", lit(sorted(set(chain(*keywords.values())))))
    tokenized = tokenized.select(
        "row", size("words").cast("long").alias("n_tokens"), matches.alias("found")
    )
    topic_ranks = (
        struct(
            (-size(array_intersect("found", lit(list(words))))).alias("rank"),
            lit(name).alias("name"),
        )
        for name, words in keywords.items()
    )
    topic = when(size("found") > 0, array_min(array(*topic_ranks))["name"]).otherwise(
        "general"
    )
    return tokenized.select("row.*", topic.alias("topic"), "n_tokens")


def rake(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    share: float,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> DataFrame:
    """Return ``tokens`` and the sampling ``probability`` for each ``cell`` of the margin columns.

    In expectation, the sample contains ``share`` of all ``n_tokens`` and meets every margin. Iteration
    stops when no cell's probability has a relative change above ``tolerance``, or with a warning
    after ``max_iterations``. A value with too few tokens for its target is included in full, which
    makes the sample smaller. If margins conflict, the last one takes precedence.

    Null is treated as a regular value, a null or negative ``n_tokens`` counts as 0, and rows are
    not deduplicated. Empty input returns no cells.
    """
    if not margins or not 0 < share <= 1:
        raise ValueError("Give at least one margin, and a share in (0, 1].")
    configure(docs.sparkSession)
    token_count = F.sum(greatest("n_tokens", lit(0))).alias("tokens")
    cells = materialize(docs.groupBy(_cell_key(margins)).agg(token_count)).withColumn(
        "weight", lit(share)
    )
    margin_scales = _tokens_per_unit(cells, margins, share)
    for _ in range(max_iterations):
        cells = cells.withColumn("before", _sampling_probability())
        for margin, tokens_per_unit in zip(margins, margin_scales):
            cells = _fit_margin(cells, margin, tokens_per_unit)
        cells = materialize(cells)
        if (
            cells.filter(
                F.abs(_sampling_probability() - col("before"))
                > tolerance * col("before")
            ).count()
            == 0
        ):
            break
    else:
        warnings.warn(
            f"Raking hasn't settled after {max_iterations} sweeps; the margins may conflict.",
            stacklevel=2,
        )
    return cells.select("cell", "tokens", _sampling_probability().alias("probability"))


def _cell_key(margins: Sequence[MarginalTarget]) -> Column:
    return struct(*(margin.column for margin in margins)).alias("cell")


def _margin_key(margin: MarginalTarget) -> Column:
    """Return a cell's value for one margin, wrapped in a struct as a null-safe join key."""
    return struct(col("cell")[margin.column].alias("name")).alias("value")


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _margin_totals(cells: DataFrame, margin: MarginalTarget) -> DataFrame:
    totals = cells.groupBy(_margin_key(margin)).agg(
        F.sum("tokens").alias("available"),
        F.sum(col("tokens") * _sampling_probability()).alias("drawn"),
    )
    return totals.withColumn(
        "wanted", margin.wanted(col("value.name"), col("available"))
    )


def _tokens_per_unit(
    cells: DataFrame, margins: Sequence[MarginalTarget], share: float
) -> list[float]:
    """Return the number of tokens per unit of target weight for each margin."""
    per_unit = zeroifnull(try_divide(share * F.sum("available"), F.sum("wanted")))
    return [
        _margin_totals(cells, margin).agg(per_unit).first()[0] for margin in margins
    ]


def _fit_margin(
    cells: DataFrame, margin: MarginalTarget, tokens_per_unit: float
) -> DataFrame:
    factor = zeroifnull(
        try_divide(least(col("wanted") * tokens_per_unit, "available"), "drawn")
    )
    factors = _margin_totals(cells, margin).select("value", factor.alias("factor"))
    with_factors = cells.select("*", _margin_key(margin)).join(factors, "value")
    return with_factors.withColumn("weight", expr("weight * factor")).drop(
        "value", "factor"
    )


def mix_documents(
    docs: DataFrame,
    margins: Sequence[MarginalTarget],
    share: float,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Sample each document with its cell's ``probability`` from ``rake``, and add that column.

    Sampling is deterministic in ``seed`` and ``key``, so task retries and reruns select the same rows.
    Rows with equal keys, including nulls, share one random value. All columns are preserved except
    an existing ``probability``. Input that is empty or has no tokens returns an empty result.
    """
    cells = materialize(rake(docs, margins, share).drop("tokens"))
    keyed_docs = docs.drop("probability").select(
        struct("*").alias("row"),
        _cell_key(margins),
        deterministic_uniform(key, seed).alias("draw"),
    )
    return (
        keyed_docs.join(cells, "cell")
        .filter("draw < probability")
        .select("row.*", "probability")
    )
