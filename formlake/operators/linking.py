"""Identity resolution: group free-text respondent ids that share a normalized id or contact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lower, posexplode, trim

from formlake.functions.answers import contact
from formlake.operators.components import connected_components


def resolve_respondent_identities(submissions: DataFrame) -> DataFrame:
    """Return each respondent id with its group's smallest id (``canonical_id``) and ``group_size``."""
    components = connected_components(_build_identity_edges(submissions))
    sizes = components.groupBy(col("root").alias("canonical_id")).count()
    return (
        submissions.select("respondent_id")
        .distinct()
        .join(components, expr("respondent_id = node"), "left")
        .selectExpr("respondent_id", "coalesce(root, respondent_id) AS canonical_id")
        .join(sizes, "canonical_id", "left")
        .selectExpr(
            "respondent_id", "canonical_id", "zeroifnull(count) + 1 AS group_size"
        )
    )


def _build_identity_edges(submissions: DataFrame) -> DataFrame:
    """Link each id to the smallest id with the same match key.

    This builds a star graph per match key and avoids generating all pairs.
    """

    def normalize(text: Column | str) -> Column:
        return lower(trim(text))

    match_keys = array(normalize("respondent_id"), normalize(contact()))
    respondent_keys = (
        submissions.select(
            "respondent_id", posexplode(match_keys).alias("kind", "trait")
        )
        .filter("trait != ''")
        .distinct()
    )
    shared_keys = (
        respondent_keys.groupBy("kind", "trait")
        .agg(F.min("respondent_id").alias("low"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        respondent_keys.join(shared_keys, ["kind", "trait"])
        .selectExpr("respondent_id AS high", "low")
        .filter("high IS DISTINCT FROM low")
    )
