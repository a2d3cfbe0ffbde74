"""Pseudonymize submission facts by replacing PII with keyed tokens.

A token is an HMAC of the value under a key derived from the secret and the column name. It is
deterministic across runs, and it can't be computed from a guessed value without the secret.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, explode, isnotnull, lit

from formlake.functions.answers import contact
from formlake.functions.keys import hmac_token
from formlake.operators.joins import union_all

PII_COLUMNS = ("respondent_id", "contact")


def tokenize_submissions(submissions: DataFrame, secret: str) -> DataFrame:
    """Replace each submission's respondent ID and contact with tokens, and drop its metadata."""
    return submissions.withColumn("contact", contact()).select(
        "submission_id",
        "template_id",
        "submitted_at",
        "channel",
        hmac_token("respondent_id", secret, "respondent_id").alias("respondent_token"),
        isnotnull("contact").alias("has_contact"),
        hmac_token("contact", secret, "contact").alias("contact_token"),
    )


def build_token_lookup(submissions: DataFrame, secret: str) -> DataFrame:
    """Build the token lookup table, with one row per PII column and distinct non-null raw value."""
    pii_df = submissions.withColumn("contact", contact())

    def build_column_lookup(column: str) -> DataFrame:
        raw_values = pii_df.select(
            explode(array_compact(array(column))).alias("raw_value")
        )
        return raw_values.distinct().select(
            lit(column).alias("column_name"),
            hmac_token("raw_value", secret, column).alias("token"),
            "raw_value",
        )

    return union_all(map(build_column_lookup, PII_COLUMNS))
