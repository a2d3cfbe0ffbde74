"""Star schema jobs: conformed facts, dimensions and PII tokenization."""

from pyspark.sql import DataFrame, SparkSession

from formlake.bodies import TEMPLATE_BODY
from formlake.operators import conform, dimensions, intake, linking, privacy, requests
from formlake.operators.completion import SLOT_KEY_COLUMNS
from formlake.session import run_together
from formlake.sources.datasets import Source, read_table, read_tables
from formlake.sources.lakehouse import Lakehouse

CONFORMED_SUBMISSIONS = "silver.conformed_submissions"
CONFORMED_RESPONSES = "silver.conformed_responses"
QUARANTINED_SUBMISSIONS = "quarantine.submission_events"
QUARANTINED_RESPONSES = "quarantine.response_events"
DIM_TEMPLATE = "silver.dim_template"
MERGED_DIM_TEMPLATE = "silver.dim_template_merged"
DIM_QUESTION = "silver.dim_question"
DIM_RESPONDENT = "silver.dim_respondent"
DIM_TIME = "silver.dim_time"
TOKENIZED_SUBMISSIONS = "silver.tokenized_submissions"
TOKEN_LOOKUP = "restricted.token_lookup"

# Public placeholder that provides no security. Used as the default only for a scratch lakehouse.
DEMO_SECRET = "made-up-secret-for-trial-runs"


def conform_submission_facts(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Write one typed fact per submission and quarantine invalid events."""
    lake = lake or Lakehouse.scratch(spark)
    facts, templates = read_tables(spark, source, "submission_facts", "templates")
    conformed = lake.table(CONFORMED_SUBMISSIONS)
    quarantine = lake.table(QUARANTINED_SUBMISSIONS)
    run_together(
        spark,
        lambda: conformed.replace(conform.conform_submissions(facts, templates)),
        lambda: quarantine.replace(
            conform.filter_invalid_events(facts, ["submission_id"])
        ),
    )
    return conformed.read()


def conform_response_facts(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the latest typed fact per answer and quarantine invalid events."""
    lake = lake or Lakehouse.scratch(spark)
    facts, questions = read_tables(spark, source, "response_facts", "questions")
    conformed = lake.table(CONFORMED_RESPONSES)
    quarantine = lake.table(QUARANTINED_RESPONSES)
    run_together(
        spark,
        lambda: conformed.replace(conform.conform_responses(facts, questions)),
        lambda: quarantine.replace(
            conform.filter_invalid_events(facts, SLOT_KEY_COLUMNS)
        ),
    )
    return conformed.read()


def template_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Assemble each template with its ordered questions into one nested document."""
    return dimensions.template_documents(
        *read_tables(spark, source, "templates", "questions")
    )


def dim_template(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 template dimension, with a validity interval for each version."""
    lake = lake or Lakehouse.scratch(spark)
    history = dimensions.build_template_history(read_table(spark, source, "templates"))
    return lake.table(DIM_TEMPLATE).replace(history).read()


def merge_dim_template(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Merge templates from accepted API requests into the dimension, closing superseded versions."""
    lake = lake or Lakehouse.scratch(spark)
    dimension = lake.by_hash(MERGED_DIM_TEMPLATE, ["name", "source_id"], ["name"])
    dimension.create_if_absent(
        dimensions.build_mergeable_template_history(
            read_table(spark, source, "templates")
        )
    )
    request_log = read_table(spark, source, "api_requests")
    accepted_templates = intake.extract_accepted_templates(
        requests.decide(request_log, TEMPLATE_BODY)
    )
    dimension.merge(
        dimensions.extract_template_versions(accepted_templates),
        dimensions.merge_template_versions,
    )
    return dimension.read().drop("request_id")


def dim_question(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the question dimension, with option labels and the template's name and version."""
    lake = lake or Lakehouse.scratch(spark)
    dimension = dimensions.build_question_dimension(
        *read_tables(spark, source, "questions", "templates")
    )
    return lake.table(DIM_QUESTION).replace(dimension).read()


def dim_respondent(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the respondent dimension, with first and last activity, activity counts and channel."""
    lake = lake or Lakehouse.scratch(spark)
    dimension = dimensions.build_respondent_dimension(
        read_table(spark, source, "submissions")
    )
    return lake.table(DIM_RESPONDENT).replace(dimension).read()


def dim_time(
    spark: SparkSession, source: Source, *, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the date dimension covering the date range of all submissions."""
    lake = lake or Lakehouse.scratch(spark)
    dimension = dimensions.build_date_dimension(
        read_table(spark, source, "submissions")
    )
    return lake.table(DIM_TIME).replace(dimension).read()


def link_respondent_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve respondent identities, linking ids by spelling or shared contact details."""
    return linking.resolve_respondent_identities(
        read_table(spark, source, "submissions")
    )


def tokenize_personal_data(
    spark: SparkSession,
    source: Source,
    *,
    lake: Lakehouse | None = None,
    secret: str | None = None
) -> DataFrame:
    """Write submissions with PII tokenized, and the raw values to a separate lookup table."""
    if lake and not secret:
        raise ValueError("Tokens that are kept in a lakehouse need a secret.")
    lake, secret = lake or Lakehouse.scratch(spark), secret or DEMO_SECRET
    submissions = read_table(spark, source, "submissions")
    facts = lake.table(TOKENIZED_SUBMISSIONS)
    lookup = lake.table(TOKEN_LOOKUP)
    run_together(
        spark,
        lambda: facts.replace(privacy.tokenize_submissions(submissions, secret)),
        lambda: lookup.replace(privacy.build_token_lookup(submissions, secret)),
    )
    return facts.read()
