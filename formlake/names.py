"""Event type, topic and table names that producers, dashboards and SQL users rely on."""

# Values of the event_type field.
SUBMISSION_EVENT_TYPE = "assessment_submitted"
RESPONSE_EVENT_TYPE = "response_recorded"

# Kafka topics.
SUBMISSION_TOPIC = "assessment.submissions"
RESPONSE_TOPIC = "assessment.responses"
METRICS_TOPIC = "assessment.metrics"
DEAD_LETTER_TOPIC = "assessment.deadletter"

# Lakehouse tables and views, as namespace.name.
TEMPLATES = "store.templates"
QUESTIONS = "store.questions"
SUBMISSIONS = "store.submissions"
RESPONSES = "store.responses"
BRONZE_SUBMISSIONS = "bronze.assessment_submissions_raw"
BRONZE_RESPONSES = "bronze.assessment_responses_raw"
SILVER_SUBMISSIONS = "silver.fact_assessment_submission"
SILVER_RESPONSES = "silver.fact_assessment_response"
QUESTION_SUMMARY = "gold.question_response_summary"
STAGED_RESPONSES = "gold.stg_fact_assessment_response"
OVERVIEW_MART = "gold.mart_assessment_overview"
