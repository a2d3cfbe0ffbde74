"""Registry of jobs by name. Each takes a session and a source of input tables, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from formlake.plans import (
    dimensions,
    features,
    flows,
    forms,
    intake,
    marts,
    models,
    quality,
    releases,
    scoring,
)
from formlake.streaming import cleaning, edits, ingest, requests, submissions, summaries

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        intake.validate_template_requests,
        intake.validate_submission_requests,
        intake.decide_requests,
        intake.intake_templates,
        intake.intake_submissions,
        intake.intake_responses,
        intake.publish_submission_events,
        intake.publish_response_events,
        requests.stream_submission_intake,
        ingest.ingest_event_topics,
        ingest.resume_ingest,
        ingest.ingest_bronze_messages,
        ingest.ingest_silver_submissions,
        ingest.ingest_silver_responses,
        cleaning.route_dead_letters,
        cleaning.stream_drop_resent_events,
        summaries.stream_question_summary,
        summaries.stream_submission_metrics,
        summaries.merge_question_metrics,
        submissions.merge_response_events,
        submissions.stream_assemble_submissions,
        submissions.stream_scoring_events,
        submissions.stream_dim_respondent,
        edits.stream_answer_snapshot,
        edits.stream_respondent_sessions,
        flows.refresh_lakehouse,
        flows.requests_to_overview,
        flows.replay_raw_responses,
        flows.rebuild_silver_from_bronze,
        releases.publish_tested_mart,
        quality.check_question_key_not_null,
        quality.check_event_contracts,
        quality.check_storage_limits,
        quality.check_unique_keys,
        quality.find_orphan_rows,
        quality.check_answer_domain,
        quality.check_answer_constraints,
        quality.data_test_report,
        quality.reconcile_answer_counts,
        quality.repeated_submissions,
        quality.delivery_lag_report,
        quality.submission_audit_trail,
        quality.backfill_lost_events,
        forms.latest_answers,
        forms.answer_history,
        forms.form_progress,
        forms.form_drop_off,
        forms.submit_forms,
        forms.answer_sheet,
        forms.submission_completion_state,
        dimensions.conform_submission_facts,
        dimensions.conform_response_facts,
        dimensions.template_documents,
        dimensions.dim_template,
        dimensions.merge_dim_template,
        dimensions.dim_question,
        dimensions.dim_respondent,
        dimensions.dim_time,
        dimensions.link_respondent_ids,
        dimensions.tokenize_personal_data,
        marts.stage_responses,
        marts.question_overview_mart,
        marts.build_gold_question_summary,
        marts.fact_question_metric,
        marts.numeric_answer_quantiles,
        marts.respondent_reach_rollup,
        marts.submission_kpi_rollup,
        marts.answer_distribution,
        scoring.score_submissions,
        scoring.custom_scoring_hooks,
        scoring.weighted_template_scores,
        scoring.section_maturity,
        scoring.respondent_section_ranks,
        scoring.reassessment_progress,
        scoring.questionnaire_reliability,
        scoring.screen_careless_submissions,
        features.submission_velocity,
        features.question_completion_rates,
        features.multiselect_entropy,
        features.publish_lag,
        features.cohort_adoption,
        features.respondent_sessions,
        features.respondent_feature_table,
        features.answer_feature_matrix,
        features.outcome_labels,
        features.feature_view_as_of,
        features.answer_drift,
        models.predict_churn,
        models.predict_review_verdict,
        models.segment_respondents,
        models.adjusted_maturity,
        models.model_feedback,
        models.model_quality_trend,
        models.compare_model_candidates,
        models.retrain_on_feedback,
    )
}
