"""Champion/challenger feedback loop for the churn model: monitoring, retraining and promotion.

Each check covers the served predictions from the latest fully labelled period. The champion is
evaluated on those rows, using the served scores until a retrained model has been promoted. A
challenger is trained only on outcomes known before that period and evaluated on the same rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
    unix_micros,
)

from formlake.functions.times import to_microseconds, start_of_day, utc_day
from formlake.ml import churn
from formlake.ml.classifiers import generate_model_version
from formlake.operators.answers import population_stability_index
from formlake.operators.evaluation import judged_predictions, evaluate_scores
from formlake.operators.features import CHURN_HORIZON
from formlake.session import truncate_lineage, run_together

PERIOD = churn.CUTOFF_SPACING
SERVED = "served"


@dataclass(frozen=True)
class ModelMetrics:
    """A model's evaluation metrics for one period. Undefined metrics are None."""

    predictions: int = 0
    auc: float | None = None
    brier: float | None = None


@dataclass(frozen=True)
class RetrainingPolicy:
    """Thresholds for triggering retraining and promoting a challenger."""

    min_predictions: int = 20
    min_auc: float = 0.8
    max_auc_drop: float = 0.02
    max_rating_psi: float = 0.1
    min_brier_gain: float = 0.002

    def retrain_reason(
        self, current: ModelMetrics, previous: ModelMetrics, psi: float | None
    ) -> str | None:
        """Return the reason to retrain, or None if there is none or the data is insufficient."""
        if current.auc is None or current.predictions < self.min_predictions:
            return None
        if current.auc < self.min_auc:
            return "low_quality"
        if previous.auc is not None and current.auc < previous.auc - self.max_auc_drop:
            return "quality_fell"
        if psi is not None and psi > self.max_rating_psi:
            return "answer_drift"
        return None

    def prefers(self, challenger: ModelMetrics, champion: ModelMetrics) -> bool:
        """Return whether the challenger improves the Brier score by the required margin without lowering AUC."""
        return (
            challenger.brier <= champion.brier - self.min_brier_gain
            and challenger.auc >= champion.auc
        )


@dataclass(frozen=True)
class EvaluatedModel:
    """A model and its metrics from one check. ``model`` is None for the served scores."""

    version: str
    model: PipelineModel | None
    quality: ModelMetrics


@dataclass(frozen=True)
class CheckResult:
    """The metrics and the retraining and promotion decisions from one check."""

    day: date
    rating_psi: float | None
    champion: EvaluatedModel
    retrain_reason: str | None
    challenger: EvaluatedModel | None
    promoted: bool

    @property
    def winner(self) -> EvaluatedModel:
        """The model to serve after this check."""
        return self.challenger if self.promoted else self.champion

    def record(self) -> dict:
        """Return the result as a row matching ``CHECK_SCHEMA``."""
        challenger = self.challenger or EvaluatedModel(None, None, ModelMetrics())
        return {
            "checked_on": self.day.isoformat(),
            "judged_predictions": self.champion.quality.predictions,
            "rating_psi": self.rating_psi,
            "champion": self.champion.version,
            "champion_auc": self.champion.quality.auc,
            "champion_brier": self.champion.quality.brier,
            "retrain_reason": self.retrain_reason,
            "challenger": challenger.version,
            "challenger_auc": challenger.quality.auc,
            "challenger_brier": challenger.quality.brier,
            "promoted": self.promoted,
        }


CHECK_SCHEMA = """checked_on date, judged_predictions bigint, rating_psi double,
    champion string, champion_auc double, champion_brier double, retrain_reason string,
    challenger string, challenger_auc double, challenger_brier double, promoted boolean"""


def rating_drift(ratings: DataFrame, check_dates: Sequence[date]) -> DataFrame:
    """Compute the population stability index (PSI) of section ratings per ``checked_on`` date.

    The period before each date is compared with the preceding period as its baseline.
    """
    age_days = datediff("checked_on", "day")
    buckets = (
        ratings.groupBy(utc_day("submitted_at").alias("day"), "section_key", "rating")
        .count()
        .withColumn("checked_on", explode(lit(list(check_dates))))
        .filter(age_days.between(1, 2 * PERIOD.days))
        .withColumn("is_current", age_days <= PERIOD.days)
        .groupBy("checked_on", "section_key", "rating")
        .agg(
            expr("sum(if(is_current, 0, count)) AS baseline"),
            expr("sum(if(is_current, count, 0)) AS current"),
        )
    )
    return population_stability_index(buckets, ("checked_on",))


def with_check_day(predictions: DataFrame, end_date: date) -> DataFrame:
    """Add ``checked_on``: the earliest date with a known outcome, in whole periods back from ``end_date``."""
    lead_micros = unix_micros(start_of_day(end_date - CHURN_HORIZON)) - unix_micros(
        "predicted_at"
    )
    periods = call_function("div", lead_micros, lit(to_microseconds(PERIOD)))
    return predictions.withColumn(
        "checked_on", date_sub(lit(end_date), (periods * PERIOD.days).cast("int"))
    )


class FeedbackLoop:
    """Runs a model check on ``end_date`` and one for each earlier period with served predictions.

    Each prediction with a known outcome is evaluated in exactly one check. Features and labels are
    computed once for all checks. Each challenger is trained on ``num_cutoffs`` cutoff dates.
    """

    def __init__(
        self,
        predictions: DataFrame,
        submissions: DataFrame,
        ratings: DataFrame,
        end_date: date,
        num_cutoffs: int,
    ):
        labelled = (
            with_check_day(
                judged_predictions(predictions, submissions, as_of=end_date), end_date
            )
            .filter("churned IS NOT NULL")
            .withColumn("as_of", utc_day("predicted_at"))
        )
        features = churn.examples(submissions, labelled).drop("churned")
        self._judged = truncate_lineage(
            labelled.join(features, ["respondent_id", "as_of"])
        )
        self._days = sorted(
            {end_date, *self._judged.agg(collect_set("checked_on")).first()[0]}
        )
        self._cutoffs = {
            day: churn.training_cutoffs(_period_start(day), num_cutoffs)
            for day in self._days
        }
        snapshots = churn.respondents_at(
            submissions, [*self._days, *chain(*self._cutoffs.values())]
        )
        self._examples, self._drift = run_together(
            predictions.sparkSession,
            lambda: truncate_lineage(churn.examples(submissions, snapshots)),
            lambda: dict(
                rating_drift(ratings, self._days).select("checked_on", "psi").collect()
            ),
        )

    def checks(self, policy: RetrainingPolicy) -> Iterator[CheckResult]:
        """Run the checks in date order, using each check's winner as the next champion."""
        serving = EvaluatedModel(SERVED, None, ModelMetrics())
        for day in self._days:
            champion = EvaluatedModel(
                serving.version, serving.model, self._judge(serving.model, day)
            )
            psi = self._drift.get(day)
            reason = policy.retrain_reason(champion.quality, serving.quality, psi)
            challenger = self._challenger(day) if reason else None
            promoted = challenger is not None and policy.prefers(
                challenger.quality, champion.quality
            )
            check = CheckResult(day, psi, champion, reason, challenger, promoted)
            serving = check.winner
            yield check

    def rescore(self, check: CheckResult) -> DataFrame:
        """Score all respondents known on the check date with the active retrained model."""
        examples = self._examples.filter(col("as_of") == check.day)
        return churn.score(check.winner.model, examples).select(
            "respondent_id",
            "churn_probability",
            lit(check.winner.version).alias("model_version"),
            "as_of",
        )

    def _challenger(self, day: date) -> EvaluatedModel | None:
        """Train and evaluate a challenger, or return None if there is no training data yet."""
        if self._examples.filter(col("as_of").isin(*self._cutoffs[day])).isEmpty():
            return None
        model = churn.train(self._examples, self._cutoffs[day])
        return EvaluatedModel(
            generate_model_version("churn", _period_start(day)),
            model,
            self._judge(model, day),
        )

    def _judge(self, model: PipelineModel | None, day: date) -> ModelMetrics:
        predictions = self._judged.filter(col("checked_on") == day)
        if model:
            predictions = churn.score(model, predictions).withColumn(
                "churn_score", col("churn_probability")
            )
        metrics = evaluate_scores(predictions, ["checked_on"], "churn_score", "churned")
        rows = metrics.select("predictions", "auc", "brier").collect()
        return ModelMetrics(*rows[0]) if rows else ModelMetrics()


def _period_start(day: date) -> date:
    """Return the start of the latest period that is fully labelled as of ``day``."""
    return day - CHURN_HORIZON - PERIOD
