"""Weekly monitoring of the serving model, with retraining and promotion when it degrades.

The baseline is the serving model's lowest MAE since its last holdout evaluation. When a week's MAE
exceeds the baseline by more than a tolerance, the week's last days are held out, and a candidate is
trained on all earlier data and registered. Both models are then evaluated on the holdout, which
neither was trained on, and the better one serves from the following week.
"""

import datetime
import itertools
import logging
from dataclasses import asdict, dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.forecasting.errors import mean_absolute_error
from shelfcast.forecasting.features import materialize_by_week
from shelfcast.forecasting.model_store import SavedModel, load_model, save_model
from shelfcast.forecasting.models import DemandModel, fit_forest
from shelfcast.forecasting.splits import get_first_test_date, collect_sorted_dates
from shelfcast.functions.dates import date_literal
from shelfcast.settings import DEFAULT_MODEL, ModelSettings
from shelfcast.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

# Fraction by which a week's MAE may exceed the expected MAE without triggering retraining.
ERROR_TOLERANCE = 0.1

_CHECK_SCHEMA = (
    "week_start date, action string, monitored_mae double, candidate_version int, "
    "candidate_mae double, incumbent_mae double, serving_version int, expected_mae double"
)


@dataclass(frozen=True)
class WeeklyCheck:
    """Metrics and promotion decision recorded at the end of one week.

    ``action`` is ``waiting`` (too little data for a first model), ``kept`` (no degradation), or a
    candidate's outcome, ``promoted`` or ``rejected``. The last two fields apply from the next week.
    """

    week_start: datetime.date
    action: str
    monitored_mae: float | None = None
    candidate_version: int | None = None
    candidate_mae: float | None = None
    incumbent_mae: float | None = None
    serving_version: int | None = None
    expected_mae: float | None = None


class ModelRegistry:
    """Versioned models under ``path``, with a log of weekly checks that tracks the serving version.

    A model is registered only once the check that references it is logged, so a run interrupted
    between saving and logging leaves the registry unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._log = VersionedTable(spark, f"{path}/checks", _CHECK_SCHEMA)
        self._checks = [WeeklyCheck(*row) for row in self.checks().collect()]
        self._loaded: dict[int, SavedModel] = {}

    def checks(self) -> DataFrame:
        """Return the check log: one row per week, with the fields of `WeeklyCheck`."""
        return self._log.read().orderBy("week_start")

    @property
    def last_check(self) -> WeeklyCheck | None:
        return self._checks[-1] if self._checks else None

    def model(self, version: int) -> SavedModel:
        if version not in self._loaded:
            self._loaded[version] = load_model(self._spark, self.model_path(version))
        return self._loaded[version]

    def model_path(self, version: int) -> str:
        return f"{self._path}/models/v{version}"

    def add_model(self, saved_model: SavedModel) -> int:
        """Save the model under the next available version and return that version."""
        version = 1 + sum(check.candidate_version is not None for check in self._checks)
        save_model(self._spark, saved_model, self.model_path(version))
        self._loaded[version] = saved_model
        return version

    def record(self, check: WeeklyCheck) -> None:
        values = asdict(check) | {"week_start": date_literal(check.week_start)}
        single_row = self._spark.range(1, numPartitions=1)
        self._log.upsert(
            single_row.withColumns(
                {name: F.lit(value) for name, value in values.items()}
            )
        )
        self._checks.append(check)
        logger.info("week of %s: %s", check.week_start, check.action)


def run_promotion_job(
    features: DataFrame,
    registry_path: str,
    settings: ModelSettings = DEFAULT_MODEL,
    tolerance: float = ERROR_TOLERANCE,
) -> DataFrame:
    """Evaluate each week of lag features after the registry's last check, and return the log.

    Each week is checked only once, so schedule the job after all of its files have arrived.
    Previously checked weeks are materialized again only if a candidate has to be trained.
    """
    registry = ModelRegistry(features.sparkSession, registry_path)
    is_new = F.lit(True)
    if registry.last_check:
        is_new = F.col("date") >= F.date_add(
            date_literal(registry.last_check.week_start), 7
        )
    new_weeks = materialize_by_week(features.filter(is_new))
    get_all_weeks = cache(
        lambda: materialize_by_week(features.filter(~is_new)).unionByName(new_weeks)
    )

    for week_start, week_dates in itertools.groupby(
        collect_sorted_dates(new_weeks), _get_week_start
    ):
        check = _evaluate_serving_model(
            _filter_to_week(new_weeks, week_start), week_start, registry
        )
        if check.action == "waiting" or check.monitored_mae > check.expected_mae * (
            1 + tolerance
        ):
            holdout_start = get_first_test_date(list(week_dates), settings.test_share)
            check = _train_and_evaluate_candidate(
                check, get_all_weeks(), holdout_start, registry, settings
            )
        registry.record(check)
    return registry.checks()


def _evaluate_serving_model(
    features: DataFrame, week_start: datetime.date, registry: ModelRegistry
) -> WeeklyCheck:
    """Evaluate the serving model on one week and return the check, assuming no retraining."""
    last_check = registry.last_check
    if last_check is None or last_check.serving_version is None:
        return WeeklyCheck(week_start, "waiting")
    monitored_mae = _compute_mae(
        registry.model(last_check.serving_version).model, features
    )
    return WeeklyCheck(
        week_start,
        "kept",
        monitored_mae=monitored_mae,
        serving_version=last_check.serving_version,
        expected_mae=min(last_check.expected_mae, monitored_mae),
    )


def _train_and_evaluate_candidate(
    check: WeeklyCheck,
    features: DataFrame,
    holdout_start: datetime.date,
    registry: ModelRegistry,
    settings: ModelSettings,
) -> WeeklyCheck:
    """Train and register a candidate, then compare it with the serving model on the holdout."""
    before_holdout = F.col("date") < date_literal(holdout_start)
    train_df = features.filter(
        (F.col("week_start") <= date_literal(check.week_start)) & before_holdout
    )
    if train_df.isEmpty():
        return check

    holdout_df = _filter_to_week(features, check.week_start).filter(~before_holdout)
    candidate = fit_forest(train_df, settings=settings)
    candidate_mae = _compute_mae(candidate, holdout_df)
    version = registry.add_model(SavedModel(candidate, settings, candidate_mae))
    check = replace(check, candidate_version=version, candidate_mae=candidate_mae)

    if check.serving_version is not None:
        check = replace(
            check,
            incumbent_mae=_compute_mae(
                registry.model(check.serving_version).model, holdout_df
            ),
        )
        if check.incumbent_mae <= candidate_mae:
            return replace(check, action="rejected", expected_mae=check.incumbent_mae)
    return replace(
        check, action="promoted", serving_version=version, expected_mae=candidate_mae
    )


def _compute_mae(model: DemandModel, features: DataFrame) -> float:
    return (
        model.predict(features)
        .agg(mean_absolute_error(F.col("predicted_sales")))
        .first()[0]
    )


def _filter_to_week(features: DataFrame, week_start: datetime.date) -> DataFrame:
    return features.filter(F.col("week_start") == date_literal(week_start))


def _get_week_start(day: datetime.date) -> datetime.date:
    return day - datetime.timedelta(days=day.weekday())
