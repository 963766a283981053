"""Scheduled point-in-time retraining, and scoring with the model in effect on each visit date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, isnull, lit

from riskloom.errors import InputError, StorageError
from riskloom.functions.columns import require_columns
from riskloom.functions.values import parse_date
from riskloom.models.bundle import ModelBundle
from riskloom.models.learners import Learner
from riskloom.operators.frames import union_all
from riskloom.plans.training_set import Cohort
from riskloom.presets import Preset
from riskloom.session import map_concurrently
from riskloom.sources.releases import Releases


def train_on_schedule(
    visits_df: DataFrame,
    preset: Preset,
    learner: Learner,
    years: Sequence[int],
    registry: Releases,
    horizon: int = 2,
) -> None:
    """Publish one model bundle effective 1 January of each year in `years`, in chronological order.

    An outcome becomes known `horizon` years after the visit, so each model is trained on all labelled
    visits dated before `year - horizon`, with no test set. If any model fails to train, none is
    published.
    """
    require_columns(visits_df, ["examdate"], "to tell which outcomes were known")

    def train_for_year(year: int) -> tuple[ModelBundle, int]:
        try:
            cohort = Cohort.from_visits(
                visits_df.filter(_visit_year() < year - horizon), preset
            )
            cohort.counts.require(1, "training")
            training_set = cohort.unsplit(repeatable=True)
            return (
                training_set.bundle(learner.fit(training_set.balanced())),
                cohort.counts.total,
            )
        except InputError as exc:
            raise InputError(f"The version of {year} cannot be trained. {exc}") from exc

    years = sorted(years)
    for year, (bundle, known_rows) in zip(
        years, map_concurrently(visits_df.sparkSession, train_for_year, years)
    ):
        with registry.publish(
            effective_year=year, known_rows=known_rows
        ) as version_dir:
            bundle.save(version_dir)


def score_on_schedule(visits_df: DataFrame, registry: Releases) -> DataFrame:
    """Score each visit with the model in effect on its `examdate`.

    Adds `version` (the model's effective year), `known_rows` and the score columns. If a year has several
    published versions, the latest is used. Visits that have no date or predate the first model get nulls.
    The visits are not shuffled.
    """
    scheduled_releases = (
        release for release in registry.listed() if "effective_year" in release.notes
    )
    releases_by_year = {
        release.notes["effective_year"]: release for release in scheduled_releases
    }
    if not releases_by_year:
        raise StorageError(
            f"No scheduled model is published in {registry.location.path}"
        )
    eligible_years = F.filter(
        lit(list(releases_by_year)), lambda year: year <= col("version")
    )
    versioned_df = visits_df.withColumn("version", _visit_year()).withColumn(
        "version", array_max(eligible_years)
    )
    scored_dfs = (
        ModelBundle.load(release.open())
        .score(versioned_df.filter(col("version") == year))
        .withColumn("known_rows", lit(release.notes["known_rows"]).cast("bigint"))
        for year, release in releases_by_year.items()
    )
    return union_all(scored_dfs).unionByName(
        versioned_df.filter(isnull("version")), allowMissingColumns=True
    )


def _visit_year() -> Column:
    return F.year(parse_date(col("examdate").cast("string")))
