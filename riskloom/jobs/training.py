"""Training jobs: end-to-end runs, and individual models with their scores or coefficients."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.values import as_label, as_text, zero_if_negligible
from riskloom.jobs.common import (
    load_core_cohort,
    publish_version,
    resolve_output_location,
)
from riskloom.models import families, learners
from riskloom.models.bundle import ModelBundle
from riskloom.models.export import export_model, load_nodes_with_scaling
from riskloom.operators.frames import create_small_df, spread, union_all
from riskloom.operators.labels import target_value
from riskloom.operators.logistic import (
    NEGLIGIBLE_THRESHOLD,
    balanced_coefficients_per_group,
    fit_logistic,
)
from riskloom.operators.revisions import align_labels
from riskloom.plans.publishing import PublishedRun, train_and_publish
from riskloom.plans.schedule import score_on_schedule, train_on_schedule
from riskloom.plans.training_run import RunSettings, TrainingRun
from riskloom.plans.training_set import Cohort, TrainingSet
from riskloom.presets import BASIC, EXTENDED, TARGET
from riskloom.sources.releases import Releases
from riskloom.sources.scratch import materialize_as_parquet
from riskloom.sources.tables import CORE_FEATURES, read_table

# A retrained random forest takes effect on 1 January of these years.
RETRAINING_YEARS = (2014, 2017, 2020)


def basic_training_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, split, scale and balance the core export, rank six classifiers, then publish and explain the best."""
    visits = read_table(spark, data_dir, "core_visits")
    return train_and_publish(
        visits, RunSettings(BASIC), resolve_output_location(spark, output)
    ).drop("attempt")


def extended_training_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the training pipeline on the wide export, dropping sparse columns, imputing medians and inferring roles."""
    visits = read_table(spark, data_dir, "extended_visits")
    return train_and_publish(
        visits, RunSettings(EXTENDED), resolve_output_location(spark, output)
    ).drop("attempt")


def resume_training_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop the basic run after two models, then resume it using only the first attempt's saved state."""
    visits = read_table(spark, data_dir, "core_visits")
    output_dir = resolve_output_location(spark, output)
    first_attempt = TrainingRun(visits, RunSettings(BASIC), output_dir, resumable=True)
    first_attempt.train([families.LOGISTIC_REGRESSION, families.RANDOM_FOREST])
    leaderboard = TrainingRun(
        visits, RunSettings(BASIC), output_dir, resumable=True
    ).run()
    return leaderboard.drop("feature_count", "tn", "fp", "fn", "tp")


def replace_published_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the basic run, then replace it using late-arriving labels; each run scores its own labelled visits."""
    source_df = read_table(spark, data_dir, "core_visits")
    output_dir = resolve_output_location(spark, output)
    labels = align_labels(source_df, read_table(spark, data_dir, "outcome_reports"))
    targets = labels.select("row_id", col("label").cast("double").alias(TARGET))
    relabelled_df = materialize_as_parquet(
        source_df.drop(TARGET).join(targets, "row_id").select(*source_df.columns)
    )

    def publish_and_score(run_no: int, visits: DataFrame) -> DataFrame:
        train_and_publish(visits, RunSettings(BASIC), output_dir)
        scored_df = PublishedRun.current(output_dir).score_labelled(visits)
        return scored_df.select(
            lit(run_no).alias("run_no"),
            "row_id",
            "label",
            "split",
            "winner",
            "roc_auc",
            "score",
        )

    return union_all(
        [publish_and_score(1, source_df), publish_and_score(2, relabelled_df)]
    )


def replay_scheduled_retraining(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest retraining the random forest every three years on the outcomes known at the time.

    Each visit is scored by the model version in effect on its date. Once the scores are saved,
    superseded versions are retired so that their directories can be deleted.
    """
    visits = read_table(spark, data_dir, "core_visits")
    registry = Releases(resolve_output_location(spark, output) / "model")
    train_on_schedule(visits, BASIC, learners.RANDOM_FOREST, RETRAINING_YEARS, registry)
    scored_df = score_on_schedule(spread(visits), registry).withColumn(
        "label", as_label(target_value(visits))
    )
    with publish_version(spark, output, "scores") as version_dir:
        scores = version_dir.write_parquet(
            scored_df.select("row_id", "label", "version", "known_rows", "score")
        )
    registry.retire(keep=1)
    return scores


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic regression baseline on the balanced training set and score every labelled visit."""
    return _fit_and_score(
        load_core_cohort(spark, data_dir).split(), learners.LOGISTIC_REGRESSION
    )


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 200-tree random forest on the balanced training set and score every labelled visit."""
    return _fit_and_score(
        load_core_cohort(spark, data_dir).split(), learners.RANDOM_FOREST
    )


def gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 200 shallow boosted trees on the balanced training set and score every labelled visit."""
    return _fit_and_score(
        load_core_cohort(spark, data_dir).split(), learners.GRADIENT_BOOSTING
    )


def cost_sensitive_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees that upweight the positive class to favour sensitivity, and score every labelled visit."""
    training_set = load_core_cohort(spark, data_dir).split()
    scores = _fit_and_score(training_set, learners.COST_SENSITIVE_BOOSTING)
    return scores.withColumn(
        "positive_weight", lit(training_set.counts.positive_weight)
    )


def histogram_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees with large leaves on binned features and score every labelled visit."""
    return _fit_and_score(
        load_core_cohort(spark, data_dir).split(), learners.HISTOGRAM_BOOSTING
    )


def kernel_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the RBF-kernel SVM and compute a margin and score for every labelled visit."""
    return _fit_and_score(
        load_core_cohort(spark, data_dir).split(), learners.KERNEL_SVM
    )


def calibrate_kernel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the kernel SVM's probability calibration: each row's fold and margins, and the fitted sigmoid.

    Test rows have no fold. Training rows, including synthetic ones, also have an out-of-fold margin.
    """
    training_set = load_core_cohort(spark, data_dir).split()
    model, out_of_fold_df = learners.KERNEL_SVM.cross_fit(training_set.balanced())
    test_df = training_set.part("test").withColumn("is_synthetic", lit(False))
    combined_df = out_of_fold_df.withColumn("split", lit("train")).unionByName(
        test_df, allowMissingColumns=True
    )
    scored_df = model.score(combined_df).withColumns(
        {"slope": lit(model.slope), "intercept": lit(model.offset)}
    )
    return scored_df.select(
        "is_synthetic",
        "row_id",
        "label",
        "split",
        "fold",
        "heldout_margin",
        "margin",
        "slope",
        "intercept",
        "score",
    )


def saved_model_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a random forest on the wide export, save it, and score all raw visits before and after reloading."""
    visits = read_table(spark, data_dir, "extended_visits")
    training_set = Cohort.from_visits(visits, EXTENDED).split()
    model = training_set.bundle(learners.RANDOM_FOREST.fit(training_set.balanced()))
    with publish_version(spark, output, "model") as version_dir:
        model.save(version_dir)
    scored_df = model.score(spread(visits)).withColumnRenamed("score", "trained_score")
    return (
        ModelBundle.load(version_dir)
        .score(scored_df)
        .select(
            "row_id",
            col("trained_score").alias("score"),
            col("score").alias("reloaded_score"),
            "prediction",
        )
        .join(training_set.rows.select("row_id", "label", "split"), "row_id", "left")
        .fillna({"split": "unlabelled"})
        .select("row_id", "label", "split", "score", "reloaded_score", "prediction")
    )


def export_boosted_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the cost-sensitive booster, export it as tables for the scoring jobs, and return its tree nodes."""
    training_set = load_core_cohort(spark, data_dir).split()
    with publish_version(spark, output, "catalogue") as version_dir:
        export_model(
            training_set.bundle(
                learners.COST_SENSITIVE_BOOSTING.fit(training_set.balanced())
            ),
            version_dir,
        )
    return load_nodes_with_scaling(version_dir)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted logistic regression on all labelled visits and report its coefficients."""
    training_set = load_core_cohort(spark, data_dir).unsplit()
    training_set.counts.require(1, "a logistic regression")
    training_data = training_set.unbalanced()
    model = learners.LOGISTIC_REGRESSION.fit(training_data)
    # MLlib stops a few digits short of the optimum regardless of tolerance, so refine its fit with Newton steps.
    train_df = training_data.laid_out("balanced").withColumn(
        "goal", col("label").cast("double")
    )
    coefficients = fit_logistic(
        train_df,
        training_data.width,
        penalty=1.0,
        start=[*model.coefficients, model.intercept],
    )
    records = zip([*training_set.preprocessor.names, "intercept"], coefficients)
    coefficients_df = create_small_df(spark, records, "term string, coefficient double")
    return coefficients_df.withColumn(
        "coefficient", zero_if_negligible(col("coefficient"), NEGLIGIBLE_THRESHOLD)
    )


def site_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one class-weighted logistic regression per site, to compare feature effects across sites."""
    visits = read_table(spark, data_dir, "extended_visits").select(
        "row_id", as_text(col("site")).alias("site"), *CORE_FEATURES, TARGET
    )
    training_set = Cohort.from_visits(
        visits, replace(BASIC, dropped=("site",)), keep=("site",)
    ).unsplit()
    coefficients_df = balanced_coefficients_per_group(
        training_set.rows, "site", training_set.preprocessor.names
    )
    return coefficients_df.select(
        "site", "term", col("group_rows").alias("site_rows"), "coefficient"
    )


def _fit_and_score(training_set: TrainingSet, learner: learners.Learner) -> DataFrame:
    return (
        learner.fit(training_set.balanced()).score(training_set.rows).drop("features")
    )
