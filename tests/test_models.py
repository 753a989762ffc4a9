import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placewise.models import prevalence, queries, reports
from placewise.models.experiment import (
    BOOSTING,
    FOREST,
    LINEAR,
    MODELS,
    Experiment,
    assign_folds,
)
from placewise.models.linear import LinearModel, fit_linear_model, holdout_by_year
from placewise.models.prevalence import mart_experiment
from placewise.plans.mart import DRIVERS, MEASURES, MartSources, build_compact_mart
from placewise.plans.prevalence import PREVALENCE
from placewise.plans.sql import ANALYSIS_MART, FACTS_WITH_DRIVERS
from placewise.session import run_concurrently
from placewise.sources.sql import ANY_DISABILITY
from placewise.sources.study import FeedStudy
from placewise.streaming.queries import stream_fact_scoring
from tests.comparing import assert_same_rows, sql_to_pandas

PREVALENCE_QUERY = f"SELECT * FROM ({FACTS_WITH_DRIVERS}) WHERE {ANY_DISABILITY}"


def fit_least_squares(train_pdf, target=PREVALENCE):
    """Fit a reference least-squares model with NumPy and return its prediction function."""
    mean = train_pdf[DRIVERS].mean()
    std = train_pdf[DRIVERS].std()

    def build_design_matrix(pdf):
        return np.column_stack([(pdf[DRIVERS] - mean) / std, np.ones(len(pdf))])

    weights = np.linalg.lstsq(build_design_matrix(train_pdf), train_pdf[target])[0]
    return lambda pdf: build_design_matrix(pdf) @ weights


def mse(predicted, actual):
    return float(np.mean((predicted - actual) ** 2))


def to_tuples(pdf):
    return pdf.astype(object).itertuples(index=False)


def create_experiment(spark, pdf, partitions=2):
    df = spark.createDataFrame(pdf.assign(id=range(len(pdf)))).repartition(partitions)
    return Experiment(assign_folds(df, ["id"]), ["a", "b"], "y", ["id"])


@pytest.fixture(params=["sample", "odd"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def mart(filled_dir):
    return sql_to_pandas(ANALYSIS_MART, filled_dir).drop(columns="state")


@pytest.fixture(scope="module")
def experiment(spark, sample_dir):
    trained = mart_experiment(
        build_compact_mart(MartSources.of(FeedStudy(spark, sample_dir)))
    )
    reports.comparison(trained)
    return trained


@pytest.fixture(scope="module")
def answer(spark, sample_dir, experiment):
    """Return a function that runs a query on the sample feeds, reusing the trained models."""

    def run_query(query):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                prevalence, "mart_experiment", lambda compact_mart: experiment
            )
            return query(spark, sample_dir)

    return run_query


@pytest.fixture(scope="module")
def predictions(answer):
    model_queries = (
        queries.linear_predictions,
        queries.forest_predictions,
        queries.boosting_predictions,
    )
    return {
        name: answer(query).toPandas() for name, query in zip(MODELS, model_queries)
    }


def compute_split_mse(pdf):
    splits = (pdf[~pdf.is_test], pdf[pdf.is_test])
    return [mse(split.prediction, split[PREVALENCE]) for split in splits]


def test_split_is_exact_balanced_and_independent_of_partitioning(
    spark, settings, filled_dir, mart
):
    split_pdf = queries.split_train_test(spark, filled_dir).toPandas()
    assert_same_rows(
        to_tuples(split_pdf.drop(columns="is_test")), to_tuples(mart.dropna())
    )
    assert split_pdf.is_test.sum() == math.ceil(len(split_pdf) / 5)
    for _, year_pdf in split_pdf.groupby("year"):
        assert abs(year_pdf.is_test.sum() - len(year_pdf) / 5) <= 2 * math.sqrt(
            len(year_pdf)
        )
    with settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    ):
        assert_same_rows(
            queries.split_train_test(spark, filled_dir), to_tuples(split_pdf)
        )


def test_features_are_standardized_with_training_statistics_only(spark, filled_dir):
    pdf = queries.standardize_features(spark, filled_dir).toPandas()
    train_pdf = pdf.loc[~pdf.is_test, DRIVERS]
    expected = (pdf[DRIVERS] - train_pdf.mean()) / train_pdf.std(ddof=0)
    np.testing.assert_allclose(
        pdf[["no_doctor_z", "income_z", "education_z"]], expected, atol=1e-9
    )


def test_linear_predictions_match_least_squares_fit_on_training_set(spark, filled_dir):
    pdf = queries.linear_predictions(spark, filled_dir).toPandas()
    np.testing.assert_allclose(
        pdf.prediction, fit_least_squares(pdf[~pdf.is_test])(pdf), rtol=1e-9
    )


def test_raw_and_standardized_coefficients_match_least_squares(spark, filled_dir, mart):
    pdf = mart.dropna()
    terms = queries.linear_coefficients(spark, filled_dir).toPandas().set_index("term")
    z_scores = (pdf[DRIVERS] - pdf[DRIVERS].mean()) / pdf[DRIVERS].std(ddof=0)
    for features, weights in [
        (pdf[DRIVERS], terms.coefficient),
        (z_scores, terms.standardized),
    ]:
        fitted = features @ weights[DRIVERS] + weights["intercept"]
        np.testing.assert_allclose(fitted, fit_least_squares(pdf)(pdf), rtol=1e-9)


def test_year_holdout_evaluates_model_trained_on_other_years(spark, filled_dir, mart):
    pdf, expected = mart.dropna(), []
    for year, test_pdf in pdf.groupby("year"):
        errors = (
            fit_least_squares(pdf[pdf.year != year])(test_pdf) - test_pdf[PREVALENCE]
        )
        r2 = 1 - mse(errors, 0) / test_pdf[PREVALENCE].var(ddof=0)
        expected.append(
            (
                year,
                len(pdf) - len(test_pdf),
                len(test_pdf),
                errors.mean(),
                mse(errors, 0),
                r2,
            )
        )
    assert_same_rows(queries.year_holdout_validation(spark, filled_dir), expected)


def test_missing_prevalence_is_imputed_by_saved_model(
    spark, filled_dir, mart, tmp_path
):
    missing_pdf = mart[mart[PREVALENCE].isna()].drop(columns=PREVALENCE).dropna()
    scored_df = queries.score_missing_prevalence(
        spark, filled_dir, str(tmp_path / "model")
    )
    assert len(missing_pdf) > 0
    assert_same_rows(
        scored_df,
        to_tuples(
            missing_pdf.assign(prediction=fit_least_squares(mart.dropna())(missing_pdf))
        ),
    )
    assert LinearModel.load(spark, str(tmp_path / "model")).scaler.features == DRIVERS


def test_streamed_facts_are_scored_by_model_trained_on_mart(spark, filled_dir, mart):
    facts_pdf = sql_to_pandas(PREVALENCE_QUERY, filled_dir).dropna()
    predicted = fit_least_squares(mart.dropna())(facts_pdf)
    expected = facts_pdf[["row_id", "year", "state_name", "data_value"]].assign(
        prediction=predicted, residual=facts_pdf.data_value - predicted
    )
    assert_same_rows(stream_fact_scoring(spark, filled_dir), to_tuples(expected))


def test_linear_model_handles_constant_and_collinear_features(spark):
    df = spark.range(30).selectExpr(
        "int(id % 2) AS year",
        "double(id) AS a",
        "3 * a + 1 AS b",
        "if(id % 2 = 0, 0.1D + 0.2D, 0.3D) AS flat",
        "2 * a + 5 AS y",
    )
    model = fit_linear_model(df, ["a", "b", "flat"], "y")
    assert model.coefficients[2] == model.weights[2] == 0
    assert_same_rows(model.predict(df).select("prediction"), df.select("y"))
    for features in (["a", "b"], ["a", "flat"]):
        assert {row.mse for row in holdout_by_year(df, features, "y").collect()} == {
            None
        }
    assert fit_linear_model(df.limit(9), ["a"], "y") is None


@pytest.mark.parametrize("name", [FOREST, BOOSTING])
def test_tree_models_have_lower_train_and_test_mse_than_linear_model(predictions, name):
    pdf = predictions[name]
    train_mse, test_mse = compute_split_mse(pdf)
    linear_train_mse, linear_test_mse = compute_split_mse(predictions[LINEAR])
    assert train_mse < linear_train_mse and test_mse < linear_test_mse
    assert pdf.groupby(DRIVERS).prediction.nunique().max() == 1


def test_model_comparison_metrics_match_predictions(answer, predictions):
    fold_r2 = answer(queries.cross_validation_folds).toPandas().groupby("model").r2
    best_name = min(MODELS, key=lambda name: compute_split_mse(predictions[name])[1])
    expected = []
    for name, pdf in predictions.items():
        test_pdf = pdf[pdf.is_test]
        test_mse = compute_split_mse(pdf)[1]
        r2 = 1 - test_mse / test_pdf[PREVALENCE].var(ddof=0)
        cv_stats = (fold_r2.mean()[name], fold_r2.std(ddof=0)[name])
        expected.append(
            (
                name,
                len(pdf) - len(test_pdf),
                len(test_pdf),
                test_mse,
                r2,
                *cv_stats,
                name == best_name,
            )
        )
    assert_same_rows(answer(queries.model_comparison), expected)


def test_folds_are_balanced_and_evaluated_on_held_out_rows(experiment):
    fold_metrics = {
        row[:2]: row[2:] for row in reports.cross_validation(experiment).collect()
    }
    assert len(fold_metrics) == 15
    for trial in experiment.trials(MODELS, [1, 2, 3, 4, 5]):
        pdf = trial.model.predict(experiment.split()).where("NOT is_test").toPandas()
        fold_pdf = pdf[pdf.fold == trial.fold]
        fold_size = len(pdf) // 5 + (trial.fold <= len(pdf) % 5)
        variance = fold_pdf[PREVALENCE].var(ddof=0)
        fold_mse = mse(fold_pdf.prediction, fold_pdf[PREVALENCE])
        expected = (fold_size, variance, fold_mse, 1 - fold_mse / variance)
        assert fold_metrics[trial.name, trial.fold] == pytest.approx(expected, rel=1e-9)
        if trial.name == LINEAR:
            predict = fit_least_squares(pdf[pdf.fold != trial.fold])
            np.testing.assert_allclose(
                fold_pdf.prediction, predict(fold_pdf), rtol=1e-9
            )


def test_best_model_reports_feature_importances_and_actual_vs_predicted(
    answer, predictions
):
    best = answer(queries.model_comparison).where("is_best").first()
    importances = (
        answer(queries.best_model_explanation).orderBy("weight_rank").toPandas()
    )
    assert set(importances.model) == {best.model} and set(importances.kind) == {
        "importance"
    }
    assert (
        importances.weight.is_monotonic_decreasing
        and importances.weight.sum() == pytest.approx(1)
    )

    test_pdf = predictions[best.model].query("is_test")
    bounds = (test_pdf[PREVALENCE].min(), test_pdf[PREVALENCE].max())
    expected = [
        (best.model, *row, *bounds)
        for row in to_tuples(test_pdf[["year", PREVALENCE, "prediction"]])
    ]
    assert_same_rows(answer(queries.actual_vs_predicted).drop("state_name"), expected)


def test_boosting_loss_curve_decreases_to_final_prediction_mse(answer, predictions):
    curve = answer(queries.boosting_loss_curve).orderBy("round_no").toPandas()
    assert list(curve.round_no) == list(range(1, 101))
    assert curve.train_mse.is_monotonic_decreasing
    last = curve.iloc[-1]
    assert [last.train_mse, last.test_mse] == pytest.approx(
        compute_split_mse(predictions[BOOSTING]), rel=1e-9
    )
    assert list(curve.index[curve.is_best]) == [curve.test_mse.idxmin()]


def test_boosting_update_is_mean_leaf_residual_times_learning_rate(experiment):
    model = experiment.trials([BOOSTING], [experiment.test_fold])[0].model
    (first_tree, second_tree, *_), weights = (
        model.ensemble.trees,
        model.ensemble.treeWeights,
    )
    train_df = model.bins.locate(experiment.split().where("NOT is_test"))
    first_round_df = first_tree.transform(train_df).withColumnRenamed(
        "prediction", "start"
    )
    mean_residual = F.avg(F.col(PREVALENCE) - F.col("start"))
    leaves_df = (
        second_tree.transform(first_round_df).groupBy("prediction").agg(mean_residual)
    )
    for leaf_value, residual in leaves_df.collect():
        assert leaf_value * weights[1] == pytest.approx(residual / 10, abs=1e-8)


def test_tree_models_are_independent_of_partitioning_and_test_targets(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.normal(size=(12000, 3)), columns=["a", "b", "y"])
    baseline = create_experiment(spark, pdf)
    repartitioned = create_experiment(spark, pdf, partitions=7)
    corrupted_df = repartitioned.rows.withColumn("y", F.expr("if(fold = 0, 1e6, y)"))
    variant = Experiment(corrupted_df, ["a", "b"], "y", ["id"])
    tree_models = [FOREST, BOOSTING]
    run_concurrently(
        spark,
        [
            partial(exp.trials, tree_models, [exp.test_fold])
            for exp in (baseline, variant)
        ],
    )
    for name in (FOREST, BOOSTING):
        assert_same_rows(
            *(
                exp.predictions(name).select("id", "prediction")
                for exp in (baseline, variant)
            )
        )


def test_forest_memory_limit_adds_passes_without_changing_predictions(
    spark, monkeypatch
):
    sc = spark.sparkContext
    original_fit = RandomForestRegressor.fit
    models = {}
    job_counts = {}

    def fit_with_both_memory_limits(estimator, train_df):
        for job_group, params in {
            "whole": {estimator.maxMemoryInMB: 256},
            "in parts": {},
        }.items():
            sc.setJobGroup(job_group, "forest levels")
            models[job_group] = original_fit(estimator, train_df, params)
            job_counts[job_group] = len(sc.statusTracker().getJobIdsForGroup(job_group))
        return models["in parts"]

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_with_both_memory_limits)
    experiment = Experiment(
        spark.createDataFrame(make_nonlinear_rows()), ["a", "b"], "y", ["id"]
    )
    binned_df = experiment.tested(FOREST).model.bins.locate(experiment.rows)
    assert job_counts["whole"] < job_counts["in parts"]
    assert_same_rows(
        *(
            model.transform(binned_df).select("id", "prediction")
            for model in models.values()
        )
    )


def test_duplicate_rows_are_sampled_by_every_tree_without_skewing_bins(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(6).normal(size=(1000, 3)), columns=["a", "b", "y"]
    )
    pdf = pdf.assign(id=pdf.index, fold=pdf.index % 6)
    duplicates_pdf = pd.DataFrame(
        {"a": [0.0] * 3000, "b": 0.0, "y": 50.0, "id": -1, "fold": 1}
    )
    df = spark.createDataFrame(pd.concat([pdf, duplicates_pdf]))
    forest = Experiment(df, ["a", "b"], "y", ["id"]).tested(FOREST).model
    assert forest.predict(df.where("id = -1")).first().prediction == pytest.approx(
        50, abs=0.5
    )
    bins = {row.features[0] for row in forest.bins.locate(df).collect()}
    assert len(bins) >= 30


SPLIT_SCHEMA = (
    f"year int, state_name string, {' double, '.join(MEASURES)} double, is_test boolean"
)
SPLIT_SIZES_SCHEMA = "train_rows bigint, test_rows bigint"
SCHEMAS = {
    queries.forest_predictions: f"{SPLIT_SCHEMA}, prediction double",
    queries.boosting_predictions: f"{SPLIT_SCHEMA}, prediction double",
    queries.boosting_loss_curve: f"""round_no int, {SPLIT_SIZES_SCHEMA}, train_mse double, test_mse double,
        is_best boolean""",
    queries.cross_validation_folds: """model string, fold int, fold_rows bigint,
        target_variance double, mse double, r2 double""",
    queries.model_comparison: f"""model string, {SPLIT_SIZES_SCHEMA}, mse double, r2 double, cv_r2_mean double,
        cv_r2_std double, is_best boolean""",
    queries.best_model_explanation: """feature string, model string, kind string, weight double,
        weight_rank int""",
    queries.actual_vs_predicted: """model string, year int, state_name string, actual double,
        predicted double, line_min double, line_max double""",
}


def parse_ddl_dtypes(ddl):
    return [
        (field.name, field.dataType.simpleString()) for field in StructType.fromDDL(ddl)
    ]


@pytest.mark.parametrize("query", SCHEMAS)
def test_tree_queries_return_expected_schema(answer, query):
    assert answer(query).dtypes == parse_ddl_dtypes(SCHEMAS[query])


@pytest.mark.parametrize("name", MODELS)
def test_save_and_load_preserves_predictions(spark, experiment, tmp_path, name):
    model = experiment.tested(name).model
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded = type(model).load(spark, path)
    assert_same_rows(loaded.predict(experiment.split()), experiment.predictions(name))


def test_model_report_scores_mart_with_best_model(
    answer, experiment, predictions, sample_dir
):
    report_df = answer(queries.model_report)
    assert report_df.dtypes == parse_ddl_dtypes(
        f"{SPLIT_SCHEMA}, model string, prediction double"
    )
    pdf = report_df.toPandas()
    best_name = experiment.best().name
    assert set(pdf.model) == {best_name}
    assert len(pdf) == len(
        sql_to_pandas(ANALYSIS_MART, sample_dir).dropna(subset=DRIVERS)
    )
    assert (
        pdf.is_test.isna().equals(pdf[PREVALENCE].isna())
        and pdf.prediction.notna().all()
    )
    assert_same_rows(
        to_tuples(pdf.dropna().drop(columns="model")), to_tuples(predictions[best_name])
    )


def test_place_holdout_evaluates_models_trained_on_other_places(spark, sample_dir):
    result_pdf = queries.place_holdout_validation(spark, sample_dir).toPandas()
    folds = result_pdf.groupby("state_name").fold
    assert set(folds.nunique()) == {1} and np.ptp(folds.min().value_counts()) <= 1

    pdf = (
        sql_to_pandas(ANALYSIS_MART, sample_dir)
        .dropna()
        .join(folds.min(), on="state_name")
    )
    for fold, test_pdf in pdf.groupby("fold"):
        predict = fit_least_squares(pdf[pdf.fold != fold])
        pdf.loc[test_pdf.index, "miss"] = predict(test_pdf) - test_pdf[PREVALENCE]
    overall_metrics = mse(pdf.miss, 0), 1 - mse(pdf.miss, 0) / pdf[PREVALENCE].var(
        ddof=0
    )
    expected = [
        (
            LINEAR,
            name,
            int(fold),
            len(place_pdf),
            place_pdf.miss.mean(),
            mse(place_pdf.miss, 0),
            *overall_metrics,
        )
        for (name, fold), place_pdf in pdf.groupby(["state_name", "fold"])
    ]
    assert_same_rows(to_tuples(result_pdf[result_pdf.model == LINEAR]), expected)
    for name in (FOREST, BOOSTING):
        place_metrics = result_pdf[result_pdf.model == name]
        weighted_mse = np.average(place_metrics.mse, weights=place_metrics.test_rows)
        assert list(place_metrics.overall_mse) == pytest.approx(
            [weighted_mse] * len(expected)
        )
        assert weighted_mse <= 1.5 * overall_metrics[0]


def make_nonlinear_rows():
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(rng.uniform(-5, 5, (2000, 2)), columns=["a", "b"])
    pdf["y"] = 3 * pdf.a + pdf.b**2 / 4 + rng.normal(size=2000)
    return pdf.assign(id=pdf.index, fold=(pdf.index + 1) % 5)


def test_binning_and_tree_models_are_robust_to_feature_outliers(spark):
    pdf = make_nonlinear_rows()
    pdf.loc[0, ["a", "y"]] = [3e5, 9e5]
    pdf.loc[1, "b"] = 3e9
    experiment = Experiment(spark.createDataFrame(pdf), ["a", "b"], "y", ["id"])
    linear, forest, boosting = experiment.trials(MODELS, [0])
    binned = np.array(
        [row.features for row in forest.model.bins.locate(experiment.rows).collect()]
    )
    assert min(len(set(feature)) for feature in binned.T) >= 30
    assert max(forest.mse, boosting.mse) < linear.mse
    compute_train_mse = partial(experiment.mse, folds=experiment.training_folds)
    assert compute_train_mse(boosting.model) < compute_train_mse(linear.model)


def test_target_outlier_does_not_distort_forest_labels_or_median_error(spark):
    pdf = make_nonlinear_rows()
    pdf.loc[0, "y"] = 3e9
    experiment = Experiment(spark.createDataFrame(pdf), ["a", "b"], "y", ["id"])
    train_df = experiment.grid().row_examples(
        experiment.training_folds, experiment.training.count
    )
    assert sorted(row.label for row in train_df.collect()) == sorted(
        pdf.y[pdf.fold != 0]
    )
    scored_pdf = experiment.predictions(FOREST).toPandas()
    assert (scored_pdf.prediction - scored_pdf.y).abs().median() < 1.5


def test_linear_target_is_explained_by_signed_coefficients(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(5).normal(size=(60, 2)), columns=["a", "b"]
    )
    experiment = create_experiment(spark, pdf.assign(y=pdf.b - 5 * pdf.a))
    explanation_df = reports.explain_best_model(experiment).drop("weight")
    assert_same_rows(
        explanation_df,
        [("b", LINEAR, "coefficient", 1), ("a", LINEAR, "coefficient", 2)],
    )


def test_ten_identical_training_rows_produce_models_with_null_r2(spark):
    pdf = pd.DataFrame({"a": [1.0] * 13, "b": 2.0, "y": 0.1})
    constant_experiment = create_experiment(spark, pdf)
    assert_same_rows(
        reports.comparison(constant_experiment),
        [(name, 10, 3, 0.0, None, None, None, name == LINEAR) for name in MODELS],
    )
    assert {
        row.prediction for row in constant_experiment.predictions(FOREST).collect()
    } == {0.1}
    assert reports.comparison(create_experiment(spark, pdf[:12])).isEmpty()


def test_fact_models_are_evaluated_on_latest_year(spark, sample_dir):
    facts_pdf = sql_to_pandas(PREVALENCE_QUERY, sample_dir).dropna()
    is_latest = facts_pdf.year == facts_pdf.year.max()
    train_pdf = facts_pdf[~is_latest]
    test_pdf = facts_pdf[is_latest]
    metrics = {
        row.model: row
        for row in queries.fact_model_comparison(spark, sample_dir).collect()
    }
    predict = fit_least_squares(train_pdf, "data_value")
    variance = test_pdf.data_value.var(ddof=0)
    train_mse, test_mse = (
        mse(predict(split), split.data_value) for split in (train_pdf, test_pdf)
    )
    expected = (
        len(train_pdf),
        len(test_pdf),
        variance,
        train_mse,
        test_mse,
        1 - test_mse / variance,
    )
    assert metrics[LINEAR][1:] == pytest.approx(expected, rel=1e-9)
    for name in (FOREST, BOOSTING):
        assert (
            metrics[name].train_mse < train_mse
            and metrics[name].test_mse <= 2 * test_mse
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.split_train_test,
        queries.standardize_features,
        queries.linear_predictions,
        queries.forest_predictions,
        queries.boosting_predictions,
        queries.boosting_loss_curve,
        queries.cross_validation_folds,
        queries.model_comparison,
        queries.best_model_explanation,
        queries.actual_vs_predicted,
        queries.fact_model_comparison,
        queries.model_report,
        queries.place_holdout_validation,
        queries.linear_coefficients,
        queries.year_holdout_validation,
        queries.score_missing_prevalence,
        stream_fact_scoring,
    ],
)
def test_model_queries_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
