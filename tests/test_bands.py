"""Test the confidence band queries against a NumPy bootstrap (resampling with replacement)."""

import numpy as np
import pytest

from placewise.plans import queries, sql
from tests.comparing import sql_to_pandas
from tests.test_operators import assert_band_matches_reference

MEASURES = ["no_doctor_rate", "disability_prevalence"]


def sample_bootstrap_indices(sample_size):
    return np.random.default_rng(0).integers(sample_size, size=(8000, sample_size))


def test_trend_band_matches_reference_bootstrap(spark, data_dir):
    band_df = queries.education_trend_band(spark, data_dir)
    assert band_df.columns == ["grid_no", "education_rate", "fitted", "lower", "upper"]
    points = sql_to_pandas(sql.EDUCATION_PREVALENCE, data_dir)
    x, y = points[["education_rate", "disability_prevalence"]].dropna().to_numpy().T
    rows = sorted(band_df.collect())
    if not len(x):
        assert rows == []
        return

    coefficients = np.array(
        [
            np.polyfit(x[indices], y[indices], 1)
            for indices in sample_bootstrap_indices(len(x))
        ]
    )
    assert [row.education_rate for row in rows] == pytest.approx(
        np.linspace(min(x), max(x), 100)
    )
    for row in rows:
        assert row.fitted == pytest.approx(
            np.polyval(np.polyfit(x, y, 1), row.education_rate)
        )
        assert_band_matches_reference(
            row.lower, row.upper, coefficients @ [row.education_rate, 1]
        )


def test_yearly_bands_match_reference_bootstrap(spark, data_dir):
    bands_df = queries.health_yearly_bands(spark, data_dir)
    assert bands_df.columns == [
        "year",
        "measure",
        "value_count",
        "mean_value",
        "lower",
        "upper",
    ]
    actual = {row[:2]: row for row in bands_df.collect()}
    observations = (
        sql_to_pandas(sql.HEALTH_PREVALENCE, data_dir).melt("year", MEASURES).dropna()
    )
    groups = {
        key: group.value.to_numpy()
        for key, group in observations.groupby(["year", "variable"])
    }

    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        band = actual[key]
        assert (band.value_count, band.mean_value) == pytest.approx(
            (len(values), values.mean())
        )
        if len(values) == 1:
            assert band.lower is band.upper is None
        elif len(values) < 30:
            assert min(values) - 1e-9 <= band.lower <= band.upper <= max(values) + 1e-9
        else:
            assert_band_matches_reference(
                band.lower,
                band.upper,
                values[sample_bootstrap_indices(len(values))].mean(axis=1),
            )
