"""Tests for custom regressors: failures are isolated per tenant and each model is loaded once."""

from pathlib import Path
from tests.tables import make_seasonal_bills
from tests.written import read_csv_rows
from tillcast.plans import sales
from tillcast.plans.planning import planning_run


def test_fit_failures_are_isolated_per_tenant(spark, tables, out):
    class MinRowsRegressor:
        def fit(self, features, labels):
            if len(labels) < 4:
                raise ValueError("too few rows")
            self.mean = labels.mean()

        def predict(self, features):
            return [self.mean] * len(features)

    source = tables(
        bills=make_seasonal_bills("long", 50)
        + make_seasonal_bills("barely", 37)
        + make_seasonal_bills("new", 8)
    )
    completed_df = planning_run(spark, source, out, estimator=MinRowsRegressor).filter(
        "status = 'done'"
    )
    completed_steps = [
        row[:2] for row in completed_df.collect() if row.client_id != "long"
    ]
    assert sorted(completed_steps) == [
        ("barely", "demand_training"),
        ("barely", "staffing_plan"),
    ]
    assert completed_df.count() == 6
    for task, tenant in (("sales", "barely"), ("demand", "new")):
        errors = read_csv_rows(f"{out}/reports/{task}_fit_errors")
        assert errors == [{"client_id": tenant, "error": "ValueError: too few rows"}]
        skipped = read_csv_rows(f"{out}/reports/{task}_training_skipped")
        assert {"client_id": tenant, "reason": "fit_failed"} in skipped


def test_forecast_deserializes_each_regressor_once(spark, tables, tmp_path):
    load_log_path = str(tmp_path / "loads")

    class LoadTrackingRegressor:
        def fit(self, features, labels):
            self.rows = len(labels)

        def predict(self, features):
            return features[:, 2]

        def __setstate__(self, state):
            with open(load_log_path, "a") as file:
                file.write(f"{state['rows']}\n")

    source = tables(bills=make_seasonal_bills("a", 45) + make_seasonal_bills("b", 46))
    assert (
        sales.sales_train_and_forecast(
            spark, source, estimator=LoadTrackingRegressor
        ).count()
        == 14
    )
    assert sorted(Path(load_log_path).read_text().split()) == ["10", "9"]
