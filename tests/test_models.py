"""Evaluate the models on a holdout year and check that it does not leak into training."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows
from tests.support.tables import line, returned, write_tables
from tillroll.models import forecast, queries, return_reasons, return_risk
from tillroll.plans.sales_data import SalesData
from tillroll.schemas import LINE_KEY


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


class TestReturnRisk:
    def test_auc_and_calibration_on_holdout_year(self, spark, sample_dir):
        scored_pdf = queries.return_risk_model(spark, sample_dir).toPandas()
        num_pos = scored_pdf.returned.sum()
        num_neg = (~scored_pdf.returned).sum()
        rank_sum = scored_pdf.risk.rank()[scored_pdf.returned].sum()

        assert (rank_sum - num_pos * (num_pos + 1) / 2) / (num_pos * num_neg) >= 0.64
        assert scored_pdf.risk.mean() == pytest.approx(
            scored_pdf.returned.mean(), abs=0.02
        )
        assert (
            scored_pdf.risk.between(0, 1).all()
            and not scored_pdf.duplicated(LINE_KEY).any()
        )

    def test_holdout_labels_do_not_leak_into_scores(self, spark, tangled_dir):
        data = SalesData(spark, tangled_dir)
        scored_df = return_risk.return_risk_model(data.lines(), data.returns(), 2018)
        other_returns_df = data.returns().join(scored_df, LINE_KEY, "left_anti")
        rescored_df = return_risk.return_risk_model(
            data.lines(), other_returns_df, 2018
        )

        assert (
            not scored_df.where("returned").isEmpty()
            and rescored_df.where("returned").isEmpty()
        )
        assert_same_rows(rescored_df.drop("returned"), scored_df.drop("returned"))

    def test_uses_earliest_order_date_and_scores_without_history(self, spark, tmp_path):
        rows = [
            line(order, order_date=date(2018, 5, 1))
            for order in ("new", "split", "", None)
        ]
        rows.append(line("split", order_date=date(2017, 5, 1)))
        rows.append(line("new", order_date=date(2019, 1, 1)))
        scored_df = queries.return_risk_model(
            spark, write_tables(tmp_path, orders_west=rows)
        )
        assert_same_rows(scored_df, [("new", "P1", False, 0.0)])


class TestReturnReasons:
    def test_accuracy_on_holdout_year(self, spark, sample_dir):
        predictions_pdf = queries.return_reason_model(spark, sample_dir).toPandas()
        labeled_pdf = predictions_pdf.dropna(subset="stated_reason")
        assert (
            labeled_pdf.stated_reason == labeled_pdf.predicted_reason
        ).mean() >= 0.78
        assert predictions_pdf.predicted_reason.notna().all()

    def test_predicts_from_notes_using_only_training_labels(self, spark, tmp_path):
        holdout_start = datetime(2018, 1, 1)
        rows = [
            returned("teaches", reason=" LATE", notes="waited three weeks"),
            returned("teaches", reason="Defective", notes="loose hinge"),
            returned("no reason", reason="", notes="filler, " * 5000 + "waited"),
            returned("new reason", reason="Other", notes="Hinge!", at=holdout_start),
            returned("blank notes", reason=None, notes="  "),
        ]
        data = SalesData(spark, write_tables(tmp_path, order_returns=rows))
        columns = ["order_id", "stated_reason", "predicted_reason"]

        predictions_df = return_reasons.return_reason_model(
            data.returns(), 2018
        ).select(columns)
        expected = [("no reason", None, "late"), ("new reason", "other", "defective")]
        assert_same_rows(predictions_df, expected)
        untrained_df = return_reasons.return_reason_model(data.returns(), 2000)
        assert_same_rows(untrained_df.select("predicted_reason"), [(None,)] * 4)

    def test_predicts_every_class_with_high_cardinality_labels(self, spark, tmp_path):
        labels = list(map("".join, product("abcdef", repeat=3)))[:150]
        rows = [
            returned(reason=label, notes=f"it is {label}", at=datetime(year, 1, 1))
            for label in labels
            for year in [2017] * 20 + [2018]
        ]
        predictions_df = queries.return_reason_model(
            spark, write_tables(tmp_path, order_returns=rows)
        )
        assert_same_rows(
            predictions_df.select("stated_reason", "predicted_reason"),
            zip(labels, labels),
        )


class TestSalesForecast:
    def test_outperforms_seasonal_naive_baseline(self, spark, data_root):
        forecast_pdf = queries.regional_sales_forecast(
            spark, str(data_root / "sf0.1")
        ).toPandas()
        predictions_pdf = forecast_pdf[["forecast_sales", "prior_sales"]]
        errors = predictions_pdf.sub(forecast_pdf.actual_sales, axis=0).abs().sum()
        assert len(forecast_pdf) == 48 and errors.forecast_sales < errors.prior_sales

    def test_extrapolates_trend_and_seasonality_without_leakage(self, spark, tmp_path):
        rows = [
            line(order_date=date(year, month, 9), sales=(year - 2010) * month)
            for year in range(2014, 2018)
            for month in range(1, 13)
        ]
        rows += [
            line(order_date=date(2018, 1, 9), sales=1e6),
            line(region="west", sales=1e6),
        ]
        lines_df = SalesData(spark, write_tables(tmp_path, orders_west=rows)).lines()
        expected = [
            ("West", date(2018, month, 1), 1e6 * (month == 1), 7.0 * month, 8.0 * month)
            for month in range(1, 13)
        ]
        assert_same_rows(
            forecast.regional_sales_forecast(lines_df, 2018, ["West"]), expected
        )

    def test_forecasts_without_recent_history(self, spark, tmp_path):
        rows = [
            line(order_date=date(year, 5, 9), sales=40) for year in range(2010, 2014)
        ]
        lines_df = SalesData(spark, write_tables(tmp_path, orders_west=rows)).lines()
        forecast_df = forecast.regional_sales_forecast(lines_df, 2018, ["West"]).where(
            "forecast_sales > 0"
        )
        assert_same_rows(forecast_df, [("West", date(2018, 5, 1), 0.0, 0.0, 40.0)])

    def test_is_never_null_or_negative(self, spark, tangled_dir, empty_dir):
        for data_dir in (tangled_dir, empty_dir):
            forecast_df = queries.regional_sales_forecast(spark, data_dir)
            assert (
                forecast_df.where(col("forecast_sales").between(0, 1e12)).count() == 48
            )


def test_themes_keep_informative_phrases_and_exclude_boilerplate(spark, tmp_path):
    # The notes and the approver's name are fictional.
    complaints = {
        "loose hinge": "Defective",
        "will not switch on": "Defective",
        "stuck at the depot": "Late",
        "back-order took too long": "Late",
        "got the wrong colour": "Wrong Item",
    }
    templates = [
        "{}",
        "URGENT {}",
        "Buyer says {} (case 12)",
        "{}, refund issued - Ann Lee",
    ]
    rows = [
        returned(reason=reason, notes=template.format(text))
        for complaint, reason in complaints.items()
        for text in [complaint] * 5 + ["see ticket"]
        for template in templates
    ]
    rows += [returned(reason=None, notes="Loose hinge again"), returned(notes="12")]
    themes_df = queries.return_note_themes(
        spark, write_tables(tmp_path, order_returns=rows)
    )

    expected = [
        (complaint, 20 + (complaint == "loose hinge"), reason.lower(), 1.0)
        for complaint, reason in complaints.items()
    ]
    result_df = themes_df.select("theme", "notes", "main_reason", "main_reason_share")
    assert_same_rows(result_df, [*expected, (None, 20, "defective", 0.4)])
    assert themes_df.agg(F.sum("share")).first()[0] == pytest.approx(1)


@pytest.mark.parametrize("with_reasons", [True, False])
def test_extracts_themes_with_imbalanced_or_missing_reasons(
    spark, tmp_path, with_reasons
):
    counts = {("loose hinge", "defective"): 350, ("cracked screen", "defective"): 350}
    counts["stuck at the depot", "late"] = 300
    expected = [
        (text, n, reason if with_reasons else None)
        for (text, reason), n in counts.items()
    ]
    rows = [
        returned(reason=reason, notes=text)
        for text, n, reason in expected
        for _ in range(n)
    ]
    themes_df = queries.return_note_themes(
        spark, write_tables(tmp_path, order_returns=rows)
    )
    assert_same_rows(themes_df.select("theme", "notes", "main_reason"), expected)
