"""Evaluate the models on held-out data against independently computed baselines."""

import numpy as np
import pytest

from skytally.models import segments as clustering
from skytally.models.forecast import airline_traffic_forecast
from skytally.models.manufacturer import manufacturer_prediction
from skytally.models.segments import airline_segments, with_segment
from skytally.sources.versioned import read_published
from skytally.statements import statement
from tests.builders import (
    to_multiset,
    day,
    flight,
    make_df,
    write_landed_tables,
    values,
)
from tests.comparison import assert_matches_sql, run_sql
from tests.odd_tables import generate_edge_case_tables


def join_with_baseline(result_df, baseline_name, data_dir, join_key):
    baseline_pdf = run_sql(statement(baseline_name), data_dir).to_pandas()
    result_pdf = result_df.toArrow().to_pandas()
    joined_pdf = result_pdf.merge(baseline_pdf, on=join_key, validate="one_to_one")
    assert len(joined_pdf) == len(result_pdf) == len(baseline_pdf)
    return joined_pdf


class TestManufacturerPrediction:
    def test_beats_per_airline_majority_class_baseline(self, spark, medium_dir, output):
        result_df = manufacturer_prediction(spark, medium_dir, output)
        joined_pdf = join_with_baseline(
            result_df, "manufacturer_baseline", medium_dir, "id"
        )
        assert joined_pdf.actual_manufacturer.equals(joined_pdf.label)
        assert joined_pdf.predicted_manufacturer.notna().all()

        labelled_pdf = joined_pdf.dropna(subset="label")
        accuracy = (labelled_pdf.predicted_manufacturer == labelled_pdf.label).mean()
        baseline_accuracy = (labelled_pdf.baseline == labelled_pdf.label).mean()
        assert accuracy > baseline_accuracy + 0.05
        metrics = read_published(spark, f"{output}/manufacturer_accuracy").first()
        assert tuple(metrics) == pytest.approx(
            (len(labelled_pdf), accuracy, baseline_accuracy)
        )

    def test_held_out_labels_do_not_leak(self, spark, tmp_path):
        train_rows = [
            flight(f"s{n}", "300", aircraft_model="Short 1") for n in range(3)
        ]
        train_rows += [
            flight(f"l{n}", "9000", aircraft_model="Long 1") for n in range(5)
        ]
        held_out_fields = {"date": day(1), "aircraft_model": "Secret 1"}
        held_out_rows = [
            flight(f"near{n}", "310", **held_out_fields) for n in range(20)
        ]
        held_out_rows += [
            flight("near-new-airline", "310", airline_icao="NEW", **held_out_fields),
            flight("far-no-model", "9100", aircraft_model="N/A"),
            flight("far-no-clues", None, airline_icao=None, **held_out_fields),
        ]
        result_df = manufacturer_prediction(
            spark, write_landed_tables(tmp_path, flight=train_rows + held_out_rows)
        )
        assert dict(result_df.drop("actual_manufacturer").collect()) == {
            row["id"]: "Short" if row["id"].startswith("near") else "Long"
            for row in held_out_rows
        }

    def test_predicts_null_without_training_data(self, spark, tmp_path):
        result_df = manufacturer_prediction(
            spark, write_landed_tables(tmp_path, flight=[flight("a")])
        )
        assert result_df.collect() == [("a", "Kestrel", None)]


class TestTrafficForecast:
    @pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
    def test_beats_hourly_mean_baseline(self, spark, request, output, tables):
        data_dir = request.getfixturevalue(tables)
        result_df = airline_traffic_forecast(spark, data_dir, output)
        joined_pdf = join_with_baseline(
            result_df, "forecast_baseline", data_dir, ["airline_icao", "hour"]
        )
        assert joined_pdf.flights_number.equals(joined_pdf.actual)
        assert (joined_pdf.forecast >= 0).all()

        rmse, baseline_rmse = (
            np.sqrt(((pred - joined_pdf.actual) ** 2).mean())
            for pred in (joined_pdf.forecast, joined_pdf.baseline)
        )
        assert rmse < baseline_rmse
        metrics = read_published(spark, f"{output}/forecast_error").first()
        assert tuple(metrics) == pytest.approx((rmse, baseline_rmse))

    def test_held_out_day_does_not_leak(self, spark, odd_dir, tmp_path):
        surge_rows = [flight(f"surge{n}", date=day(1), hour=22) for n in range(300)]
        surge_dir = write_landed_tables(
            tmp_path, flight=generate_edge_case_tables()["flight"] + surge_rows
        )
        before_df, after_df = (
            airline_traffic_forecast(spark, data_dir)
            for data_dir in (odd_dir, surge_dir)
        )
        assert to_multiset(before_df.drop("flights_number")) == to_multiset(
            after_df.drop("flights_number")
        )

    def test_failed_poll_does_not_lower_forecast(self, spark, tmp_path):
        sizes = {0: 40, 1: 40, 2: 2, 3: 40}
        rows = [
            flight(str(n), date=day(d))
            for d, size in sizes.items()
            for n in range(size)
        ]
        result_df = airline_traffic_forecast(
            spark, write_landed_tables(tmp_path, flight=rows)
        )
        assert values(result_df, "forecast") == pytest.approx([40])

    @pytest.mark.parametrize(
        "sizes",
        [
            [100] * 6 + [300] * 4,
            [100] * 8 + [300] * 2,
            [300] * 6 + [100] * 4,
            [100, 100, 1] + [100] * 7,
        ],
        ids=["step up", "late step up", "step down", "failed poll"],
    )
    def test_error_is_within_baseline_tolerance_when_traffic_changes(
        self, spark, tmp_path, sizes
    ):
        rows = [
            flight(str(n), date=day(d))
            for d, size in enumerate(sizes)
            for n in range(size)
        ]
        forecast = (
            airline_traffic_forecast(spark, write_landed_tables(tmp_path, flight=rows))
            .first()
            .forecast
        )
        assert abs(forecast - sizes[-1]) <= 1.1 * abs(np.mean(sizes[:-1]) - sizes[-1])

    def test_falls_back_to_baseline_when_model_underperforms_on_last_training_day(
        self, spark, tmp_path
    ):
        sizes = [50, 50, 50, 10, 40, 1]
        rows = [
            flight(str(n), date=day(d))
            for d, size in enumerate(sizes)
            for n in range(size)
        ]
        result_df = airline_traffic_forecast(
            spark, write_landed_tables(tmp_path, flight=rows)
        )
        assert values(result_df, "forecast") == pytest.approx([40])

    def test_returns_no_forecast_for_single_day_of_data(self, spark, tmp_path):
        assert airline_traffic_forecast(
            spark, write_landed_tables(tmp_path, flight=[flight("a")])
        ).isEmpty()


class TestAirlineSegments:
    @pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
    def test_clusters_are_compact_and_converged(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        result_df = airline_segments(spark, data_dir)
        assert_matches_sql(
            result_df.drop("segment"), statement("airline_profiles"), data_dir
        )

        result_pdf = result_df.toArrow().to_pandas()
        assert set(result_pdf.segment) == set(range(5))
        log_flight_count = np.log(result_pdf.flights_number)
        features = np.column_stack(
            [log_flight_count, result_pdf.average_km, result_pdf.regional_share]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [
                features[result_pdf.segment == segment].mean(axis=0)
                for segment in range(5)
            ]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.99
        assert squared_distances.min(axis=1).sum() <= 0.5 * (features**2).sum()

    @pytest.mark.parametrize(
        ("distances", "segments"),
        [
            ([0.1] * 7, 1),
            ([1, 1, 9], 2),
            ([1, 1.001, 1.002, 50, 9000], 5),
            ([7] * 99 + [1, 2, 3, 4], 5),
        ],
    )
    def test_low_cardinality_input_gets_one_segment_per_distinct_profile(
        self, spark, distances, segments
    ):
        schema = "flights_number long, average_km double, regional_share double"
        profiles_df = make_df(spark, schema, [(3, km, 1.0) for km in distances])
        assert set(values(with_segment(profiles_df), "segment")) == set(range(segments))

    def test_raises_when_clustering_does_not_converge(self, spark, monkeypatch):
        monkeypatch.setattr(clustering, "_MAX_ITERATIONS", 1)
        monkeypatch.setattr(clustering, "_SEEDS", [1])
        schema = "flights_number long, average_km double, regional_share double"
        with pytest.raises(RuntimeError, match="did not settle"):
            with_segment(make_df(spark, schema, [(3, km, 1.0) for km in range(50)]))
