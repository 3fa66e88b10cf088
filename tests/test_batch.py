"""End-to-end tests for the batch pipeline and dashboard, from text input to output files."""

import logging
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel

from loadlens import cli
from loadlens.columns import POWER
from loadlens.errors import InputError, EmptyTrainingSetError
from loadlens.jobs import discover_jobs
from loadlens.models.linear import LinearModel, load_model, save_model
from loadlens.operators import cleaning, profiles
from loadlens.plans.batch import BatchConfig, build_processed, run_batch
from loadlens.plans.dashboard import dashboard_refresh, publish
from loadlens.plans.quality_sql import CLEANING_AUDIT
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.tables import read_table
from loadlens.sources.text import TextFormat, read_logger_text, write_logger_text
from tests.brute_force import ElasticNetProblem, metrics, query_shared_input
from tests.compare import assert_same_rows, run_query
from tests.files import read_csv_rows, read_json_rows
from tests.rows import HEADER, at, values
from tests.tasks import measure_row_metrics


def generate_household_lines(count: int) -> list[str]:
    """Generate synthetic lines for one household, with no IDs and higher power in the evening."""
    timestamps = (
        at("2006-12-16 17:24") + n * timedelta(minutes=97) for n in range(count)
    )
    other_fields = "0.4;234.8;18.4;0;1;17"
    return [
        f"{ts.day}/{ts.month}/{ts:%Y;%H:%M:%S};{1 + ts.hour / 8};{other_fields}"
        for ts in timestamps
    ]


@pytest.fixture
def text_file(tmp_path):
    def write(*lines: str, name: str = "household.txt") -> str:
        (tmp_path / "text").mkdir(exist_ok=True)
        (tmp_path / "text" / name).write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / "text" / name)

    return write


@pytest.fixture
def awkward_run(spark, awkward_dir, tmp_path, out_dir) -> BatchConfig:
    config = BatchConfig(str(tmp_path / "text"), out_dir, TextFormat(multi_line=True))
    raw_df = read_table(spark, awkward_dir, "raw_readings").repartition(3)
    write_logger_text(raw_df, config.input_path, config.text_format)
    return config


def test_text_round_trip_preserves_padding_quotes_and_line_breaks(
    spark, awkward_dir, awkward_run
):
    raw_df = read_table(spark, awkward_dir, "raw_readings")
    text_df = read_logger_text(spark, awkward_run.input_path, awkward_run.text_format)
    typed_df = text_df.withColumn(
        "received_at", text_df.received_at.cast("timestamp_ntz")
    )
    assert_same_rows(typed_df, raw_df)


@pytest.mark.usefixtures("no_success_markers")
def test_batch_writes_consistent_outputs(spark, awkward_dir, awkward_run, out_dir):
    summary = run_batch(spark, awkward_run).first().asDict()
    audit = (
        run_query(awkward_dir, CLEANING_AUDIT)
        .drop_columns("received_month")
        .to_pandas()
        .sum()
    )
    assert read_json_rows(out_dir, "audit") == [audit.to_dict()]

    processed_df = spark.read.parquet(OutputPaths(out_dir).processed)
    holdout_df = processed_df.where(
        awkward_run.holdout.is_test(("meter_id", "date_time"))
    )
    cleaned_pdf = query_shared_input(awkward_dir, "cleaned")
    test_pdf = cleaned_pdf[cleaned_pdf.line_id.isin(values(holdout_df, "line_id"))]
    train_pdf = cleaned_pdf.drop(test_pdf.index)
    counts = {
        "raw_rows": 900,
        "clean_rows": len(cleaned_pdf),
        "train_rows": len(train_pdf),
    }
    expected = metrics(test_pdf.power, ElasticNetProblem(train_pdf).predict(test_pdf))
    assert summary == pytest.approx(
        counts | {"test_rows": len(test_pdf)} | expected, abs=1e-5
    )

    exported_pdf = read_csv_rows(out_dir, "predictions")
    assert metrics(exported_pdf[POWER], exported_pdf.prediction) == pytest.approx(
        expected, abs=1e-5
    )
    for chart, source_pdf in {
        "hourly": cleaned_pdf,
        "peak": cleaned_pdf,
        "actual_vs_predicted": test_pdf,
    }.items():
        assert sum(
            row["readings"] for row in read_json_rows(out_dir, "charts", chart)
        ) == len(source_pdf)
    axis_limits = {
        "axis_min": exported_pdf.min().min(),
        "axis_max": exported_pdf.max().max(),
    }
    assert read_json_rows(out_dir, "charts", "identity_line") == [
        pytest.approx(axis_limits)
    ]


def test_rerun_overwrites_outputs_and_dashboard_reads_them(
    spark, text_file, out_dir, capsys
):
    run_batch(
        spark, BatchConfig(text_file(HEADER, *generate_household_lines(900)), out_dir)
    )
    smaller_input_path = text_file(
        HEADER, *generate_household_lines(100), *generate_household_lines(5)
    )
    assert (
        cli.main(
            [
                "batch",
                smaller_input_path,
                out_dir,
                "--penalty",
                "0",
                "--test-share",
                "0.5",
            ]
        )
        == 0
    )
    assert "clean_rows" in capsys.readouterr().out
    (summary,) = read_json_rows(out_dir, "summary")
    assert (summary["raw_rows"], summary["clean_rows"]) == (105, 100)
    assert summary["r2"] == pytest.approx(1)
    assert (
        values(spark.read.parquet(OutputPaths(out_dir).processed), "year")
        == [2006] * 100
    )
    assert len(read_csv_rows(out_dir, "predictions")) == summary["test_rows"] > 30
    assert (
        load_model(spark, OutputPaths(out_dir).model).readings == summary["train_rows"]
    )

    assert cli.main(["dashboard", out_dir]) == 0
    (dashboard_metrics,) = read_json_rows(out_dir, "dashboard", "metrics")
    assert (
        dashboard_metrics["rmse"],
        dashboard_metrics["r2_percent"],
    ) == pytest.approx((summary["rmse"], 100))


def test_dashboard_with_and_without_model(spark, small_dir, out_dir):
    dashboard_refresh(spark, small_dir, out_dir)
    points = read_json_rows(out_dir, "dashboard", "predictions")
    assert len(points) == 1000
    assert all(point["actual"] == point["predicted"] for point in points)
    assert read_json_rows(out_dir, "dashboard", "metrics") == []
    bins = read_json_rows(out_dir, "dashboard", "distribution")
    assert sum(row["readings"] for row in bins) == len(
        query_shared_input(small_dir, "cleaned")
    )

    save_model(spark, LinearModel(1.25, ()), OutputPaths(out_dir).model)
    dashboard_refresh(spark, small_dir, out_dir)
    points = read_json_rows(out_dir, "dashboard", "predictions")
    assert {point["predicted"] for point in points} == {1.25}


@pytest.mark.parametrize("folder", ["small_dir", "empty_dir"])
def test_dashboard_cards_and_seasons_match_direct_aggregation(
    spark, request, out_dir, folder
):
    data_dir = request.getfixturevalue(folder)
    dashboard_refresh(spark, data_dir, out_dir)
    readings_df = cleaning.processed(read_table(spark, data_dir, "raw_readings"))
    for name, build_report in {
        "cards": profiles.headline,
        "seasons": profiles.by_season,
    }.items():
        expected = [
            pytest.approx(row.asDict()) for row in build_report(readings_df).collect()
        ]
        assert read_json_rows(out_dir, "dashboard", name) == expected


def test_batch_with_custom_features(spark, text_file, out_dir):
    currents = {minute: minute % 17 + 1 for minute in range(60)}
    lines = [
        f"1/1/2021;00:{n:02}:00;{0.23 * amps};0;230;{amps}"
        for n, amps in currents.items()
    ]
    path = text_file(HEADER, *lines, "1/1/2021;01:00:00;9;0;230;?")
    cli_args = ["--penalty", "0", "--features"]
    assert (
        cli.main(["batch", path, out_dir, *cli_args, "global_intensity,day_of_month"])
        == 0
    )
    (summary,) = read_json_rows(out_dir, "summary")
    assert (summary["clean_rows"], summary["train_rows"] + summary["test_rows"]) == (
        61,
        60,
    )
    assert summary["rmse"] == pytest.approx(0, abs=1e-6)
    assert cli.main(["batch", path, out_dir, *cli_args, "season"]) == 1


def test_processed_table_is_scanned_at_most_three_times(
    spark, text_file, out_dir, caplog
):
    row_count = 40_000
    lines = [
        f"{n % 7 + 1}/1/2021;{n // 3600:02}:{n // 60 % 60:02}:{n % 60:02};{n % 5};0;230;1"
        for n in range(row_count)
    ]
    config = BatchConfig(text_file(HEADER, *lines), out_dir)
    with caplog.at_level(logging.WARNING, "loadlens"):
        assert (
            measure_row_metrics(spark, lambda: run_batch(spark, config)).read
            < (1 + 3.3) * row_count
        )
    output_paths = OutputPaths(out_dir)
    assert (
        measure_row_metrics(
            spark,
            lambda: publish(spark.read.parquet(output_paths.processed), output_paths),
        ).read
        < 3.3 * row_count
    )


def test_batch_exports_spark_ml_model_for_scoring(
    spark, text_file, out_dir, tmp_path, caplog
):
    input_path = text_file(HEADER, *generate_household_lines(200))
    model_dir = f"{out_dir}/spark_ml/model"
    assert cli.main(["batch", input_path, out_dir, "--spark-ml-folder"]) == 0
    preview_row_counts = {
        lines[0]: len(lines) - 2
        for lines in map(str.splitlines, caplog.messages)
        if "columns:" in lines[0]
    }
    assert preview_row_counts == {
        "Raw readings, in 10 columns:": 5,
        "Predictions, in 2 columns:": 10,
    }

    assert cli.main(["score", input_path, model_dir, str(tmp_path / "scored")]) == 0
    expected_df = PipelineModel.load(model_dir).transform(
        spark.read.parquet(OutputPaths(out_dir).processed)
    )
    exported_pdf = read_csv_rows(str(tmp_path), "scored", "predictions")
    assert sorted(exported_pdf.prediction) == pytest.approx(
        values(expected_df, "prediction")
    )


@pytest.mark.parametrize(
    ("padded", "split_bytes"), [("a.txt", "128m"), ("b.txt", "128m"), ("b.txt", "700")]
)
def test_deduplication_keeps_first_line_by_file_name_regardless_of_file_and_split_size(
    spark, configure, text_file, tmp_path, padded, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    for name, power in (("a.txt", 1), ("b.txt", 9)):
        filler_lines = generate_household_lines(100 if name == padded else 30)
        duplicates = [
            f"1/1/2021;00:00:00;{power + offset};0;230;1" for offset in (0, 1)
        ]
        text_file(
            HEADER,
            *filler_lines[:20],
            duplicates[0],
            *filler_lines[20:],
            duplicates[1],
            name=name,
        )
    cleaned_df = cleaning.processed(read_logger_text(spark, str(tmp_path / "text")))
    assert values(cleaned_df.where("year = 2021"), POWER) == [1.0]


def test_preserves_extra_columns(spark, text_file, out_dir):
    path = text_file(
        f"{HEADER};Firmware v1.2", f"{generate_household_lines(1)[0]};beta"
    )
    processed_df, _ = build_processed(spark, BatchConfig(path, out_dir))
    row = processed_df.first()
    assert (row["Firmware v1.2"], row.sub_metering_3, row.voltage) == (
        "beta",
        "17",
        234.8,
    )


def test_reads_headerless_text_with_custom_delimiter(spark, text_file):
    path = text_file(generate_household_lines(1)[0].replace(";", ","))
    raw_df = read_logger_text(spark, path, TextFormat(",", header=False), meter_id=7)
    assert values(raw_df, "meter_id", "reading_date", "voltage") == [
        (7, "16/12/2006", "234.8")
    ]


def test_mismatched_headers_fail_instead_of_shifting_columns(
    spark, text_file, tmp_path
):
    text_file(HEADER, *generate_household_lines(3), name="a.txt")
    text_file(
        HEADER.replace("Date;Time", "Time;Date"),
        *generate_household_lines(1),
        name="b.txt",
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_logger_text(spark, str(tmp_path / "text")).collect()


@pytest.mark.parametrize(
    ("lines", "error", "message"),
    [
        ([], InputError, "empty"),
        ([HEADER], InputError, "empty"),
        (
            ["Date;Global_active_power", "1/1/2021;1"],
            InputError,
            "Time.*Voltage.*Global_intensity",
        ),
        (
            [HEADER, "1/1/2021;00:00:00;?"],
            EmptyTrainingSetError,
            "hour.*global_active_power",
        ),
    ],
)
def test_batch_fails_on_invalid_input(spark, text_file, out_dir, lines, error, message):
    with pytest.raises(error, match=message):
        run_batch(spark, BatchConfig(text_file(*lines), out_dir))


def test_batch_fails_on_missing_path(spark, tmp_path, out_dir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_batch(spark, BatchConfig(str(tmp_path / "absent"), out_dir))
    assert cli.main(["batch", str(tmp_path / "absent"), out_dir]) == 1


def test_smoke_check_previews_and_counts_rows(spark, text_file, caplog, capsys):
    with caplog.at_level(logging.INFO):
        assert (
            cli.main(["smoke", text_file(HEADER, *generate_household_lines(30))]) == 0
        )
    assert "date_time, hour, day_of_week" in caplog.text
    (preview,) = [
        message for message in caplog.messages if message.startswith("First rows")
    ]
    assert len(preview.splitlines()) == 12
    assert "|30 " in capsys.readouterr().out


def test_cli_lists_and_runs_jobs(spark, small_dir, out_dir, capsys):
    assert cli.main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    assert cli.main(["run", "hourly_profile", small_dir, "--save", out_dir]) == 0
    assert spark.read.parquet(out_dir).count() == 24
    assert cli.main(["run", "hourly_profile", small_dir, "--interval", "1 minute"]) == 1


def test_cli_prints_description_for_every_job(capsys):
    for job_name in discover_jobs():
        assert cli.main(["jobs", job_name]) == 0
        summary, _, details = capsys.readouterr().out.partition("\n\n")
        assert summary and details
