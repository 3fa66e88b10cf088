"""Clean, profile and forecast household electricity readings."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loadlens.columns import FEATURES
from loadlens.errors import InputError
from loadlens.jobs import discover_jobs
from loadlens.models.elastic_net import ElasticNet
from loadlens.models.store import ModelStore
from loadlens.operators.sampling import Holdout
from loadlens.operators.validation import validate_raw
from loadlens.plans import dashboard, deployment
from loadlens.plans.batch import BatchConfig, run_batch
from loadlens.plans.quality import run_smoke_check
from loadlens.session import build_session
from loadlens.sources.compaction import compact_table
from loadlens.sources.outputs import OutputPaths
from loadlens.sources.partitioned import GRAINS
from loadlens.sources.sinks import write_parquet
from loadlens.sources.text import TextFormat, read_logger_text
from loadlens.streaming.runner import StreamOptions

log = logging.getLogger("loadlens")


def _text_format(args: argparse.Namespace) -> TextFormat:
    return TextFormat(args.separator, args.header, args.multi_line)


def _run_batch_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    config = BatchConfig(
        args.input_path,
        args.out_dir,
        _text_format(args),
        Holdout(args.test_share, args.seed),
        ElasticNet(args.penalty, args.l1_share, args.max_iterations),
        tuple(args.features.split(",")),
        args.spark_ml_folder,
    )
    return run_batch(spark, config)


def _run_smoke_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_smoke_check(
        validate_raw(read_logger_text(spark, args.input_path, _text_format(args)))
    )


def _run_dashboard_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    outputs = OutputPaths(args.out_dir)
    if args.model:
        deployment.import_model(ModelStore(spark, outputs), args.model)
    return dashboard.publish(spark.read.parquet(outputs.processed), outputs)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    raw = validate_raw(read_logger_text(spark, args.input_path, _text_format(args)))
    return deployment.score_with_model_folder(
        raw, args.model, ModelStore(spark, OutputPaths(args.out_dir))
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return compact_table(spark, args.path, args.time)


def _job_arguments(args: argparse.Namespace) -> dict[str, object]:
    options = StreamOptions(interval=args.interval) if args.interval else None
    job_kwargs = {"out_dir": args.out_dir, "options": options, "grain": args.grain}
    return {name: value for name, value in job_kwargs.items() if value}


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    job_kwargs = _job_arguments(args)
    if not job_kwargs.keys() <= inspect.signature(job).parameters.keys():
        raise InputError(
            "--out-dir is for jobs that store results, --interval for streams, --grain for merges"
        )
    return job(spark, args.data_dir, **job_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--show", type=int, default=50, help="how many result rows to print"
    )
    common.add_argument(
        "--save", metavar="PATH", help="also store the whole result as Parquet"
    )

    text = argparse.ArgumentParser(add_help=False, parents=[common])
    text.add_argument("input_path", help="a file or folder of logger text")
    text.add_argument(
        "--separator", default=TextFormat.separator, help="between fields (;)"
    )
    text.add_argument(
        "--no-header", dest="header", action="store_false", help="use the usual one"
    )
    text.add_argument(
        "--multi-line", action="store_true", help="quoted fields may span lines"
    )

    parser = argparse.ArgumentParser(prog="loadlens", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    batch = commands.add_parser(
        "batch", parents=[text], help="clean text, train, evaluate, export"
    )
    batch.add_argument(
        "out_dir", help="where the results go; earlier ones are replaced"
    )
    for flag, default, help_text in (
        ("--test-share", Holdout.test_share, "the share of the readings to hold out"),
        ("--seed", Holdout.seed, "decides which readings are held out"),
        ("--penalty", ElasticNet.penalty, "how strongly the weights are shrunk"),
        ("--l1-share", ElasticNet.l1_share, "from 0 for ridge to 1 for lasso"),
        (
            "--max-iterations",
            ElasticNet.max_iterations,
            "the most steps the solver may take",
        ),
    ):
        batch.add_argument(
            flag, type=type(default), default=default, help=f"{help_text} ({default})"
        )
    batch.add_argument(
        "--features", default=",".join(FEATURES), help="the model's input columns"
    )
    batch.add_argument(
        "--spark-ml-folder", action="store_true", help="also save a PipelineModel"
    )
    batch.set_defaults(action=_run_batch_command)

    smoke = commands.add_parser(
        "smoke", parents=[text], help="check what cleaning leaves of text"
    )
    smoke.set_defaults(action=_run_smoke_command)

    dashboard_parser = commands.add_parser(
        "dashboard", parents=[common], help="publish the dashboard's data"
    )
    dashboard_parser.add_argument(
        "out_dir", help="a folder with processed readings, from a batch run or a stream"
    )
    dashboard_parser.add_argument(
        "--model", help="first put the model of this Spark ML folder into use"
    )
    dashboard_parser.set_defaults(action=_run_dashboard_command)

    score = commands.add_parser(
        "score", parents=[text], help="score text with a model trained elsewhere"
    )
    score.add_argument(
        "model", help="a Spark ML folder of assembler, scaler and linear regression"
    )
    score.add_argument(
        "out_dir", help="where the results go; earlier ones are replaced"
    )
    score.set_defaults(action=_score)

    compact = commands.add_parser(
        "compact", parents=[common], help="merge a stored table's small files"
    )
    compact.add_argument("path", help="a partitioned Parquet table")
    compact.add_argument("time", help="the column by which each file is ordered")
    compact.set_defaults(action=_compact)

    run = commands.add_parser(
        "run", parents=[common], help="run one job on a folder of tables"
    )
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see the jobs command"
    )
    run.add_argument("data_dir", help="the folder of the input tables")
    run.add_argument(
        "--out-dir", help="where the job stores its tables, and resumes from"
    )
    run.add_argument(
        "--interval", help="keep a stream running, looking for input this often"
    )
    run.add_argument(
        "--grain", choices=GRAINS, help="how finely a merged table is partitioned"
    )
    run.set_defaults(action=_run)

    jobs = commands.add_parser("jobs", help="list the jobs, or describe one")
    jobs.add_argument("job", nargs="?", choices=discover_jobs(), metavar="job")
    return parser


def _build_description(job_name: str | None) -> str:
    if job_name:
        return inspect.getdoc(discover_jobs()[job_name])
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    return "\n".join(f"{name:27}{summary}" for name, summary in summaries.items())


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        print(_build_description(args.job))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    settings = {
        key: value for key, _, value in (pair.partition("=") for pair in args.conf)
    }
    try:
        result = args.action(build_session(master=args.master, settings=settings), args)
        if args.save:
            result = write_parquet(result, args.save)
        result.show(args.show, truncate=False)
    except (InputError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
