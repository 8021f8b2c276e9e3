"""Command-line interface. The Spark master and configuration come from ``spark-submit`` or its defaults."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from offcentre import jobs
from offcentre.model import Algorithm
from offcentre.operators.kmeans import SEED
from offcentre.operators.mllib import sweep_k_with_mllib
from offcentre.operators.scoring import DEFAULT_RADIUS
from offcentre.operators.thresholds import RadiusRule, SigmaRule
from offcentre.operators.training import K_RANGE, sweep_k
from offcentre.plans.listing import all_jobs
from offcentre.workspace import materialize_to_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in ``argv``, which defaults to the process's command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("offcentre").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("offcentre").getOrCreate()
    match args.command:
        case "train":
            _run_training(spark, args)
        case "detect":
            _run_detection(spark, jobs.Detector.load(spark, args.model), args)
        case "train-and-detect":
            _run_detection(spark, _run_training(spark, args), args)
        case "run":
            result_df = all_jobs()[args.job](spark, args.data_dir)
            (
                materialize_to_parquet(result_df, args.output)
                if args.output
                else result_df
            ).show()


def _run_training(spark: SparkSession, args: argparse.Namespace) -> jobs.Detector:
    training = jobs.train_on_csv(
        spark,
        args.training_csv,
        args.features,
        args.algorithm,
        f"{args.output}/training",
        schema=args.schema,
        known_types=args.known_types,
        strict=args.strict,
        ks=range(args.min_k, args.max_k + 1),
        seed=args.seed,
        standardise=args.standardise,
        solver=sweep_k_with_mllib if args.mllib else sweep_k,
        preview=lambda encoded_df: encoded_df.show(),
    )
    training.labelled.show()
    return training.detector


def _run_detection(
    spark: SparkSession, detector: jobs.Detector, args: argparse.Namespace
) -> None:
    detection = jobs.detect_in_csv(
        spark,
        args.new_csv,
        detector,
        f"{args.output}/detection",
        schema=args.schema,
        known_types=args.known_types,
        strict=args.strict,
        rule=RadiusRule(args.radius) if args.sigmas is None else SigmaRule(args.sigmas),
        relearn_codes=args.relearn_codes,
        store_scores=args.sigmas is not None,
    )
    print(
        f"Found {detection.n_anomalies} anomalies; the report is in {args.output}/detection/report."
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", required=True, help="new folder for the results"
    )
    common_parser.add_argument(
        "--schema", help="CSV column types as DDL, instead of inferring them"
    )
    common_parser.add_argument(
        "--known-types",
        help="types of some columns as DDL, such as ids; the others are inferred",
    )
    common_parser.add_argument(
        "--strict", action="store_true", help="fail on a null or NaN feature"
    )

    training_parser = argparse.ArgumentParser(add_help=False)
    training_parser.add_argument("training_csv", help="CSV file or folder to train on")
    training_parser.add_argument(
        "--features",
        nargs="+",
        required=True,
        help="numeric columns, or <text column>_index",
    )
    training_parser.add_argument(
        "--algorithm",
        type=Algorithm.named,
        choices=list(Algorithm),
        default=Algorithm.BISECTING,
    )
    training_parser.add_argument("--min-k", type=int, default=K_RANGE[0])
    training_parser.add_argument("--max-k", type=int, default=K_RANGE[-1])
    training_parser.add_argument("--seed", type=int, default=SEED)
    training_parser.add_argument(
        "--standardise",
        action="store_true",
        help="measure distances in standard deviations",
    )
    training_parser.add_argument(
        "--mllib", action="store_true", help="fit each k with MLlib, one after another"
    )

    detection_parser = argparse.ArgumentParser(add_help=False)
    detection_parser.add_argument(
        "new_csv", help="CSV file or folder to search for anomalies"
    )
    detection_parser.add_argument(
        "--relearn-codes",
        action="store_true",
        help="code text by the new files' frequencies",
    )
    rule_group = detection_parser.add_mutually_exclusive_group()
    rule_group.add_argument(
        "--radius",
        type=float,
        default=DEFAULT_RADIUS,
        help="flag rows further than this from every centre",
    )
    rule_group.add_argument(
        "--sigmas",
        type=float,
        help="flag rows this many deviations above the mean distance",
    )

    parser = argparse.ArgumentParser(
        prog="offcentre", description="Find the rows that lie far from every cluster."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "train",
        parents=[training_parser, common_parser],
        help="choose k, cluster and save the model",
    )
    detect_command = subparsers.add_parser(
        "detect",
        parents=[detection_parser, common_parser],
        help="report anomalies with a saved model",
    )
    detect_command.add_argument(
        "--model", required=True, help="the training/model folder of an earlier run"
    )
    subparsers.add_parser(
        "train-and-detect",
        parents=[training_parser, detection_parser, common_parser],
        help="do both",
    )
    run_command = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of tables"
    )
    job_subparsers = run_command.add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in all_jobs().items():
        job_command = job_subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job_command.add_argument("data_dir", help="folder of Parquet tables")
        job_command.add_argument(
            "--output",
            help="new Parquet folder for the whole result; the first rows are shown",
        )
    return parser
