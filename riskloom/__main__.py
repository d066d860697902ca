"""Command-line interface for the three pipeline stages: ``python -m riskloom --help``."""

import argparse
from collections.abc import Sequence

from riskloom.datasets import DATASETS
from riskloom.plans import layout
from riskloom.plans.explanation import run_explanation
from riskloom.plans.modelling import run_modelling
from riskloom.plans.preparation import RAW_INPUTS, run_preparation
from riskloom.plans.stages import run_stages
from riskloom.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Prepare fraud data, compare models, explain them."
    )
    parser.add_argument(
        "stage",
        choices=[*layout.STAGES, "all"],
        help="'all' skips the stages that have finished",
    )
    parser.add_argument(
        "--raw", help="folder of the raw inputs; needed for 'prepare' and 'all'"
    )
    parser.add_argument(
        "--processed", required=True, help="folder for the processed tables"
    )
    parser.add_argument(
        "--reports", required=True, help="folder for reports, chart data and forests"
    )
    for name in RAW_INPUTS:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            metavar="FILE",
            help=f"default: {name}.parquet or .csv",
        )
    parser.add_argument(
        "--accept-numeric",
        action="store_true",
        help="read plain numbers as IPv4 addresses too",
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks in CSV fields; files aren't split",
    )
    parser.add_argument(
        "--address-order",
        action="store_true",
        help="store the enriched purchases sorted by address",
    )
    parser.add_argument(
        "--max-rows",
        type=int,
        help="train on a stratified sample of this size instead of all rows",
    )
    parser.add_argument(
        "--refit",
        action="store_true",
        help="for 'explain': fit new forests instead of loading them",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.stage in ("prepare", "all") and not args.raw:
        parser.error(f"'{args.stage}' needs --raw")
    output_dirs = (args.processed, args.reports)
    prepare_options = {
        "file_names": {
            name: vars(args)[name] for name in RAW_INPUTS if vars(args)[name]
        },
        "accept_numeric": args.accept_numeric,
        "multi_line": args.multi_line,
        "address_order": args.address_order,
    }

    spark = build_session()
    if args.stage == "prepare":
        run_preparation(spark, args.raw, *output_dirs, **prepare_options)
    elif args.stage == "model":
        run_modelling(spark, *output_dirs, max_rows=args.max_rows)
    elif args.stage == "explain":
        model_paths = {
            dataset.name: layout.forest_path(args.reports, dataset)
            for dataset in DATASETS
        }
        run_explanation(
            spark, *output_dirs, None if args.refit else model_paths, args.max_rows
        )
    else:
        run_stages(
            spark, args.raw, *output_dirs, **prepare_options, max_rows=args.max_rows
        )
    print(
        f"Finished: {', '.join(layout.finished_stages(spark, args.reports))}. Reports are in {args.reports}"
    )


if __name__ == "__main__":
    main()
