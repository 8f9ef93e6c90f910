"""Command-line entry point: python -m tamiz INPUT OUTPUT [--fast] [--force] [--reports]."""

import argparse
import logging
from collections.abc import Sequence

from tamiz.models.profiles import FAST, NORMAL
from tamiz.plans.reports import write_study_reports
from tamiz.plans.study import run_study
from tamiz.session import build_session
from tamiz.sources.tables import round_doubles


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume a study and print the model ranking."""
    parser = argparse.ArgumentParser(
        prog="tamiz", description="Train and rank five screening models."
    )
    parser.add_argument(
        "input",
        help="folder with the six collections, as Parquet tables or CSV exports",
    )
    parser.add_argument(
        "output", help="folder of the study; phases that are finished there are reused"
    )
    parser.add_argument(
        "--fast", action="store_true", help="train fewer trees and epochs"
    )
    parser.add_argument("--force", action="store_true", help="run every phase again")
    parser.add_argument(
        "--reports", action="store_true", help="also write the report folder"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tamiz").setLevel(logging.INFO)
    study = run_study(
        build_session(),
        args.input,
        args.output,
        FAST if args.fast else NORMAL,
        args.force,
    )
    round_doubles(study.table("comparison", "ranking")).orderBy("rank").show()
    if args.reports:
        print(f"Reports: {write_study_reports(study, args.output)}")


if __name__ == "__main__":
    main()
