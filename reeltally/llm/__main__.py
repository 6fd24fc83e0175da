"""Run one corpus plan over a data folder: ``python -m reeltally.llm --help`` lists them."""

import argparse
import inspect
from collections.abc import Sequence

from reeltally.llm import plans
from reeltally.session import build_session

_PLANS = (
    plans.page_main_texts,
    plans.web_archive_round_trip,
    plans.quality_outliers,
    plans.near_duplicate_groups,
    plans.benchmark_contamination,
    plans.personal_data_spans,
    plans.secret_spans,
    plans.packed_sequences,
    plans.token_shard_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan selected on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="reeltally.llm")
    subcommands = parser.add_subparsers(required=True, metavar="plan")
    for plan in _PLANS:
        subparser = subcommands.add_parser(plan.__name__, help=inspect.getdoc(plan))
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(build_session("reeltally"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
