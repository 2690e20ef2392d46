"""Command-line interface for the pair and retail report jobs."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from basketweave.jobs.reports import Orientation, run_pair_job, run_retail_job
from basketweave.operators.supports import Share
from basketweave.sources.lines import MalformedInput


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job in the Spark session configured by ``spark-submit``."""
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    spark = SparkSession.builder.appName("basketweave").getOrCreate()
    try:
        itemsets = job(spark, **args)
    except MalformedInput as error:
        raise SystemExit(f"error: {error}") from None
    print(f"{itemsets.count()} frequent itemsets written to {args['output_path']}")


def side(text: str) -> Orientation:
    """Parse the basket orientation from its name or number."""
    return {"1": Orientation.BY_USER, "2": Orientation.BY_BUSINESS}.get(
        text
    ) or Orientation(text)


def support(text: str) -> int | Share:
    """Parse a support threshold given as a basket count (``50``) or a fraction (``1/500``)."""
    return (
        Share(one_in=int(text.removeprefix("1/")))
        if text.startswith("1/")
        else int(text)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketweave", description="Find frequent itemsets."
    )
    subparsers = parser.add_subparsers(required=True)

    pairs = subparsers.add_parser("pairs", help="mine user,business files")
    pairs.set_defaults(job=run_pair_job)
    pairs.add_argument(
        "orientation", type=side, help="baskets by 'user' (1) or by 'business' (2)"
    )

    retail = subparsers.add_parser("retail", help="mine raw retail transaction files")
    retail.set_defaults(job=run_retail_job)
    retail.add_argument(
        "larger_than", type=float, help="keep baskets with more products than this"
    )

    for job in (pairs, retail):
        job.add_argument(
            "min_support", type=support, help="a count like 50 or a share like 1/500"
        )
        job.add_argument("input_path", help="a file or a folder of files")
        job.add_argument("output_path", help="the folder to write under")
        job.add_argument(
            "--chunks", type=int, default=1, help="chunks of the first pass"
        )
        job.add_argument(
            "--strict", action="store_true", help="fail on an unusable line"
        )
    return parser
