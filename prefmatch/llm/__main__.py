"""Run a corpus operator on the tables in a data folder and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from prefmatch.llm import queries
from prefmatch.session import build_session

JOBS = (
    queries.identify_languages,
    queries.judge_quality,
    queries.score_toxicity,
    queries.scan_licenses,
    queries.group_near_duplicates,
    queries.mix_sources,
    queries.encode_pieces,
    queries.search_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m prefmatch.llm", description=__doc__
    )
    parser.add_argument(
        "--master",
        help="Spark's master, such as local[*]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*JOBS, queries.write_document_shards, queries.write_page_archive):
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument("data", help="the folder that holds the tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(job=job)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job in JOBS:
        args.job(spark, args.data).write.parquet(args.output)
    else:
        args.job(spark, args.data, args.output)


if __name__ == "__main__":
    main()
