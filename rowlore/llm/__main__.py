"""Run one corpus job, and write its result as a new Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from rowlore.llm import jobs
from rowlore.session import start_session
from rowlore.sources.files import scratch_scope

JOBS = [
    jobs.document_languages,
    jobs.quality_scores,
    jobs.texts_without_boilerplate,
    jobs.near_duplicate_groups,
    jobs.token_digests,
    jobs.packed_pieces,
    jobs.document_shards,
    jobs.approximate_neighbours,
    jobs.exact_neighbours,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m rowlore.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("data", help="the folder that holds the input tables")
        job_parser.add_argument("result", help="a path that doesn't exist yet")
        job_parser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    with scratch_scope():
        arguments.job(start_session(arguments.master), arguments.data).write.parquet(
            arguments.result
        )


if __name__ == "__main__":
    main()
