"""CLI for the training data jobs: ``python -m claimtide.llm <job> --source ... --output ...``."""

import argparse
import inspect
from collections.abc import Sequence

from claimtide.llm import jobs
from claimtide.session import build_session

JOBS = (
    jobs.quality_rules,
    jobs.policy_verdicts,
    jobs.quality_training,
    jobs.quality_scores,
    jobs.simhash_duplicates,
    jobs.licence_scan,
    jobs.url_verdicts,
    jobs.archive_revisits,
    jobs.nearest_neighbours,
    jobs.token_counts,
    jobs.sentence_pieces,
    jobs.sequence_packing,
    jobs.training_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to a new directory as Parquet."""
    parser = argparse.ArgumentParser(
        prog="claimtide.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("--output", required=True, metavar="FOLDER")
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
            )
        subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    job(build_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
