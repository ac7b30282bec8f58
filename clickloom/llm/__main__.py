"""Command line: ``python -m clickloom.llm JOB DATA_DIR OUTPUT`` runs one corpus job and writes its result."""

import argparse

from clickloom.llm import queries
from clickloom.runtime import build_session, passing_scratch
from clickloom.sources.tables import publish_table

JOBS = (
    queries.document_fingerprints,
    queries.document_shards,
    queries.byte_pair_round_trip,
    queries.unigram_token_counts,
    queries.personal_data_spans,
    queries.near_duplicate_groups,
    queries.packed_pieces,
    queries.top_inner_products,
    queries.token_file_round_trip,
    queries.predicted_languages,
)


def main(argv: list[str] | None = None) -> None:
    """Run a job. Spark settings come from ``spark-submit`` or the cluster defaults."""
    parser = argparse.ArgumentParser(prog="clickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "data_dir", help="folder with documents.parquet or embeddings.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with passing_scratch(spark):
        print(
            f"{publish_table(args.job(spark, args.data_dir), args.output).count()} rows in {args.output}"
        )


if __name__ == "__main__":
    main()
