"""Command line: ingest click logs, compute features, build a submission, or run a built-in job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickloom import queries
from clickloom.plans.ingest import LOG_NAMES, ingest_archives, ingest_logs
from clickloom.plans.refresh import refresh_features
from clickloom.plans.submission import Recipe, submit
from clickloom.runtime import build_session
from clickloom.sources.archives import list_archives
from clickloom.sources.tables import publish_table
from clickloom.store.catalog import specs_from_mapping
from clickloom.store.feature_store import FeatureStore

Job = Callable[[SparkSession, str], DataFrame]


def get_builtin_jobs() -> dict[str, Job]:
    """Return the public job functions in ``clickloom.queries``, keyed by name."""
    modules = (
        f"{queries.__name__}.{module.name}"
        for module in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        if not module.endswith(".common")
        for name, function in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Spark settings come from ``spark-submit`` or the cluster defaults."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("store", help="folder of the feature store to create")
    for log in ("train", "test", "supplement"):
        ingest.add_argument(
            f"--{log}", required=True, help=f"path or pattern of the {log} log"
        )
    ingest.add_argument(
        "--format",
        choices=("zip", "parquet"),
        default="zip",
        help="zipped CSV (default) or Parquet",
    )
    ingest.add_argument(
        "--buckets",
        type=int,
        help="bucket the store by row id, for joins without a shuffle",
    )

    features = add_command("features", _features)
    features.add_argument("store", help="folder of the feature store")
    features.add_argument(
        "config",
        type=Path,
        help="local YAML or JSON file with the feature configuration",
    )

    submission = add_command("submit", _submit)
    submission.add_argument("store", help="folder of the feature store")
    submission.add_argument(
        "recipe", type=Path, help="local YAML or JSON file with the recipe"
    )
    submission.add_argument(
        "output", help="folder for the run's state, models and submission"
    )

    run = add_command("run", _run)
    run.add_argument(
        "job",
        choices=sorted(get_builtin_jobs()),
        metavar="job",
        help="a name that 'jobs' lists",
    )
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )

    add_command("jobs", _jobs)
    return parser


def _ingest(args: argparse.Namespace) -> None:
    """Merge the three click logs into a new feature store."""
    spark = build_session()
    paths = (args.train, args.test, args.supplement)
    if args.format == "zip":
        archives = list_archives(spark, dict(zip(LOG_NAMES, paths)))
        store = ingest_archives(archives, args.store, buckets=args.buckets)
    else:
        store = ingest_logs(
            *(spark.read.parquet(path) for path in paths),
            args.store,
            buckets=args.buckets,
        )
    print(f"{store.row_count} clicks in {args.store}")


def _features(args: argparse.Namespace) -> None:
    """Compute the pending features of a configuration."""
    config = _read_config(args.config)
    spark = build_session()
    store = FeatureStore(spark, args.store)
    result = refresh_features(store, specs_from_mapping(spark, config))
    for entry in result.refused.orderBy("entry_id").toLocalIterator():
        print(f"{entry.status}: {entry.entry_name}")
        if entry.not_available:
            print(f"  not available: {', '.join(entry.not_available)}")
    print(f"computed: {', '.join(result.computed) or 'nothing'}")
    print(f"available: {', '.join(store.feature_names())}")


def _submit(args: argparse.Namespace) -> None:
    """Search features, fit three layers of models and write the submission; resumes an interrupted run."""
    recipe = Recipe.from_mapping(_read_config(args.recipe))
    predictions = submit(FeatureStore(build_session(), args.store), recipe, args.output)
    print(f"{predictions.count()} predictions in {args.output}/submission")


def _run(args: argparse.Namespace) -> None:
    """Run a built-in job on a directory of tables."""
    result = get_builtin_jobs()[args.job](build_session(), args.data_dir)
    if args.output:
        print(f"{publish_table(result, args.output).count()} rows in {args.output}")
    else:
        result.show()


def _jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    print(
        "\n".join(
            f"{name:26}{job.__doc__}"
            for name, job in sorted(get_builtin_jobs().items())
        )
    )


def _read_config(path: Path) -> dict[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise SystemExit(
            "reading YAML needs PyYAML; install clickloom[yaml] or use a .json file"
        ) from error
    return yaml.safe_load(text)
