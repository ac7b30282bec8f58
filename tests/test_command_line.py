"""End-to-end CLI tests using the example configuration and very small models."""

import json
from pathlib import Path

import pandas as pd
import pytest
from clickloom.cli import main, get_builtin_jobs
from clickloom.plans import search

EXAMPLES = Path(__file__).parent.parent / "examples"
TINY_MODEL_SETTINGS = {"max_trees": 2, "positive_weight": None}
RECIPE = {
    "offered": ["app", "ip_clicks"],
    "first_layer": {"depth3": TINY_MODEL_SETTINGS},
    "second_layer": {"depth3": TINY_MODEL_SETTINGS, "depth5": TINY_MODEL_SETTINGS},
    "weights": {"depth3": 3, "depth5": 1},
    "positive_share": 0.2,
    "out_of_fold": True,
}


def test_jobs_are_listed_and_run_by_name(spark, small_data, tmp_path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_builtin_jobs())
    main(["run", "class_counts", small_data, f"--output={tmp_path}/counts"])
    assert pd.read_parquet(tmp_path / "counts").clicks[0] > 0
