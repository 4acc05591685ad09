"""End-to-end tests for the analysis and the CLI."""

import math
from pathlib import Path

import pandas as pd
import pytest

from aquifold import cli
from tests.support import connect_duckdb

SMALL_PARAM_GRIDS = {
    "logistic": [{"C": 1}, {"C": 100}],
    "tree": [{"max_depth": 5}, {"max_depth": 10}, {"max_depth": None}],
    "forest": [{"n_estimators": 10}, {"max_depth": None}],
    "knn": [{"n_neighbors": 3}, {"weights": "distance"}],
}


def test_cli_lists_and_runs_queries(spark, tiny, outputs, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.get_query_registry())
    cli.main(
        ["run", "bounded_allocation", tiny, "--output", outputs.root, "--rows", "3"]
    )
    assert "problem_cost" in capsys.readouterr().out
    assert outputs.has("unsolved_problems") and outputs.folder("results").has(
        "bounded_allocation"
    )
    with pytest.raises(SystemExit):
        cli.main(["run", "bounded_allocation", tiny, "--reading", "strip"])
