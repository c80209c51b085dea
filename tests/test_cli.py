"""Test loading and querying the data lake through the CLI."""

import json
from pathlib import Path

import pytest
from talentlake.definitions import definition
from talentlake.inputs import input_path, read_input
from talentlake.plans.lake import Lake
from talentlake.sources.csv import write_csv
from talentlake.sources.parquet import read_table
from talentlake.views import VIEWS, WAREHOUSE_VIEWS, register_tables, view


def get_table_row_counts(spark, lake: Lake) -> dict[str, int]:
    return {name: spark.table(name).count() for name in register_tables(spark, lake)}


@pytest.fixture(scope="module")
def deliveries(spark, awkward_dir, tmp_path_factory) -> dict[str, tuple[str, str]]:
    survey_dir = str(tmp_path_factory.mktemp("survey"))
    write_csv(read_input(spark, awkward_dir, "survey_responses"), survey_dir)
    return {
        "collect-adverts": ("--advert-pages", input_path(awkward_dir, "advert_pages")),
        "collect-repositories": (
            "--repository-pages",
            input_path(awkward_dir, "repo_pages"),
        ),
        "snapshot-survey": ("--survey", survey_dir),
    }


@pytest.mark.parametrize(
    "name", [name for name in VIEWS if name not in WAREHOUSE_VIEWS]
)
def test_view_is_empty_before_ingestion(spark, tmp_path, name):
    assert view(spark, Lake(str(tmp_path)), name).isEmpty()
