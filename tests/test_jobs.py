"""Tests for batch job output and behavior on interruption or rerun.

All test files, including the malformed ones, are synthetic.
"""

import pytest
from fieldgauge.jobs.summary import read_text
from fieldgauge.operators.csv_profiles import file_states, find_duplicate_files
from fieldgauge.operators.states import merge_states
from fieldgauge.sources.filesystem import Folder
from fieldgauge.sources.tables import read_table

HEADER = "Name,age,salary\n"


@pytest.fixture
def folder(tables):
    return tables["awkward"]


@pytest.fixture
def rows(spark, folder):
    return read_table(spark, folder, "person_rows")


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    log_dir = Folder(spark, f"{tmp_path}/log [a]")
    assert log_dir.count(".json") == 0
    log_dir.publish("0.json", "first é")
    with pytest.raises(FileExistsError):
        log_dir.publish("0.json", "second")
    assert (log_dir.count(".json"), log_dir.read("0.json")) == (1, "first é")
