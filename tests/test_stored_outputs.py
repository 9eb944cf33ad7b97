"""A result stays readable after the same job has run again."""

from __future__ import annotations

import pytest

from geoweave.plans import  tracks
from geoweave.session import latest_run, output_dir


def test_latest_run_is_the_newest_complete_one(spark, data_dir):
    assert latest_run(spark, "no_such_job", data_dir) is None
    tracks.dedupe_track_points(spark, data_dir)
    before = latest_run(spark, "track_points_clean", data_dir)
    rows = tracks.dedupe_track_points(spark, data_dir).count()
    latest = latest_run(spark, "track_points_clean", data_dir)
    assert before != latest and latest.startswith(output_dir(spark, "track_points_clean", data_dir))
    assert spark.read.parquet(latest).count() == rows
