"""Tests that streaming jobs neither lose nor duplicate rows when Spark replays a micro-batch."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from obscube.operators.anchors import build_anchors
from obscube.operators.grids import Grid
from obscube.specs import ProductSpec, SheetSpec, WindowSpec
from obscube.streaming.matching import CoverageTracker, match_point_stream
from obscube.streaming.replay import (
    process_available_files,
    replay,
    create_streaming_session,
)
from obscube.streaming.stores import maintain_climatology, maintain_observations
from tests.builders import (
    POINT_SCHEMA,
    day,
    make_df,
    collect_column,
    product,
    make_time_series,
    stop_before_publishing,
    collect_tuples,
)

WINDOW = WindowSpec(lat_reach=1, lon_reach=1, shape=(3, 3))


class StreamingJobHarness:
    """Feeds rows to a streaming job, restarting it from its checkpoint each time."""

    def __init__(self, folder: Path, job):
        self.folder, self.job = folder, job

    def deliver(self, df):
        self.rows = df
        df.write.mode("append").parquet(str(self.folder / "inbox"))
        self.restart()

    def restart(self):
        input_dir = str(self.folder / "inbox")
        checkpoint_dir = str(self.folder / "checkpoint")
        process_available_files(
            self.rows.sparkSession,
            input_dir,
            self.rows.schema,
            self.job,
            checkpoint_dir,
        )

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash between the sink write and Spark's checkpoint commit."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
        self.restart()


def test_streamed_points_are_stored_exactly_once(spark, run, tmp_path):
    store = run.matches("p")
    grid = Grid.of(product(spark, range(5), range(5), range(3)))
    harness = StreamingJobHarness(
        tmp_path, lambda stream: match_point_stream(stream, grid, WINDOW, store)
    )
    harness.deliver(
        make_df(
            spark,
            POINT_SCHEMA,
            [(1, 2, 2, day(1)), (1, 2, 2, day(1)), (2, 0, 2, day(1))],
        )
    )
    with stop_before_publishing("anchors"):
        points = [(1, 2, 2), (3, 1, 1), (4, 9, 9), (5, None, 1)]
        harness.deliver(
            make_df(spark, POINT_SCHEMA, [(*point, day(1)) for point in points])
        )
    harness.restart()
    harness.repeat_last_batch()
    assert collect_tuples(store.read().groupBy("id").count()) == [(1, 27), (3, 27)]
    assert collect_column(store.unmatched.read(), "id") == [2, 4]
    assert store.finished()

    StreamingJobHarness(tmp_path / "new_checkpoint", harness.job).deliver(
        make_df(spark, POINT_SCHEMA, [(3, 1, 1, day(1)), (6, 1, 1, day(1))])
    )
    assert collect_tuples(store.read().groupBy("id").count()) == [
        (1, 27),
        (3, 27),
        (6, 27),
    ]
    with pytest.raises(ValueError, match="fixed window shape"):
        match_point_stream(harness.rows, grid, replace(WINDOW, shape=None), store)


def test_coverage_is_updated_after_each_batch(spark, run, tmp_path):
    cells_df = product(
        spark, range(3), range(3), range(4), lambda lat, lon, day_index: lat or None
    )
    points_df = make_df(
        spark, POINT_SCHEMA, [(1, 1, 1, day(0)), (2, 1, 1, day(0)), (3, 1, 1, day(3))]
    )
    tracker = CoverageTracker(
        build_anchors(points_df, Grid.of(cells_df).axes, WINDOW),
        run.dataset("coverage"),
    )
    harness = StreamingJobHarness(
        tmp_path, lambda stream: tracker.track(stream, ProductSpec("p"))
    )
    assert collect_column(tracker.read(), "arrived_cells") == [0, 0, 0]
    harness.deliver(cells_df.where("day(time) = 2"))
    harness.repeat_last_batch()
    assert collect_tuples(tracker.read()) == [
        (1, 18, 9, 6, False),
        (2, 18, 9, 6, False),
        (3, 18, 0, 0, False),
    ]
    harness.deliver(cells_df.where("day(time) in (1, 4)"))
    assert collect_tuples(tracker.read()) == [
        (1, 18, 18, 12, True),
        (2, 18, 18, 12, True),
        (3, 18, 9, 6, False),
    ]


def test_daily_batch_rewrites_only_affected_coverage_partitions(spark, run, tmp_path):
    cells_df = product(spark, range(3), range(3), range(9))
    coverage_table = run.dataset("coverage")
    points_df = make_df(spark, POINT_SCHEMA, [(1, 1, 1, day(1)), (2, 1, 1, day(7))])
    tracker = CoverageTracker(
        build_anchors(points_df, Grid.of(cells_df).axes, WINDOW), coverage_table
    )
    harness = StreamingJobHarness(
        tmp_path, lambda stream: tracker.track(stream, ProductSpec("p"))
    )
    harness.deliver(cells_df.where("day(time) in (2, 8)"))
    early_partition, late_partition = coverage_table.folders()
    harness.deliver(cells_df.where("day(time) = 9"))
    assert (
        early_partition in coverage_table.folders()
        and late_partition not in coverage_table.folders()
    )
    assert collect_column(tracker.read(), "arrived_cells", "id") == [9, 18]


def test_new_samples_do_not_rewrite_full_partitions(spark, run, tmp_path):
    def make_lines(ids):
        return make_df(
            spark,
            f"line long, y double, {POINT_SCHEMA}",
            [(n, 1.0, n, 0, 0, day(0)) for n in ids],
        )

    store = replace(run, incremental=True, ids_in_a_row=100).observations()
    harness = StreamingJobHarness(
        tmp_path,
        partial(
            maintain_observations, spec=SheetSpec("y", line_column="line"), store=store
        ),
    )
    harness.deliver(make_lines(range(450)))
    *full_partitions, last_partition = store.standard.folders()
    harness.deliver(make_lines(range(450, 490)))
    assert (
        len(full_partitions) == 4
        and set(full_partitions) < set(store.standard.folders())
        and last_partition not in store.standard.folders()
    )
    assert collect_column(store.read(), "id") == list(range(490))


def test_streaming_session_sets_shuffle_partitions_without_modifying_caller_session(
    spark,
):
    original_conf = spark.conf.getAll
    streaming_conf = create_streaming_session(spark, partitions=2).conf
    assert (
        spark.conf.getAll == original_conf
        and streaming_conf.get("spark.sql.shuffle.partitions") == "2"
    )
    assert (
        streaming_conf.get("spark.sql.session.timeZone")
        == original_conf["spark.sql.session.timeZone"]
    )


def test_climatology_recovers_from_interrupted_write(spark, run, tmp_path):
    table = run.dataset("means")
    harness = StreamingJobHarness(
        tmp_path, lambda stream: maintain_climatology(stream, ProductSpec("p"), table)
    )
    harness.deliver(make_time_series(spark, v=[1, float("nan")]))
    with stop_before_publishing("means"):
        harness.deliver(make_time_series(spark, v=[2, 6]))
    assert collect_tuples(table.read()) == [("v", 1, 1, 1, 1.0)]
    harness.restart()
    assert collect_tuples(table.read()) == [("v", 1, 3, 1, 3.0)]


def test_replaying_empty_input_creates_output_table(spark, run):
    table = run.dataset("means")
    job = partial(maintain_climatology, spec=ProductSpec("p"), table=table)
    replay(
        make_time_series(spark, v=[]), f"{POINT_SCHEMA}, v double", job, together=["id"]
    )
    assert table.read().count() == 0
