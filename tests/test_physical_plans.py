"""The plans have the shape that large inputs need."""

import pytest

from obscube import cluster
from obscube.operators import channels as channel_steps
from obscube.queries import alignment, channels, matching, products, reports
from tests.builders import configured


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    def plan(job):
        return (
            job(spark, f"{data_root}/sf0.001")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    with configured(spark, {"spark.sql.maxMetadataStringLength": 5000}):
        yield plan


@pytest.mark.parametrize(
    "job",
    [
        matching.nearest_cell,
        matching.lookback_windows,
        alignment.regrid_linear,
        reports.validate_model_temperature,
    ],
)
def test_joins_are_equi_joins_in_the_jvm(plan_of, job):
    plan = plan_of(job)
    assert not [
        word
        for word in ("NestedLoop", "Cartesian", "SinglePartition", "Python", "InArrow")
        if word in plan
    ]


@pytest.mark.parametrize(
    "job",
    [
        channels.prepare_product,
        channels.prepare_product_all_options,
        channels.coverage_filter,
        channels.select_time_ends,
    ],
)
def test_channel_steps_share_one_shuffle(plan_of, job, monkeypatch):
    earlier_plans = []

    def recorded(step):
        def run(table, *rest):
            earlier_plans.append(table._jdf.queryExecution().executedPlan().toString())
            return step(table, *rest)

        return run

    for step in (channel_steps.materialized, channel_steps.monthly_means):
        monkeypatch.setattr(channel_steps, step.__name__, recorded(step))
    assert sum(plan.count("Exchange") for plan in [plan_of(job), *earlier_plans]) == 1


@pytest.mark.parametrize(
    "job", [channels.positive_quantile_floor, channels.monthly_anomaly]
)
def test_fitted_statistics_are_applied_without_a_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize(
    ("job", "filters"),
    [
        (
            products.subset_grid,
            [
                "GreaterThanOrEqual(latitude,37.1)",
                "LessThanOrEqual(time,",
                "LessThanOrEqual(depth,2.0)",
            ],
        ),
        (
            matching.lookback_windows,
            [
                "EqualTo(depth,0.5)",
                "GreaterThanOrEqual(longitude,",
                "LessThanOrEqual(time,",
            ],
        ),
    ],
    ids=["user bounds", "box around the windows"],
)
def test_bounds_reach_the_scan(plan_of, job, filters):
    pushed = plan_of(job).partition("PushedFilters")[2].partition("ReadSchema")[0]
    assert [condition for condition in filters if condition not in pushed] == []


def test_floors_by_step_come_back_without_shuffling_the_windows(plan_of):
    plan = plan_of(channels.floor_per_step)
    assert (
        "BroadcastHashJoin" in plan
        and "Exchange" not in plan.partition("BroadcastExchange")[0]
    )


def test_floors_too_many_to_broadcast_are_joined_with_a_salt(plan_of, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_KEYS", 0)
    first_join = next(
        line for line in plan_of(channels.floor_per_step).splitlines() if "Join" in line
    )
    assert "_salt" in first_join
