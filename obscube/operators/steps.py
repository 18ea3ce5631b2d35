"""Select which time steps of each window to keep."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from obscube.functions.columns import KEPT
from obscube.operators.windows import with_positions
from obscube.specs import WindowSpec, step_selection

# Start index of each selection in a window of `_steps` steps. A negative start keeps fewer steps than the limit.
_START_SQL_BY_SELECTION = {
    "first": "0",
    "last": "_steps - {limit}",
    "past_to_center": "_steps div 2 + 1 - {limit}",
    "centered": "_steps div 2 - least({limit}, _steps) div 2",
}


def select_steps(
    windows: DataFrame,
    limit: int,
    selection: str = "first",
    cut_as: WindowSpec | None = None,
) -> DataFrame:
    """Keep at most ``limit`` time steps per window and reindex ``time_i`` from 0.

    ``first`` and ``last`` take the earliest and latest steps. ``past_to_center`` ends at the middle step, so it
    may return fewer. ``centered`` surrounds the middle step, with one extra past step when ``limit`` is even.
    The latter two are rejected if ``cut_as``, the spec used to extract the windows, is asymmetric.
    """
    return (
        flag_selected_steps(windows, limit, step_selection(selection, cut_as))
        .where(KEPT)
        .drop(KEPT)
    )


def flag_selected_steps(windows: DataFrame, limit: int, selection: str) -> DataFrame:
    """Like ``select_steps``, but flag rows instead of filtering them, for stages that need the whole window."""
    return _with_kept_flag(
        _with_step_count(windows).selectExpr("*", _start_index_sql(limit, selection)),
        limit,
    )


def compare_selections(
    windows: DataFrame,
    limit: int,
    selections: Sequence[str],
    cut_as: WindowSpec | None = None,
) -> DataFrame:
    """Return the rows that each ``selection`` keeps, in a single pass over the windows."""
    names = [step_selection(name, cut_as) for name in selections]
    starts_sql = ", ".join(
        f"struct('{name}' as selection, {_start_index_sql(limit, name)})"
        for name in names
    )
    return (
        _with_kept_flag(
            _with_step_count(windows).selectExpr("*", f"inline(array({starts_sql}))"),
            limit,
        )
        .where(KEPT)
        .drop(KEPT)
    )


def selection_slice(num_steps: int, limit: int, selection: str) -> slice:
    """Return the slice of time indices that ``select_steps`` keeps from a window of ``num_steps`` steps."""
    middle = num_steps // 2
    starts = {
        "last": num_steps - limit,
        "past_to_center": middle + 1 - limit,
        "centered": middle - min(limit, num_steps) // 2,
    }
    start = starts.get(step_selection(selection), 0)
    return slice(max(start, 0), start + limit)


def _start_index_sql(limit: int, selection: str) -> str:
    return f"int({_START_SQL_BY_SELECTION[step_selection(selection)].format(limit=int(limit))}) as _start"


def _with_step_count(windows: DataFrame) -> DataFrame:
    return with_positions(windows, ["time"]).selectExpr(
        "*", "max(time_i) over (partition by id) + 1 as _steps"
    )


def _with_kept_flag(windows: DataFrame, limit: int) -> DataFrame:
    is_selected_sql = f"time_i >= _start and time_i - _start < {int(limit)}"
    new_index_sql = "time_i - greatest(_start, 0)"
    return windows.withColumns(
        {KEPT: expr(is_selected_sql), "time_i": expr(new_index_sql)}
    ).drop("_steps", "_start")
