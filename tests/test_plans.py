"""Physical-plan checks: per-row jobs run in the scan stage with no shuffle and no
Python, and aggregates read only the columns they use."""

from __future__ import annotations

import contextlib
import io
import re
from ridewire.operators import trip_stats as ts
from ridewire.plans import trip_reports as tr
from ridewire.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _no_python(plan: str) -> bool:
    return not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas", plan)


def test_per_ride_reports_have_no_exchange(spark, sf001):
    trips = read_table(spark, sf001, "trips")
    for df in (ts.geofence_flags(trips), ts.grid_cells(trips), ts.ride_lines(trips),
               ts.total_mismatches(trips), ts.speed_outliers(trips)):
        plan = _plan(df)
        assert "Exchange" not in plan and _no_python(plan)


def test_aggregates_prune_columns_and_combine_before_the_shuffle(spark, sf001):
    plan = _plan(tr.avg_total_per_area_hour(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == \
        ["dropOffLat", "dropOffLon", "dropOffTime", "total"]
    assert plan.count("HashAggregate") >= 2 and plan.count("Exchange hashpartitioning") == 1
    assert _no_python(plan)
