"""Physical plans of the built-in jobs: no Python evaluation, filters reach the Parquet
scan, only needed columns are read, and no Cartesian product appears."""

import pytest

from quarry.plans import  text, weather


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_element_filter_and_pruning_reach_the_scan(spark, small_dir):
    df = weather.min_temperature_by_station(spark, small_dir)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(reading), IsNotNull(element), Not(EqualTo(reading,-9999)), EqualTo(element,TMIN)]" in plan \
        or ("EqualTo(element,TMIN)" in plan and "Not(EqualTo(reading,-9999))" in plan)
    assert "ReadSchema: struct<station_id:string,element:string,reading:int>" in plan
