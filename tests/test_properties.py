"""Property checks on random small inputs built by the tests."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tickerpulse.functions.timecols import local_stamp, parse_local_stamp

UTC = dt.timezone.utc
UTC8 = dt.timezone(dt.timedelta(hours=8))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(instants=st.lists(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31),
                                      timezones=st.just(UTC)), min_size=1, max_size=8))
def test_local_stamps_round_trip(spark, instants):
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    out = df.select("ts", local_stamp("ts").alias("s"), local_stamp("ts", "yyyyMMddHHmm").alias("m"))
    out = out.select("ts", "s", "m", parse_local_stamp(F.col("s"), "yyyyMMddHHmmss").alias("back"))
    for r in out.collect():
        t = r.ts.replace(tzinfo=UTC) if r.ts.tzinfo is None else r.ts
        local = t.astimezone(UTC8)
        assert r.s == local.strftime("%Y%m%d%H%M%S") and r.m == local.strftime("%Y%m%d%H%M")
        back = r.back.replace(tzinfo=UTC) if r.back.tzinfo is None else r.back
        assert back == t.replace(microsecond=0)
