"""Reports on dates and load times do not depend on the session time zone."""

from __future__ import annotations

import pytest

from tillspark import jobs


@pytest.mark.parametrize("name", ["late_arrival_profile", "price_change_effect", "price_in_force_daily"])
def test_same_rows_in_new_york(spark, sf0001, name):
    job = getattr(jobs, name)
    def rows():
        df = job(spark, sf0001)
        return [tuple(map(str, r)) for r in df.select(*[df[c].cast("string") for c in df.columns]).collect()]

    here = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
