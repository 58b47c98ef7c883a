"""Open time, breaks in catch rates, vessel windows, projections, report matching and trip pairing, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchrecon.operators import breaks, imputation, matching, open_time, projection, vessel_windows
from catchrecon.plans.common import open_sources
from catchrecon.sources.schemas import SCHEMAS
from catchrecon.streaming.trips import streaming_trip_pairing

D = dt.datetime


def test_open_time_equals_a_timeline(spark):
    draw, start = random.Random(10), D(2021, 12, 20)
    spans = []
    for opening in range(12):
        at = start + dt.timedelta(hours=6 * draw.randrange(40))
        for _ in range(3):  # an opening's own spans don't overlap
            end = at + dt.timedelta(hours=6 * draw.randrange(1, 12))
            spans.append((23 + opening % 2, opening, at, end))
            at = end + dt.timedelta(hours=6 * draw.randrange(0, 9))
    found = {(r.mgmt_area, r.calendar_year): (r.open_hours, r.most_at_once, r.most_from) for r in open_time.area_open_time(
        spark.createDataFrame(spans, "mgmt_area int, opng_id long, start timestamp_ntz, end timestamp_ntz")).collect()}
    expected = {}
    for area in (23, 24):
        for hour in range(0, 24 * 90, 6):
            at = start + dt.timedelta(hours=hour)
            level = sum(a == area and s <= at < e for a, _, s, e in spans)
            if level:
                hours, most, since = expected.get((area, at.year), (0, 0, None))
                expected[area, at.year] = (hours + 6, max(most, level), at if level > most else since)
    assert found == expected and len(found) == 4


def cut_cost(x, starts):
    price = 2 * np.mean(np.diff(x) ** 2) / 2 * np.log(len(x)) if len(x) > 1 else 0
    return sum(((part - part.mean()) ** 2).sum() + price for part in np.split(x, starts[1:]))


def test_segments_equal_exhaustive_search():
    draw = np.random.default_rng(11)
    for n in (1, 2, 5, 9, 11):
        for _ in range(6):
            x = draw.integers(0, 3, n) / 4 + 3 * (np.arange(n) > draw.integers(n))
            cuts = [(0, *inner) for k in range(n) for inner in itertools.combinations(range(1, n), k)]
            assert breaks.segment_starts(x) == list(min(cuts, key=lambda cut: (round(cut_cost(x, cut), 9), len(cut), cut)))


def test_breaks_find_a_new_level(spark):
    days = [(7, dt.date(2022, 1, 1) + dt.timedelta(days=k), 1.0 + (k % 2) / 10 + 5 * (k >= 30)) for k in range(50)] + [(8, dt.date(2022, 1, 1), 2.0)]
    rows = sorted(map(tuple, breaks.catch_rate_breaks(spark.createDataFrame(days, "mgmt_area int, day date, x double")).collect()))
    assert [(a, str(f), str(e), n, round(x, 2)) for a, f, e, n, x in rows] == [
        (7, "2022-01-01", "2022-01-30", 30, 1.05), (7, "2022-01-31", "2022-02-19", 20, 6.05), (8, "2022-01-01", "2022-01-01", 1, 2.0)]


def test_vessel_windows_from_daily_sketches(spark):
    fished = [(23, "2021-12-31", 1), (23, "2022-01-01", 2), (23, "2022-01-07", 1), (23, "2022-01-28", 3), (24, "2022-01-07", 2), (24, "2022-01-07", 4)]
    by_area = spark.createDataFrame(fished, "mgmt_area int, day string, vessel long").groupBy("mgmt_area", F.to_date("day").alias("day")).agg(F.hll_sketch_agg("vessel", F.lit(12)).alias("vessels"))
    found = {(r.mgmt_area, str(r.day)): (r.vessels_7d, r.vessels_28d, r.vessels_season) for r in vessel_windows.rolling_vessel_count(vessel_windows.with_all_areas(by_area)).collect()}
    assert found == {(23, "2021-12-31"): (1, 1, 1), (23, "2022-01-01"): (2, 2, 1), (23, "2022-01-07"): (2, 2, 2), (23, "2022-01-28"): (1, 3, 3), (24, "2022-01-07"): (2, 2, 2),
                     (None, "2021-12-31"): (1, 1, 1), (None, "2022-01-01"): (2, 2, 1), (None, "2022-01-07"): (3, 3, 3), (None, "2022-01-28"): (1, 4, 4)}


def seasons(draw):
    """Reports of four seasons of which a tenth of each day's comes 40 days late, 8 salmon each."""
    for year in range(2019, 2023):
        for day in range(85):
            start = D(year, 6, 3) + dt.timedelta(days=day)
            for k in range(10):
                yield year * 10_000 + day * 10 + k, year, start.date(), start + dt.timedelta(days=40 if k == 0 else 1, hours=3)


def test_projection_learns_from_past_seasons_only(spark):
    rows = list(seasons(random.Random(12)))
    catch = spark.createDataFrame([(row[0], 23, "Coho", 8.0) for row in rows], "crpt_id long, mgmt_area int, species string, kept double")

    def project(rows):
        reports = spark.createDataFrame(rows, "crpt_id long, calendar_year int, day date, received_dtt timestamp_ntz")
        return {r.calendar_year: r for r in projection.expected_final_catch(reports, catch).collect()}

    found = project(rows)
    assert sorted(found) == [2020, 2021, 2022]
    for row in found.values():
        assert row.final_kept == 6800 and row.known_kept < 6600
        assert abs(row.expected_kept - row.final_kept) < 0.2 * (row.final_kept - row.known_kept)
    later = project([(i, y, d, r + dt.timedelta(days=300) if r >= D(2021, 9, 1) else r) for i, y, d, r in rows])
    assert later[2021].expected_kept == found[2021].expected_kept


def test_reports_of_one_trip_are_matched(spark):
    draw, columns = random.Random(13), "id long, name string, day date, area long"
    trips = [(f"F{draw.randrange(10_000, 99_999)}", dt.date(2022, 5, 1) + dt.timedelta(days=draw.randrange(60)), draw.randrange(12)) for _ in range(1500)]
    logbooks = [(k, *trip) for k, trip in enumerate(trips) if k % 3]
    phoneins = []
    for k, (name, day, area) in enumerate(trips):
        wrong = {1: (name[:-1], day, area), 2: (name[0] + name[2] + name[1] + name[3:], day, area), 3: (name, day + dt.timedelta(days=1), area), 4: (name, day, None)}
        phoneins.append((10_000 + k, *wrong.get(k % 8, (name, day, area))))
    found = matching.probable_double_reports(spark.createDataFrame([*phoneins, (9, None, None, None)], columns), spark.createDataFrame(logbooks, columns)).collect()
    sure = [r for r in found if r.probability >= 0.5]
    true = sum(r.phonein_id - 10_000 == r.logbook_id for r in sure)
    assert len({r.phonein_id for r in found}) == len({r.logbook_id for r in found}) == len(found)
    assert true >= 0.95 * len(sure) and true >= 0.95 * len(logbooks)
    assert matching.probable_double_reports(spark.createDataFrame([], columns), spark.createDataFrame(logbooks, columns)).count() == 0


def trip_report(k, licence, source, received, flag=0):
    return k, 500, licence, None, flag, source, "any", None, received


def test_trips_are_paired_in_any_order_and_after_a_restart(spark, tmp_path):
    """Licence 1 is paired, 2 late, 3 overdue, 4 waiting; 5 has a flagged phone-in and 6 no phone-in."""
    rows = [trip_report(1, 1, 9, D(2022, 5, 1)), trip_report(2, 1, 3, D(2022, 5, 31)), trip_report(3, 2, 9, D(2022, 5, 1)), trip_report(4, 2, 3, D(2022, 5, 31, 1)),
            trip_report(5, 3, 9, D(2022, 5, 2)), trip_report(5, 3, 9, D(2022, 5, 2)), trip_report(6, 4, 9, D(2022, 6, 20)), trip_report(7, 5, 9, D(2022, 5, 1), 1),
            trip_report(8, 6, 3, D(2022, 5, 1)), trip_report(9, 7, 1, D(2022, 7, 1))]
    expected = {(1, D(2022, 5, 1), D(2022, 5, 31), "paired"), (2, D(2022, 5, 1), D(2022, 5, 31, 1), "late"), (3, D(2022, 5, 2), None, "overdue"), (4, D(2022, 6, 20), None, "waiting")}
    for run, order in enumerate((rows, rows[::-1])):
        source, state = f"{tmp_path}/{run}", f"{tmp_path}/state{run}"
        for part in (order[:5], order[5:]):  # the second part comes after a stop
            spark.createDataFrame(part, SCHEMAS["catch_report"]).repartition(2).write.mode("append").parquet(f"{source}/catch_report.parquet")
            found = streaming_trip_pairing(spark, source, state)
        assert {(r.lic_id, r.phonein_dtt, r.logbook_dtt, r.status) for r in found.collect()} == expected
        warned = [row.lic_id for row in spark.read.parquet(f"{state}/overdue").collect()]
        assert 3 in warned and len(set(warned)) == len(warned)


def test_boats_are_predicted_where_no_patrol_went_out(spark, sf001):
    """Hide a fifth of the patrols' counts and predict them from the fishers' effort."""
    places = imputation.fished_places(open_sources(spark, sf001)).where("counted IS NOT NULL").withColumn("true", F.col("counted")).cache()
    hidden = F.abs(F.xxhash64("pd_id", "fa_id")) % 5 == 0
    mean = places.where(~hidden).agg(F.avg("counted")).first()[0]
    found = imputation.boats_out(places.withColumn("counted", F.when(~hidden, F.col("counted")))).where(hidden & F.col("boats").isNotNull())
    error = found.agg(F.avg(F.abs(F.col("boats") - F.col("true"))).alias("own"), F.avg(F.abs(mean - F.col("true"))).alias("mean")).first()
    assert error.own < 0.5 * error["mean"]


def test_cells_share_the_boats_of_their_place(spark):
    cells = [(1, 5, 10, 1, 6.0), (1, 5, 10, 2, 6.0), (1, 5, 11, 1, 2.0), (2, 5, 10, 1, None), (2, 5, 11, 1, None), (3, 5, 10, 1, 1.0)]
    boats = spark.createDataFrame([(1, 5, 16.0, 16.0), (2, 5, None, 8.0)], "pd_id long, fa_id long, counted double, boats double")
    found = imputation.share_boats(spark.createDataFrame(cells, "pd_id long, fa_id long, lic_id long, gear int, fisher_effort double"), boats).collect()
    assert {(r.pd_id, r.lic_id, r.gear): r.boats for r in found} == {(1, 10, 1): 6, (1, 10, 2): 6, (1, 11, 1): 4, (2, 10, 1): 4, (2, 11, 1): 4, (3, 10, 1): None}
