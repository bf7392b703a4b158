"""Laboratory results without a stay, and the curve of readmissions."""

import datetime as dt
import random

import pytest

from carelake.operators.intervals import latest_holder
from carelake.operators.survival import product_limit
from carelake.plans import cohort
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("query,sql", [(cohort.unlinked_lab_stays, cohort.UNLINKED_LAB_STAYS_SQL),
                                       (cohort.readmission_curve, cohort.READMISSION_CURVE_SQL)])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_query_matches_sql(spark, request, folder, query, sql):
    source = request.getfixturevalue(folder)
    assert_same(query(spark, source), duck(source, sql))


def test_holder_equals_trying_every_interval(spark):
    pick, begin = random.Random(4), dt.datetime(2100, 1, 1)
    spans = [1, 15, 16, 17, 300, 5000, 10**5, 10**7, 4 * 10**8]

    def moment():
        return begin + dt.timedelta(seconds=pick.randrange(pick.choice(spans)))

    intervals = [(i, pick.choice([1, 2, None]), moment(), moment()) for i in range(300)]
    intervals += [(i + 1000, e, a, a) for i, e, a, _ in intervals[:40]] + [(5000, 1, None, begin), (5001, 1, begin, None)]
    moments = [(i, pick.choice([1, 2, 3, None]), moment()) for i in range(300)] + [(900, 1, None)]
    moments += [(i + 2000, e, pick.choice([a, b])) for i, e, a, b in intervals[:100]]
    got = latest_holder(spark.createDataFrame(moments, "row int, who int, at timestamp"),
                        spark.createDataFrame(intervals, "stay int, who int, since timestamp, until timestamp"),
                        "who", "at", "since", "until", "stay")
    want = set()
    for row, who, at in moments:
        held = [(a, i) for i, e, a, b in intervals if None not in (at, who, a, b) and e == who and a <= at <= b]
        want.add((row, who, at, max(held)[1] if held else None))
    assert {tuple(r) for r in got.collect()} == want


def test_slots_are_never_broadcast(spark, capsys):
    moments = spark.createDataFrame([(1, 1, dt.datetime(2100, 1, 2))], "row int, who int, at timestamp")
    stays = spark.createDataFrame([(7, 1, dt.datetime(2100, 1, 1), dt.datetime(2100, 1, 9))],
                                  "stay int, who int, since timestamp, until timestamp")
    got = latest_holder(moments, stays, "who", "at", "since", "until", "stay")
    assert [r.stay for r in got.collect()] == [7]
    got.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_curve_by_hand(spark):
    rows = spark.createDataFrame([(2, True), (5, True), (2, False)], "day int, readmitted boolean")
    got = [tuple(r) for r in product_limit(rows).orderBy("day").collect()]
    assert got == [(2, 3, 1, 1, pytest.approx(2 / 3)), (5, 1, 1, 0, 0)]
    assert product_limit(rows.limit(0)).count() == 0
