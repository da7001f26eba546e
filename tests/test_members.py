"""Days of service keep their sums without an aggregate below the join with members."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimlens.operators.members import member_days


def test_lines_are_summed_by_day_after_they_meet_their_member(spark):
    month, day = dt.date(2023, 1, 1), dt.date(2023, 1, 5)
    # Claims and members made up for this test.
    lines = [(1, month, " p ", Decimal("5.00")), (1, month, "P", Decimal("-7.00")), (2, month, "P", None), (3, month, "P", Decimal("1.00"))]
    clean = spark.createDataFrame(lines, "claim_id long, month date, payer string, paid_amount decimal(18,2)")
    members = spark.createDataFrame([(1, 10, day), (2, 20, day)], "claim_id long, member_id long, service_date date")
    days = member_days(clean, members)
    found = {row.member_id: (row.payer, row.net, row.paid) for row in days.collect()}
    assert found == {10: ("P", Decimal("-2.00"), True), 20: ("P", Decimal("0.00"), False), None: ("P", Decimal("1.00"), True)}
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1 and plan.index("Aggregate [") < plan.index("Join LeftOuter")
