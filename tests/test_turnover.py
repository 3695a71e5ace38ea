"""Tests for partitioning of the monthly turnover computation."""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from rootward.analytics.org import compute_monthly_turnover
from rootward.scale import sizes
from tests.building import make_df


def test_large_org_chart_is_split_into_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizes, "BYTES_PER_PARTITION", 4096)
    leads = [(lead_id, 0, None, None) for lead_id in range(1, 501)]
    members = [
        (-lead_id, lead_id, date(2024, 2, 1), date(2025, 3, 1))
        for lead_id in range(2, 501)
    ]
    employee_rows = [
        (0, None, None, None),
        *leads,
        *members,
        (-1, 1, date(2030, 1, 1), date(2031, 1, 1)),
    ]
    employees_df = make_df(
        spark,
        employee_rows,
        "employee_id long, manager_id long, hired_on date, left_on date",
    )
    turnover_df = compute_monthly_turnover(
        employees_df, date(2024, 1, 1), date(2025, 12, 1)
    )
    rows = sorted(turnover_df.withColumn("task", F.spark_partition_id()).collect())

    headcounts = {
        manager_id: [row.heads for row in rows if row.employee_id == manager_id]
        for manager_id in (0, 1, 2)
    }
    assert headcounts == {
        0: [500, *[999] * 13, *[500] * 10],
        1: [0] * 24,
        2: [0, *[1] * 13, *[0] * 10],
    }
    assert len(rows) == 501 * 24
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 8
