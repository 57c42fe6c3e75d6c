"""When tickets whose customer waits raise an alert, and that no ticket costs a call of Python."""

from __future__ import annotations

from docmart.streaming.waiting import HOUR, VERSIONS, due_alerts, versions_in_force

NEW = "ticket_id string, seq long, extracted long, waiting long"


def test_alerts_come_when_a_message_is_a_day_old(spark, capsys):
    # Made up for the test: tickets answered late, answered just in time, and not at all.
    first = spark.createDataFrame([
        ("late", 1, HOUR, 0), ("late", 5, 30 * HOUR, None), ("in time", 2, 2 * HOUR, 0), ("in time", 6, 24 * HOUR, None),
        ("never", 4, 3 * HOUR, HOUR // 2), ("never", 3, 4 * HOUR, None), (None, 7, HOUR, 0)], NEW)
    versions = versions_in_force(spark.createDataFrame([], VERSIONS), first)
    assert [tuple(r) for r in due_alerts(versions, 24 * HOUR).collect()] == [("late", 0, 24 * HOUR)]

    # The next batch has nothing new of the last ticket but moves the clock.
    current = versions.where("until is null").drop("until")
    later = due_alerts(versions_in_force(current, spark.createDataFrame([(None, 8, 25 * HOUR, None)], NEW)), 25 * HOUR)
    assert [tuple(r) for r in later.collect()] == [("never", HOUR // 2, 25 * HOUR)]
    later.explain()
    assert "Pandas" not in (plan := capsys.readouterr().out) and "Python" not in plan and "Window" in plan
