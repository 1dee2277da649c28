"""The stored retention state: days folded one by one. All rows are made up for the tests."""

import datetime as dt

from dailymart.operators import retention
from dailymart.plans import incremental

DAYS = [dt.date(2024, 3, d) for d in range(4, 10)]  # one week


def test_a_week_is_not_written_anew_for_every_day(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(incremental, "DAYS_KEPT_APART", 3)
    rows = [(d, dt.datetime.combine(d - dt.timedelta(days=7 * (c == 2)), dt.time(9)), c, 7, "refunded" if c == 1 else None, c + 1)
            for d in DAYS for c in range(3)]
    lines = spark.createDataFrame(rows, "ds date, date_time timestamp_ntz, customer_id long, item_id long, status string, payment_amount long")
    lines = lines.withColumn("payment_amount", lines.payment_amount.cast("decimal(10,2)"))
    state = incremental.RetentionState(spark, scratch_dir)
    orders = incremental.orders_by_day(lines)
    written = set()
    for i, day in enumerate(DAYS):
        assert state.fold(orders, [day])
        assert not state.fold(orders, [day])
        so_far = lines.where(lines.ds <= day)
        columns = incremental.STEP1.fieldNames()
        assert sorted(map(tuple, state.customer_weeks().collect())) == sorted(map(tuple, retention.customer_week_orders(so_far).select(*columns).collect())), i
        written |= set(state.store.state().days.get(incremental.TABLE, {}).values())
    assert written == {4}
    assert sorted(map(tuple, state.published().collect())) == sorted(map(tuple, retention.customer_retention(lines).collect()))
