from orderflow.operators.differences import changed_rows
from orderflow.plans import fact_queries as fq


def test_only_changed_rows_are_found(spark):
    old = {1: ("a", 1), 2: (None, 2), 3: ("c", None), 4: ("d", 4), 6: (None, 6), 8: (None, None)}
    new = {1: ("a", 1), 2: ("b", 2), 3: (None, None), 5: ("e", 5), 6: ("6", None), 8: (None, None)}
    one, other = (spark.createDataFrame([(k, *v, "x") for k, v in side.items()], "id long, name string, n int, loaded string") for side in (old, new))
    want = {(k, *[v for pair in zip(old.get(k, (None, None)), new.get(k, (None, None))) for v in pair]) for k in old | new if old.get(k) != new.get(k)}
    for buckets in (1, 3, 1000):
        assert set(map(tuple, changed_rows(one, other, "id", ["name", "n"], buckets).collect())) == want
    assert changed_rows(one, one, "id", ["name", "n"]).collect() == []


def test_corrections_that_move_lead_times(spark, data_root):
    root = f"{data_root}/sf0.01"
    old, new = ({r["order_id"]: (r["ordered_at"], r["first_shipped_at"], r["lead_days"]) for r in load(spark, root).collect()}
                for load in (fq.lead_time_fact_load, fq.fact_load_after_corrections))
    corrected = {r[0] for r in spark.read.parquet(f"{root}/order_corrections.parquet").where("ordered_at is not null").select("order_id").collect()}
    found = {r["order_id"]: r for r in fq.correction_impact(spark, root).collect()}
    assert set(found) == {k for k in old | new if old.get(k) != new.get(k)} and found and set(found) <= corrected
    for k, r in found.items():
        assert (r["old_ordered_at"], r["old_first_shipped_at"], r["old_lead_days"]) == old.get(k, (None,) * 3)
        assert (r["new_ordered_at"], r["new_first_shipped_at"], r["new_lead_days"]) == new.get(k, (None,) * 3)
        assert r["shift_days"] == (new[k][2] - old[k][2] if k in old and k in new else None)
