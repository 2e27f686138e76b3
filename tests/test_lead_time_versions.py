import random
from datetime import datetime, timedelta

from orderflow import schemas
from orderflow.operators.lead_time import lead_times
from orderflow.operators.lead_time_versions import lead_time_versions, lead_times_at, ship_times
from orderflow.streaming.ship_time_stream import run_ship_time_stream


def test_versions_equal_a_load_at_every_reference_time(spark, tmp_path):
    rng = random.Random(6)
    start = datetime(2025, 3, 1)
    times = [start + timedelta(days=rng.randint(0, 150), seconds=rng.choice([0, 0, 43200])) for _ in range(80)]
    shipments = spark.createDataFrame([(k, rng.choice([1, 1, 1, 2, 3, 9]), t, None) for k, t in enumerate(times)], schemas.SHIPMENTS)
    orders = spark.createDataFrame([(1, 5, start, "Pago"), (2, 5, start + timedelta(days=70, microseconds=600_000), None), (3, 5, None, None)], schemas.SHOP_ORDERS)
    for week, part in enumerate((shipments.where("shipment_id % 2 = 0"), shipments.where("shipment_id % 2 = 1"), shipments.where("shipment_id < 20"))):
        part.coalesce(1).write.parquet(f"{tmp_path}/landing/week={week}")
    kept = run_ship_time_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/times", f"{tmp_path}/checkpoint", max_files_per_trigger=1)
    assert kept.distinct().exceptAll(ship_times(shipments)).isEmpty() and kept.distinct().count() == ship_times(shipments).count()
    versions = [tuple(row) for row in lead_time_versions(orders, kept).collect()]
    assert len({row[0] for row in versions}) == 2
    edges = {edge for row in versions for edge in row[4:]}
    moments = sorted(edges | {edge + timedelta(microseconds=d) for edge in edges for d in (-1, 1)})
    firsts = {1: set(), 2: set()}
    for row in shipments.collect():
        firsts.get(row["order_id"], set()).add(row["shipped_at"])
    for t in moments:
        want = {order: min(s for s in ships if t - timedelta(days=30) <= s <= t) for order, ships in firsts.items() if any(t - timedelta(days=30) <= s <= t for s in ships)}
        assert {row[0]: row[2] for row in versions if row[4] <= t <= row[5]} == want
    for t in moments[::60]:
        want = sorted(map(tuple, lead_times(orders, shipments, t).collect()))
        assert sorted(row[:4] for row in versions if row[4] <= t <= row[5]) == want == sorted(map(tuple, lead_times_at(orders, kept, t).collect()))
