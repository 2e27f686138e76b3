from orderflow.operators.id_filter import filter_of, maybe_in, merged, slots_for


def test_filter_finds_every_known_key_and_few_others(spark):
    known = spark.range(0, 40_000, 2).selectExpr("concat('m-', id) AS message_id")
    slots = slots_for(20_000)
    first, second = known.where("hash(message_id) % 2 = 0"), known.where("hash(message_id) % 2 <> 0")
    both = merged(filter_of(first, "message_id", slots).union(filter_of(second, "message_id", slots)))
    asked = spark.range(40_000).selectExpr("concat('m-', id) AS message_id", "id % 2 = 0 AS known", "7 AS slot").union(
        spark.createDataFrame([(None, False, 7)], "message_id string, known boolean, slot int"))
    found = {row["known"]: row["count"] for row in maybe_in(asked, "message_id", both, slots).groupBy("known").count().collect()}
    assert found[True] == 20_000
    assert found[False] < 1000
    assert both.count() <= slots


def test_filter_never_exceeds_its_bound():
    assert [slots_for(n) for n in (0, 1, 4, 5, 4000, 10**12)] == [1, 1, 1, 2, 1024, 2**20]
