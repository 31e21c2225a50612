"""The behaviour message codec: encoding then parsing gives the rows back; malformed values are set aside."""

from pyspark.sql import functions as F

from eventlens.sources import topic
from tests.builders import T0, read


def test_values_round_trip(spark):
    rows = [(1, 42, 2, "pv", T0), (9000001, 15000006, 3579, " pv", T0 + 1), (7, 1, 0, "PV", T0 + 2),
            (2**40, 3, 12, "click", T0 + 3)]
    behavior = read(spark, "behavior_log", rows)
    values = topic.behavior_values(behavior)
    assert [r.value for r in values.orderBy("seq").collect()][:2] == [
        f"1,42,2,pv,{T0}", f"9000001,15000006,3579, pv,{T0 + 1}"]
    messages = values.select(F.col("seq").alias("offset"), "value")
    parsed = topic.parse_values(messages)
    back = sorted((r.user_id, r.item_id, r.category_id, r.behavior, r.ts, r.msg_offset) for r in parsed.collect())
    want = sorted((r.user_id, r.item_id, r.category_id, r.behavior, r.ts, r.seq) for r in behavior.collect())
    assert back == want


def test_malformed_values_are_set_aside(spark):
    # Made-up message values, some deliberately broken.
    values = ["1,2,3,pv,1709510400", "1,2,3,pv", "x,2,3,pv,1709510400", "1,2,3,,1709510400",
              "1,2,3,pv,1709510400,extra", "", "1,2,3,a,b"]
    messages = spark.createDataFrame(list(enumerate(values)), "offset BIGINT, value STRING")
    assert [r.msg_offset for r in topic.parse_values(messages).collect()] == [0]
    assert sorted(r.msg_offset for r in topic.unparsable_values(messages).collect()) == [1, 2, 3, 4, 5, 6]


def test_rejects_are_found_among_equal_offsets_of_other_partitions(spark):
    # Made-up message values; offsets count anew in every partition.
    messages = spark.createDataFrame([(0, "1,2,3,pv,1709510400"), (0, "broken"), (1, None)], "offset BIGINT, value STRING")
    assert sorted(r.msg_offset for r in topic.unparsable_values(messages).collect()) == [0, 1]
