"""Logs kept as comma-separated text lines."""

from eventlens.sources.text import load_text_logs, typed_lines


def test_lines_become_typed_rows_or_go_to_the_quarantine(spark, scratch_dir):
    # lines made up for the test, some of them broken on purpose
    logins = ["7,10.0.0.1,fail,1709510400", "7,10.0.0.1,fail,1709510400", "8,, Fail,1709510401", "x,1.1.1.1,fail,1709510400",
              "7,1.1.1.1,,1709510400", "7,1.1.1.1,fail", "7,1,1,fail,1709510400", "", "7,1.1.1.1,fail,99999999999999999", "7,a,fail,1.5"]
    orders = ["3,create,,1709510400", "3,pay,tx,1709510402", ",pay,tx,1709510402", "99999999999999999999,pay,tx,1709510402"]
    for name, lines in {"logins": logins, "orders": orders}.items():
        with open(f"{scratch_dir}/{name}.txt", "w") as file:
            file.write("\n".join(lines) + "\n")
    found = load_text_logs(spark, {"login_events": f"{scratch_dir}/logins.txt", "order_events": f"{scratch_dir}/orders.txt"},
                           f"{scratch_dir}/quarantine").collect()
    rows = sorted((r.log, r.user_id or r.order_id, r.ip, r.event_type, r.tx_id or "") for r in found if r.ip or r.log != "login_events")
    assert rows == [("login_events", 7, "10.0.0.1", "fail", "")] * 2 + [
        ("order_events", 3, None, "create", ""), ("order_events", 3, None, "pay", "tx")]
    assert [(r.user_id, r.event_type) for r in found if r.log == "login_events" and r.ip is None] == [(8, " Fail")]
    broken = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert sorted(r.line for r in broken) == sorted(logins[3:] + orders[2:])


def test_a_stream_of_lines_parses_alike(spark, scratch_dir):
    with open(f"{scratch_dir}/part.txt", "w") as file:
        file.write("t1,card,1709510400\n,card,1709510400\n")
    query = (typed_lines(spark.readStream.text(scratch_dir), "receipts").selectExpr("tx_id", "unix_seconds(ts) AS s")
             .writeStream.format("memory").queryName("text_receipts").trigger(availableNow=True).start())
    query.awaitTermination()
    assert [tuple(r) for r in spark.table("text_receipts").collect()] == [("t1", 1709510400)]
