"""Visits, funnels, account groups and nightly tables at their edges. All rows are made up for the tests."""

import random

from eventlens.operators.components import connected_components
from eventlens.plans import logins, reports
from eventlens.session import use_checkpoint_dir
from eventlens.sources import readers
from tests.builders import SCHEMAS, T0, raw, read
from tests.helpers import spark_rows


def test_groups_match_a_plain_union_find(spark):
    use_checkpoint_dir(spark)
    r = random.Random(1)
    # a third of the users share one address, and a chain of users share one with the next
    seen = [(user, "192.0.2.1") for user in range(0, 300, 3)] + [(r.randrange(300), f"a{r.randrange(250)}") for _ in range(200)]
    seen += [(user + i, f"b{user}") for user in range(400, 440) for i in (0, 1)] + [(500, None), (501, ""), (502, "")]
    root = {user: user for user, _ in seen}
    for _ in root:
        by_address = {}
        for user, address in seen:
            if address:
                by_address[address] = min(by_address.get(address, user), root[user])
        for user, address in seen:
            root[user] = min(root[user], by_address.get(address, user)) if address else root[user]
    rows = [(user, address, "fail", T0) for user, address in seen]
    found = {x.user_id: (x.group_id, x.group_users) for x in logins.account_groups(read(spark, "login_events", rows)).collect()}
    sizes = list(root.values())
    assert found == {user: (group, sizes.count(group)) for user, group in root.items()}
    assert connected_components(spark.createDataFrame([], "a BIGINT, b BIGINT")).count() == 0


def test_a_second_report_replaces_days_and_a_second_archive_adds_only_new_events(spark, scratch_dir):
    act, day = lambda seq, user, ts: (seq, user, 1, 1, "pv", ts), 86400
    first = [act(0, 1, T0), act(1, 1, T0), act(2, 2, T0 + day)]
    logs = lambda rows: {name: readers.READERS[name](raw(spark, name, rows if name == "behavior_log" else [])) for name in SCHEMAS}
    views = lambda table: sorted(row[1:3] for row in (tuple(r) for r in table.select("report_day", "page_views", "visitors").collect()))
    assert views(reports.update_report(spark, logs(first), f"{scratch_dir}/report")) == [(1, 1), (2, 1)]
    later = [*first, act(3, 3, T0), act(4, 2, T0 + day)]
    assert views(reports.update_report(spark, logs(later), f"{scratch_dir}/report")) == [(2, 1), (3, 2)]

    for rows, expected in ((first, [(1, 0), (1, 1)]), (first, [(1, 0), (1, 1)]), (later, [(1, 1), (2, 1)])):
        found = reports.archive_logs(spark, {"behavior_log": logs(rows)["behavior_log"]}, f"{scratch_dir}/archive")
        assert sorted((r.kept, r.redelivered) for r in found.collect()) == expected
    assert len(spark_rows(spark.read.parquet(f"{scratch_dir}/archive/behavior_log"))) == 3
