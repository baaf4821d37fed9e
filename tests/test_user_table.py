"""The stored user table: any split into runs, with stops in between, gives the table of one single run."""

import pytest
from pyspark.sql import functions as F

from meterlake.operators import user_table
from meterlake.operators.user_table import refresh_users, stored_users, waiting_changes
from meterlake.sources import paths
from meterlake.sources.tables import SCHEMAS, read_table

CHANGES = "change_seq long, username string, kind string, body string"


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_splits_and_stops_change_nothing(spark, scratch, monkeypatch, sf001, folder):
    root = sf001.replace("sf0.01", folder)
    signups, changes = read_table(spark, root, "signups"), read_table(spark, root, "account_changes")
    refresh_users(spark, f"{scratch}/once", signups, changes)
    once = f"{scratch}/once"
    cuts = signups.select(F.percentile("reg_seq", [0.3, 0.6])).first()[0]
    change_cuts = changes.select(F.percentile("change_seq", [0.5, 0.5])).first()[0]
    table = f"{scratch}/split"
    for number, (upto, changed) in enumerate([*zip(cuts, change_cuts), (1e18, 1e18), (1e18, 1e18)]):
        part = signups.where(F.col("reg_seq") <= upto), changes.where(F.col("change_seq") <= changed)
        if number == 1:  # stopped after the users are written, before the version counts
            before = rows(stored_users(spark, table))
            with monkeypatch.context() as patch:
                patch.setattr(paths, "mark", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    refresh_users(spark, table, *part)
            assert paths.exists(spark, f"{table}/version=2/users/_SUCCESS")
            assert rows(stored_users(spark, table)) == before
        refresh_users(spark, table, *part)
    assert rows(stored_users(spark, table)) == rows(stored_users(spark, once))
    assert rows(waiting_changes(spark, table)) == rows(waiting_changes(spark, once))
    assert paths.current_version(spark, table) == 3  # the last run found nothing new


def test_changes_wait_for_their_account(spark, scratch):
    signup = lambda seq, name: spark.createDataFrame([(seq, name, f"{name}@x.example", "ab", '{"a": 1}', None)], SCHEMAS["signups"])
    change = lambda *rows: spark.createDataFrame(rows, CHANGES)
    record = '{"timestamp": "t", "steps": %d}'
    refresh_users(spark, scratch, signup(1, "ann"), change((1, "bob", "sync", record % 1), (2, "bob", "profile", '{"b": 2}'),
                                                           (3, "ann", "sync", "no json"), (4, None, "sync", record % 9)))
    assert [(r.username, r.records, r.last_change_seq) for r in stored_users(spark, scratch).collect()] == [("ann", [], None)]
    decided = refresh_users(spark, scratch, signup(2, "bob"), change((5, "bob", "sync", record % 2))).collect()
    assert [(r.accepted, r.user_id) for r in decided] == [(True, 2)]
    bob = stored_users(spark, scratch).where("username = 'bob'").first()
    assert ([r.steps for r in bob.records], bob.profile_json, bob.last_change_seq) == ([1, 2], '{"b": 2}', 5)
    assert [r.change_seq for r in waiting_changes(spark, scratch).collect()] == [4]
    assert not refresh_users(spark, scratch, signup(3, "ann"), change()).first().accepted
    assert user_table.stored_users(spark, scratch).count() == 2
