"""The database of written tables: loads count whole or not at all, and
derived tables change when they are published."""

import pytest

from ratioflow.plans.database import Database


def ids(db, table):
    return sorted(r.id for r in db.read(table).collect())


def test_a_repeated_load_replaces_its_own_rows_only(spark):
    db = Database.fresh(spark, "t")
    db.add_load("one", {"a": spark.range(2)})
    db.add_load("two", {"a": spark.range(10, 13)})
    db.add_load("two", {"a": spark.range(20, 24)})
    assert ids(db, "a") == [0, 1, 20, 21, 22, 23]


def test_a_replacing_load_hides_earlier_ones_in_all_tables(spark):
    db = Database.fresh(spark, "t")
    db.add_load("one", {"a": spark.range(2), "b": spark.range(5)})
    db.add_load("two", {"a": spark.range(7, 8)}, replaces=True)
    db.add_load("three", {"a": spark.range(9, 10)})
    assert (ids(db, "a"), ids(db, "b")) == ([7, 9], [])


def test_a_load_stopped_at_any_point_changes_nothing(spark, monkeypatch):
    db = Database.fresh(spark, "t")
    db.add_load("one", {"a": spark.range(2), "b": spark.range(5)})
    write, written = db._write_load, []

    def stops_after(n):
        def step(table, rows, load_id):
            if len(written) == n:
                raise InterruptedError
            written.append(table)
            write(table, rows, load_id)
        return step

    for n in range(3):
        written.clear()
        monkeypatch.setattr(db, "_write_load", stops_after(n))
        with pytest.raises(InterruptedError):
            db.add_load("two", {"a": spark.range(50), "b": spark.range(50)}, replaces=True)
        assert (ids(db, "a"), ids(db, "b")) == ([0, 1], [0, 1, 2, 3, 4])
    monkeypatch.undo()
    db.add_load("two", {"a": spark.range(3), "b": spark.range(1)}, replaces=True)
    assert (ids(db, "a"), ids(db, "b")) == ([0, 1, 2], [0])


def test_adopted_files_are_the_first_load(spark, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "a.parquet"))
    db = Database.fresh(spark, "t")
    db.adopt({"a": str(tmp_path / "a.parquet")})
    db.add_load("one", {"a": spark.range(8, 9)})
    assert ids(db, "a") == [0, 1, 2, 3, 8]
    db.add_load("two", {"a": spark.range(1)}, replaces=True)
    assert ids(db, "a") == [0]
    assert spark.read.parquet(str(tmp_path / "a.parquet")).count() == 4


def test_derived_tables_change_when_published(spark):
    db = Database.fresh(spark, "t")
    db.replace("m", spark.range(3))
    version = db.build("m", spark.range(7), bucket_by="id")
    assert (len(ids(db, "m")), db.read(version).count()) == (3, 7)
    db.publish({"m": version})
    assert len(ids(db, "m")) == 7 and spark.sql(f"SELECT count(*) FROM {db.name}.m").first()[0] == 7
    assert db.tables("m*") == ["m"] and db.tables("b*") == []


def test_joins_on_the_bucket_column_leave_the_table_in_place(spark):
    db = Database.fresh(spark, "t")
    policies = db.read(db.build("p", spark.range(100).withColumnRenamed("id", "policy_id"), bucket_by="policy_id"))
    facts = spark.range(1000).selectExpr("id % 50 as policy_id", "id as amount").groupBy("policy_id").sum("amount")
    plan = policies.join(facts.hint("merge"), "policy_id", "left")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


def test_rows_of_one_load_do_not_meet_in_one_task(spark):
    """Neither choosing the loads that count nor leaving out withdrawn rows shuffles a table by load."""
    db = Database.fresh(spark, "t")
    rows = spark.range(6).selectExpr("id", "timestamp_seconds(id % 2) as ingested_at")
    db.add_load("one", {"a": rows})
    db.withdraw(spark.sql("SELECT 'one' AS load_id, timestamp_seconds(1) AS ingested_at"))
    plan = db.read("a")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning(load_id" not in plan
    assert ids(db, "a") == [0, 2, 4]
