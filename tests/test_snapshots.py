import os

from claimflow.sinks import snapshots


def folders(root, version):
    return {os.path.join(d, f) for d, _, files in os.walk(snapshots.version_path(root, version)) for f in files if f.endswith(".parquet")}


def test_a_commit_writes_only_the_touched_buckets(spark, scratch):
    table = spark.range(2000).selectExpr("cast(id % 500 as string) k1", "cast(id as string) k2", "1 value")
    assert snapshots.target_commit(table, scratch, ["k1", "k2"]) == 1
    key = spark.createDataFrame([("7", "7")], "k1 string, k2 string")
    touched = snapshots.touched_buckets(key, scratch, 1)
    assert len(touched) == 1
    part = snapshots.target_read(spark, scratch, 1, touched)
    assert 0 < part.count() < 200
    changed = part.selectExpr("k1", "k2", "if(k2 = '7', 2, value) value")
    assert snapshots.target_commit(changed, scratch, ["k1", "k2"], base=1, touched=touched) == 2
    assert {os.path.basename(os.path.dirname(f)) for f in folders(scratch, 2)} == {f"_bucket={touched[0]}"}
    now = {r.k2: r.value for r in snapshots.target_read(spark, scratch).collect()}
    assert len(now) == 2000 and now.pop("7") == 2 and set(now.values()) == {1}
    assert snapshots.target_read(spark, scratch, 1).filter("value = 2").isEmpty()


def test_a_stopped_write_leaves_the_old_version(spark, scratch):
    table = spark.createDataFrame([("a", "b", 1)], "k1 string, k2 string, value int")
    snapshots.target_commit(table, scratch, ["k1", "k2"])
    table.write.parquet(f"{snapshots.version_path(scratch, 2)}/rows-stopped/_bucket=1")
    assert snapshots.committed_versions(spark, scratch) == [1] and snapshots.target_read(spark, scratch).count() == 1
    assert snapshots.target_commit(table.limit(0), scratch, ["k1", "k2"]) == 2
    assert snapshots.target_read(spark, scratch).columns == table.columns and snapshots.target_read(spark, scratch).isEmpty()
