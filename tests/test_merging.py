"""Merging archives and changelogs while others read and append. The rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.sources.segments import batches_after, newest_manifest, segment_folders
from ledgerflow.streaming import archive as archiving
from ledgerflow.streaming.archive import merge_archive, read_archived
from ledgerflow.streaming.changelog import latest_values, merge_changelog
from ledgerflow.streaming.lookup import with_hashes


def append(spark, archive, batch, first, rows):
    (spark.range(first, first + rows).select(F.sha2(F.col("id").cast("string"), 256).alias("hash"), "id")
     .write.option("maxRecordsPerFile", 20).parquet(f"{archive}/batch-{batch:09d}"))


def ids(spark, archive):
    return sorted(r.id for r in read_archived(spark, archive).collect())


def test_readers_see_each_row_once_around_a_merge(spark, work, monkeypatch):
    for batch in range(3):
        append(spark, work, batch, batch * 100, 100)
    early = read_archived(spark, work)

    class Broken(Exception):
        pass

    def fail(*args):
        raise Broken

    with monkeypatch.context() as broken:
        broken.setattr("ledgerflow.sources.segments._publish", fail)
        with pytest.raises(Broken):
            merge_archive(spark, work)
    assert ids(spark, work) == list(range(300))
    read_files = archiving._read_files

    def read_and_append(*args):  # a batch that arrives while the merge runs
        if 3 not in batches_after(spark, work, -1):
            append(spark, work, 3, 300, 50)
        return read_files(*args)

    with monkeypatch.context() as slow:
        slow.setattr(archiving, "_read_files", read_and_append)
        assert merge_archive(spark, work)
    assert ids(spark, work) == list(range(350)) and early.count() == 300
    assert merge_archive(spark, work) and not merge_archive(spark, work)
    assert ids(spark, work) == list(range(350))
    assert len(newest_manifest(spark, work).segments) == 1
    assert read_archived(spark, work).select(F.input_file_name()).distinct().count() == 1


def test_a_search_for_ten_hashes_reads_few_row_groups(spark, work):
    append(spark, work, 0, 0, 20)
    (spark.range(20, 100_000, numPartitions=20).select(F.sha2(F.col("id").cast("string"), 256).alias("hash"), "id")
     .write.parquet(f"{work}/batch-{1:09d}"))
    merge_archive(spark, work, target_bytes=400_000, lookup="hash")
    blocks = read_archived(spark, work)
    assert blocks.select(F.input_file_name()).distinct().count() >= 5
    wanted = [r.hash for r in blocks.filter("id BETWEEN 500 AND 509").select("hash").collect()]
    found = with_hashes(blocks, wanted)
    assert len(found.collect()) == 10
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().get("numOutputRows").get().value() < 30_000
    assert with_hashes(blocks, []).count() == 0


def test_latest_values_cost_the_keys_and_not_the_history(spark, work):
    for batch in range(24):
        rows = [(f"k{i}", batch * 100 + i, None if i else "x") for i in range(batch % 5, 8)]
        spark.createDataFrame(rows, "key string, value long, note string").coalesce(1).write.parquet(f"{work}/batch={batch}")
        if batch % 4 == 3:
            before = latest_values(spark, work, ["key"]).collect()
            merge_changelog(spark, work, ["key"], before=batch)
            assert sorted(latest_values(spark, work, ["key"]).collect()) == sorted(before)
    manifest = newest_manifest(spark, work)
    assert manifest.last == 22 and list(batches_after(spark, work, manifest.last)) == [23]
    assert spark.read.parquet(*segment_folders(work, manifest)).count() <= 3 * 8
    as_of = {r.key: r.value for r in latest_values(spark, work, ["key"], up_to_batch=1).collect()}
    assert as_of == {"k0": 0, **{f"k{i}": 100 + i for i in range(1, 8)}}
