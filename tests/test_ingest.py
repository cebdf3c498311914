import pytest

from fetchlens.plans import ingest
from fetchlens.schema import EVENT_COLUMNS
from fetchlens.sources.events import SchemaMismatch, read_events
from fixtures import HAND_ROWS, events


def raw(spark, rows):
    clean = events(spark, rows)
    return clean.withColumnRenamed("status", "task_completion_status").withColumnRenamed("created_at", "createdAt")


def test_ingest_keeps_each_event_once_and_reruns_cleanly(spark, scratch):
    src, dst = f"{scratch}/ingest_src", f"{scratch}/ingest_dst"
    df = raw(spark, HAND_ROWS)
    df.unionByName(df.limit(5)).write.mode("overwrite").parquet(src)
    ingest.ingest_events(spark, src, dst)
    ingest.ingest_events(spark, src, dst)
    back = spark.read.parquet(dst)
    assert back.count() == len(HAND_ROWS)
    assert sorted(r.event_id for r in back.collect()) == list(range(1, 20))
    assert back.select(EVENT_COLUMNS).columns == EVENT_COLUMNS


def test_schema_mismatch_fails(spark, scratch):
    path = f"{scratch}/bad_events"
    df = raw(spark, HAND_ROWS)
    df.withColumn("event_id", df.event_id.cast("string")).write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_events(spark, path)


def test_one_file_without_a_column_fails_the_ingest(spark, scratch):
    path = f"{scratch}/uneven_events"
    df = raw(spark, HAND_ROWS)
    df.coalesce(1).write.mode("overwrite").parquet(path)
    ingest.ingest_events(spark, path, f"{scratch}/uneven_clean")
    df.drop("initiator").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(Exception, match="initiator"):
        ingest.ingest_events(spark, path, f"{scratch}/uneven_clean")


def test_reading_starts_no_job_per_file(spark, scratch):
    path = f"{scratch}/many_files"
    raw(spark, HAND_ROWS).repartition(40).write.option("maxRecordsPerFile", 1).mode("overwrite").parquet(path)
    spark.sparkContext.setJobGroup("many files", "reading a table of many files")
    read_events(spark, path)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("many files")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 1
