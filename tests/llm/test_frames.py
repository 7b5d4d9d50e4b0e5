from collections import Counter

from pyspark.sql import functions as F

from riskloom.llm.frames import (
    document_key,
    filter_documents_by_key,
    salted_join,
    sample_per_class,
    checkpoint_to_table,
)
from riskloom.sources.folders import exists, scratch_folder
from tests.support import executed_plan


def test_salted_join_matches_plain_join_and_spreads_skewed_key(spark):
    skewed_df = spark.range(6_000).selectExpr(
        "id", "if(id % 2 = 0, -1, id % 50) AS key"
    )
    counts_df = (
        skewed_df.groupBy("key").agg(F.count("*").alias("n_rows")).filter("key != 7")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df, counts_df = (
        session.createDataFrame(df.toArrow()) for df in (skewed_df, counts_df)
    )
    actual = (
        salted_join(skewed_df, counts_df, "key", F.col("id"))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:3] for row in actual) == Counter(
        map(tuple, skewed_df.join(counts_df, "key").collect())
    )
    assert len({row.task for row in actual if row.key == -1}) > 1


def test_filter_documents_by_key_shuffles_each_side_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = session.range(40).selectExpr("id % 20 AS id", "'text' AS text")
    key = document_key("id", F.col("text"))
    filtered_df = filter_documents_by_key(
        docs_df,
        key,
        checkpoint_to_table(docs_df.filter("id < 5").select(key.alias("document"))),
    )
    assert executed_plan(filtered_df).count("hashpartitioning") == 2
    assert sorted(row.id for row in filtered_df.collect()) == [0, 1, 2, 3, 4]


def test_sample_per_class_selects_rows_with_smallest_hashes(spark):
    df = spark.range(5_000).selectExpr(
        "id % 4000 AS id", "id % 4000 < 5 AS rare", "xxhash64(id % 4000) AS hash"
    )
    actual = sample_per_class(df, "rare", F.col("hash"), 20).collect()
    distinct_rows = sorted(set(df.collect()), key=lambda row: row.hash)
    expected_ids = [
        row.id
        for is_rare in (False, True)
        for row in [row for row in distinct_rows if row.rare == is_rare][:20]
    ]
    assert sorted(row.id for row in actual) == sorted(expected_ids)


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark) as scratch_dir:
        assert checkpoint_to_table(spark.range(3), scratch_dir).count() == 3
    assert not exists(spark, scratch_dir)
