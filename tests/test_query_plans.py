"""Test the physical plan properties that jobs rely on to scale to large datasets."""

import re

import pytest

from foldersift.ingest.decode import decode_sightings
from foldersift.ingest.normalize import get_earliest_rows
from foldersift.named import QUERIES
from foldersift.operators.joins import prefilter, skew_join
from foldersift.reports import queries as reports
from foldersift.schemas import CATALOG
from foldersift.sources.export import Export
from tests.support.tables import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_executed_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_skewed_key_when_plain_join_does_not(
    spark, configure, plan_of, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    totals_df = facts_df.where("id % 2 = 0").groupBy("key").count()

    def sum_by_key(joined_df):
        return joined_df.groupBy("key").sum()

    assert "skew=true" not in plan_of(sum_by_key(facts_df.join(totals_df, "key", how)))
    assert "skew=true" in plan_of(
        sum_by_key(skew_join(facts_df, totals_df, "key", how))
    )


def test_prefilter_avoids_shuffle_and_broadcasts_only_small_key_sets(spark, plan_of):
    stored_df = spark.range(1000)
    keys_df = spark.range(3)
    assert collect_sorted_rows(prefilter(stored_df, "id", keys_df, 3)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert "hashpartitioning" not in plan_of(prefilter(stored_df, "id", keys_df, 3))
    assert prefilter(stored_df, "id", spark.range(10**9), 10**9) is stored_df


@pytest.mark.parametrize("table", CATALOG, ids=lambda table: table.name)
def test_load_parses_each_page_once_without_python_udfs(
    spark, odd_export, plan_of, table
):
    plan = plan_of(
        get_earliest_rows(decode_sightings(Export(spark, odd_export).pages), table)
    )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["scan_listing_pages", "scan_paged_source", "normalize_parents"]
)
def test_page_deduplication_does_not_group_by_body(spark, odd_export, plan_of, name):
    plan = plan_of(QUERIES[name](spark, odd_export))
    keys = re.findall(r"(?:keys?=\[|hashpartitioning\()([^\])]*)", plan)
    assert keys and not any("body" in key for key in keys)


def test_owner_report_uses_column_pruning_and_predicate_pushdown(
    spark, odd_export, plan_of
):
    plan = plan_of(reports.files_by_owner(spark, odd_export))
    assert "EqualTo(role,owner)" in plan
    assert "ReadSchema: struct<email_address:string,role:string>" in plan


def test_storage_rollup_scans_files_once(spark, odd_export, plan_of):
    assert plan_of(reports.storage_rollup(spark, odd_export)).count("FileScan") == 1
