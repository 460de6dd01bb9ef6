"""Tests for the cost of staging the catalog and landed pages for a full audit."""

from foldersift.plans.queries import _create_landing_and_catalog
from foldersift.schemas import CATALOG, PAGES
from foldersift.sources.export import Export
from foldersift.sources.filesystem import Location
from foldersift.sources.landing import Landing
from tests.support.tables import collect_sorted_rows


def test_audit_copies_catalog_without_shuffle_or_sort(
    spark, sample_export, write_plans
):
    export = Export(spark, sample_export)
    _, catalog = _create_landing_and_catalog(export)
    for table in CATALOG:
        (plan,) = write_plans[table.name]
        assert "Sort" not in plan and "Exchange" not in plan
        assert collect_sorted_rows(catalog.read(table)) == collect_sorted_rows(
            export.read(table)
        )


def test_temporary_landing_uses_less_storage(spark, sample_export, tmp_path):
    pages_df = Export(spark, sample_export).read(PAGES)
    persistent = Landing(spark, str(tmp_path / "landing"), PAGES, "parquet").deliver(
        pages_df
    )
    temporary = Landing.temporary(spark, PAGES).deliver(pages_df)
    assert collect_sorted_rows(temporary.read()) == collect_sorted_rows(pages_df)
    assert (
        Location(spark, temporary.folder).size()
        < 0.7 * Location(spark, persistent.folder).size()
    )
