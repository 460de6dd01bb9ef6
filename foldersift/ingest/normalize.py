"""Normalize sightings into candidate rows for the four catalog tables.

Each candidate row has its table's columns plus ``arrival``, a struct that sorts in the order in
which the rows were seen. DataFrames are unordered, so the order is stored in a column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldersift.ingest.decode import ARRIVAL_ORDER
from foldersift.ingest.fields import FILE_FIELDS
from foldersift.operators.dedup import keep_first
from foldersift.schemas import FILES, PARENTS, PERMISSIONS, USER_FILES, Table


def normalize_files(
    sightings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return one file row per sighting. ``db_id`` is null until the hierarchy build assigns it."""
    columns = [field.column for field in FILE_FIELDS]
    return sightings.selectExpr(
        *columns, "CAST(NULL AS bigint) AS db_id", _arrival_struct_sql(*order)
    )


def normalize_user_files(
    sightings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return one row per sighting with the file metadata specific to the listing user."""
    return sightings.selectExpr(*USER_FILES.columns, _arrival_struct_sql(*order))


def normalize_permissions(
    sightings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Explode each sighting's ``permissions`` into one row per grant."""
    exploded = sightings.selectExpr(
        "id", *order, "posexplode(permissions) AS (place, element)"
    )
    return exploded.selectExpr(
        "id AS file_id", "element.*", _arrival_struct_sql(*order, "place")
    )


def normalize_parents(
    sightings: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Explode each sighting's ``parents`` into one row per edge."""
    return sightings.selectExpr(
        "id AS file_id", "explode(parents) AS parent_id", _arrival_struct_sql(*order)
    )


_NORMALIZERS = {
    FILES: normalize_files,
    USER_FILES: normalize_user_files,
    PERMISSIONS: normalize_permissions,
    PARENTS: normalize_parents,
}


def get_candidate_rows(
    sightings: DataFrame, table: Table, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return all candidate rows for a catalog table, including duplicates."""
    return _NORMALIZERS[table](sightings, order)


def get_earliest_rows(
    sightings: DataFrame, table: Table, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the earliest candidate row for each key of a catalog table.

    The row is kept as is: later sightings don't fill its nulls. Child rows come from all sightings,
    even those whose file row was dropped as a duplicate, since each user sees a different subset.
    """
    return keep_first(
        get_candidate_rows(sightings, table, order), table.key, ["arrival"]
    )


def _arrival_struct_sql(*columns: str) -> str:
    return f"struct({', '.join(columns)}) AS arrival"
