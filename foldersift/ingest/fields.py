"""Map the JSON keys of a listing record to catalog columns, and parse a run's field mask."""

from collections.abc import Iterable
from dataclasses import dataclass

from foldersift.functions import strict_json
from foldersift.schemas import FILES, JSON_COLUMNS, PERMISSIONS, USER_FILES, Table

ALL_FIELDS = "*"

_JSON_KEY_OVERRIDES = {"perm_type": "type"}

# A type mismatch in this flag yields null instead of rejecting the record.
_LENIENT_FLAG = "modified_by_me"


@dataclass(frozen=True)
class Field:
    """A catalog column and its source JSON key."""

    column: str
    sql_type: str

    @property
    def key(self) -> str:
        first, *rest = self.column.split("_")
        return _JSON_KEY_OVERRIDES.get(
            self.column, first + "".join(map(str.capitalize, rest))
        )

    @property
    def is_checked(self) -> bool:
        """Whether a JSON type mismatch in this field makes the record malformed."""
        is_lenient = self.column in JSON_COLUMNS or self.column == _LENIENT_FLAG
        return self.sql_type in ("string", "boolean") and not is_lenient

    def mistyped_sql(self, variant: str) -> str:
        """Build a SQL predicate that is true on a type mismatch and null if the value is absent."""
        return (
            f"schema_of_variant({variant}) NOT IN ('VOID', '{self.sql_type.upper()}')"
        )

    def value_sql(self, variant: str) -> str:
        """Build SQL that extracts the column's value, assuming the record passed validation."""
        if self.is_checked:
            return f"try_cast({variant} AS {self.sql_type})"
        if self.column in JSON_COLUMNS:
            return strict_json.text_sql(variant)
        if self.sql_type == "boolean":
            return strict_json.scalar_sql(variant, "boolean")
        return strict_json.integer_sql(variant, self.sql_type)


def _get_table_fields(table: Table, but: Iterable[str]) -> tuple[Field, ...]:
    return tuple(
        Field(name, sql_type)
        for name, sql_type in table.columns.items()
        if name not in but
    )


FILE_FIELDS = _get_table_fields(FILES, but=["db_id"])
RECORD_FIELDS = FILE_FIELDS + _get_table_fields(USER_FILES, but=USER_FILES.key)
GRANT_FIELDS = _get_table_fields(PERMISSIONS, but=["file_id"])

# Maps each stored JSON key to its column in a decoded record.
RECORD_COLUMNS = {field.key: field.column for field in RECORD_FIELDS} | {
    "permissions": "permissions",
    "parents": "parents",
}


def parse_field_mask(fields: str) -> set[str]:
    """The stored keys in a field list such as ``id,name,parents``; ``*`` stands for all.

    Keys that the catalog doesn't store may be named, and change nothing.
    """
    names = {name.strip() for name in fields.split(",")}
    if ALL_FIELDS in names:
        return set(RECORD_COLUMNS)
    if not all(name.isalnum() for name in names):
        raise ValueError(
            f"A field list holds top-level keys and commas only, not {fields!r}"
        )
    if "id" not in names:
        raise ValueError(
            f"The field list {fields!r} lacks id, without which nothing can be stored"
        )
    return names & set(RECORD_COLUMNS)
