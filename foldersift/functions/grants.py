"""Column expressions for permission grants: grantee scope and access level."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldersift.functions.times import timestamp_literal, valid_time

# Grant types that apply to everyone or to a whole domain rather than to named principals.
BROAD_TYPES = ("anyone", "domain")

# The file store's roles, from least to most privileged.
ROLES = ("reader", "commenter", "writer", "fileOrganizer", "organizer", "owner")
WRITING_ROLES = ROLES[ROLES.index("writer") :]


def is_broad(types: Sequence[str] = BROAD_TYPES) -> Column:
    """Return whether ``perm_type`` is one of the broad grant types."""
    return F.col("perm_type").isin(*types)


def is_in_force(as_of: str) -> Column:
    """Return whether the grantee's account exists and the grant hasn't expired by ``as_of``."""
    is_inactive = F.col("deleted") | (
        valid_time("expiration_time") <= timestamp_literal(as_of)
    )
    return ~is_inactive.eqNullSafe(True)


def can_write() -> Column:
    """Return whether ``role`` grants write access; false if it is null."""
    return F.col("role").isin(*WRITING_ROLES).eqNullSafe(True)


def role_rank(role: Column) -> Column:
    """Return a role's privilege rank, starting at 1 for reader. Null and unknown roles rank 0."""
    return F.coalesce(F.array_position(F.lit(list(ROLES)), role), F.lit(0)).cast("int")


def role_name_from_rank(rank: Column) -> Column:
    """Return the role name for a 1-based rank, or null for rank 0."""
    return F.get(F.lit(list(ROLES)), rank - 1)


def inherited_role() -> Column:
    """Return the role that a folder's contents inherit from its grant. Owner maps to writer."""
    return F.expr("IF(role = 'owner', 'writer', role)")


def address_domain(email_col: str) -> Column:
    """Extract the lowercased domain after an email's last ``@``, or null if there is no ``@``."""
    return F.when(
        F.col(email_col).contains("@"), F.lower(F.substring_index(email_col, "@", -1))
    )


def grant_domain() -> Column:
    """Return the lowercased domain of a user, group or domain grant, or null if it has none."""
    perm_type = F.col("perm_type")
    domain = F.when(
        perm_type.isin("user", "group"), address_domain("email_address")
    ).when(perm_type == "domain", F.lower("domain"))
    return F.nullif(domain, F.lit(""))
