"""Boundary tests for the report rules, using hand-written rows. All accounts are synthetic."""

import json
from datetime import timedelta

import pytest

from foldersift.named import QUERIES
from foldersift.plans.link_removal import GRANTS_TO_REVOKE, LOCKED_OUT_USERS
from foldersift.reports.standard import PUBLIC_SENSITIVE_FILES
from foldersift.schemas import (
    ACTIVITY_LOG,
    FILES,
    GROUP_MEMBERS,
    PAGES,
    PARENTS,
    PERMISSIONS,
    USER_FILES,
    VERDICTS,
)
from tests.support.tables import (
    BASE_TIMESTAMP,
    entry,
    page,
    collect_sorted_rows,
    write_export,
)

MICROSECOND_IN_MINUTES = 1 / 60_000_000

NESTED_GROUPS = [
    {"group_email": group, "member_email": member}
    for group, member in [
        ("all", "Team"),
        ("team", "all"),
        ("team", "Ann"),
        ("empty", None),
    ]
]


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, tables, **parameters):
        return QUERIES[name](
            spark, write_export(tmp_path / "export", tables), **parameters
        )

    return run_query


def make_permission_row(
    grant_id, perm_type="user", email=None, role="reader", **fields
):
    base_fields = {
        "id": grant_id,
        "perm_type": perm_type,
        "email_address": email,
        "role": role,
    }
    return {"file_id": "doc"} | base_fields | fields


def test_grant_expiration_and_thirty_day_warning_boundaries_are_inclusive(query):
    expiries = [
        f"03-{day}T00:00:00{fraction}"
        for day in ("01", "31")
        for fraction in ("", ".000001")
    ]
    grants = [
        make_permission_row(str(n), expiration_time=f"2024-{time}Z")
        for n, time in enumerate(expiries)
    ]
    actual = collect_sorted_rows(
        query("lapsed_grants", {PERMISSIONS: grants}), "grant_id", "status"
    )
    assert actual == [("0", "expired"), ("1", "expiring"), ("2", "expiring")]


def test_burst_window_excludes_download_exactly_ten_minutes_earlier(query):
    start_minutes = {"calm": 0, "hasty": MICROSECOND_IN_MINUTES}
    events = [
        (actor, minute)
        for actor, start in start_minutes.items()
        for minute in [start, *[10] * 19]
    ]
    log = [
        entry(n, minute, "download", actor=actor)
        for n, (actor, minute) in enumerate(events)
    ]
    bursts_df = query("mass_download_bursts", {ACTIVITY_LOG: log})
    assert collect_sorted_rows(bursts_df) == [
        (
            "hasty",
            BASE_TIMESTAMP.date(),
            20,
            BASE_TIMESTAMP + timedelta(minutes=10),
            19,
            20,
        )
    ]


def test_effective_group_access_ranks_grants_by_role_then_hops(query):
    grants = [
        make_permission_row("a", "group", "ALL", "writer"),
        make_permission_row("b", "group", "team", "writer"),
        make_permission_row("c", "user", "ann"),
        make_permission_row(
            "d", "user", "ann", "owner", expiration_time="2024-03-01T00:00:00Z"
        ),
        make_permission_row("e", "group", "empty"),
    ]
    access_df = query(
        "effective_group_access", {PERMISSIONS: grants, GROUP_MEMBERS: NESTED_GROUPS}
    )
    assert collect_sorted_rows(access_df) == [
        ("doc", "group", "empty", "reader", "e", 0, 1),
        ("doc", "user", "ann", "writer", "b", 1, 3),
    ]


def test_link_removal_locks_out_users_without_other_access(query, warehouse):
    actors = ["ANN", "own", "gone@corp.example", "eve@notcorp.example", None]
    tables = {
        FILES: [{"id": "doc", "owners": json.dumps([{"emailAddress": "Own"}])}],
        PERMISSIONS: [
            make_permission_row("link", "anyone", deleted=True),
            make_permission_row("g", "group", "all"),
            make_permission_row("u", "user", "gone@corp.example", deleted=True),
        ],
        USER_FILES: [
            {"id": "doc", "user_email": "never looked", "viewed_by_me": False}
        ],
        ACTIVITY_LOG: [entry(n, 0, actor=actor) for n, actor in enumerate(actors)] * 2,
        GROUP_MEMBERS: NESTED_GROUPS,
    }
    counts_df = query("plan_link_removal", tables, tables_to=warehouse.root)
    assert collect_sorted_rows(counts_df) == [("doc", 1, 2, 1, 1, 1)]
    assert collect_sorted_rows(warehouse.read(GRANTS_TO_REVOKE), "id") == [("link",)]
    locked_out = collect_sorted_rows(
        warehouse.read(LOCKED_OUT_USERS), "person", "is_inside"
    )
    assert locked_out == [("eve@notcorp.example", False), ("gone@corp.example", True)]


def test_snapshot_interval_excludes_start_and_includes_end(query):
    def make_snapshot_page(run_id, minute, role):
        records = [
            {"id": "changed", "permissions": [{"id": "g", "role": role}]},
            {"id": "same", "permissions": []},
        ]
        return page(
            run_id,
            records,
            run_id=run_id,
            landed_at=BASE_TIMESTAMP + timedelta(minutes=minute),
        )

    events = [
        ("changed", 10),
        ("changed", 20 + MICROSECOND_IN_MINUTES),
        ("same", 10),
        ("same", 20),
    ]
    log = [
        entry(n, minute, "change_user_access", doc_id=doc)
        for n, (doc, minute) in enumerate(events)
    ]
    tables = {
        PAGES: [make_snapshot_page(1, 10, "reader"), make_snapshot_page(2, 20, None)],
        ACTIVITY_LOG: log,
    }
    assert collect_sorted_rows(query("grant_log_reconciliation", tables)) == [
        ("unlisted", "same", 2, None, 3, None, "ann@corp.example"),
        ("unlogged", "changed", 2, "g", None, "role_changed", None),
    ]


def test_file_is_counted_per_keyword_and_reported_once_per_path(query, warehouse):
    tables = {
        FILES: [{"id": "doc", "name": "API KEYS"}, {"id": "other", "name": "monkey"}],
        PARENTS: [
            {"file_id": "doc", "parent_id": root_id} for root_id in ("0top", "drive")
        ],
        PERMISSIONS: [make_permission_row("link", "anyone")],
        VERDICTS: [
            {"file_id": "doc", "is_sensitive": verdict, "reviewed_at": BASE_TIMESTAMP}
            for verdict in (True, False)
        ],
    }
    keywords = ["Key", "api key", "iban"]
    audit_df = query(
        "custom_keyword_audit", tables, keywords=keywords, tables_to=warehouse.root
    )
    assert collect_sorted_rows(audit_df) == [
        ("api key", 1, 0, 1, 0, 2, 1),
        ("iban", 0, 0, 0, 0, 0, 0),
        ("key", 2, 1, 1, 0, 2, 1),
    ]
    labels = collect_sorted_rows(warehouse.read(PUBLIC_SENSITIVE_FILES), "label")
    assert labels == [("missing > API KEYS",), ("root > API KEYS",)]
