"""Generate a small export made up mostly of edge cases.

All names, addresses and malformed strings are synthetic. Values are sampled from short lists so
that ties, duplicates and boundary cases occur often.
"""

import json
import random
from datetime import timedelta
from itertools import pairwise

from foldersift import schemas
from foldersift.functions.files import FOLDER_TYPE
from foldersift.functions.grants import ROLES
from tests.support.tables import BASE_TIMESTAMP, write_export

USERS = [
    "ann@corp.example",
    "Ann@Corp.Example",
    "bob@corp.example",
    "bob@corp.example ",
    "cy@corp.example",
    "dee@corp.example",
    "ÉVA@corp.example",
    "éva@corp.example",
    "max@mail.corp.example",
    "a@b@other.example",
    "corp.example",
    "nobody@",
    "",
]
NAMES = [
    *[
        None,
        "",
        " ",
        "root",
        "a",
        "b",
        "a > b",
        "Report",
        "report",
        "two\nlines",
        '"quoted"',
    ],
    *["MONKEY", "Passwords.txt", "my_secret", "ＡＢ", "😀", "long " * 80],
]
TIMES = [
    "2022-12-31T23:30:00-01:00",
    "2023-03-31T23:59:59.999999Z",
    "2023-04-01T00:00:00Z",
    "2024-01-01T00:00:00.000Z",
    "2024-01-01T05:00:00+05:30",
    "2023-12-31T20:00:00.5-05:00",
    "2024-02-29T10:00:00+23:59",
    "2024-03-01T00:00:00Z",
    "2024-03-01T01:00:00+01:00",
    "2024-03-31T00:00:00Z",
    "2024-03-31T00:00:00.000001Z",
]
BAD_TIMES = [
    *[None, "", "soon", "2024-03-05", "2024-03-05T10:00:00", "2024-03-05 10:00:00Z"],
    *["2024-02-30T10:00:00Z", "2024-03-05T24:00:00Z", "2024-03-05T10:00:60Z"],
    *[
        "2024-03-05T10:00:00.1234567Z",
        " 2024-03-05T10:00:00Z",
        "2024-03-05T10:00:00Z\n",
    ],
    *["0000-01-01T00:00:00Z", "2024-03-05T10:00:00+0100", "2024-03-05T10:00:00.Z"],
]
INVALID_JSON = [
    None,
    "",
    "{",
    "null",
    "7",
    "{'emailAddress': 'ann@corp.example'}",
    "1, 2",
    "[] ]",
]
NUMBERS = [
    *["12", "007", 12, -3, "3000000000", "9" * 20],
    *["-3", " 1", "1\n", "", "n/a", 1.5, True, None],
]
VISIBILITIES = [
    "private",
    "shared_internally",
    "people_with_link",
    "public_on_the_web",
    None,
]
EVENTS = [
    *["download"] * 4,
    *["change_document_visibility"] * 2,
    *["view", "edit", "move", "change_user_access", "Download", None],
]
UNSTORED_IDS = [
    "0AannUk9PVA",
    "0AUk9PVA",
    "0abobUk9PVA",
    "drive1",
    "drive2",
    "gone",
    "ghost",
]

FOLDER_IDS = [f"d{n}" for n in range(22)] + ["D1", "d1 ", "￮", "😀"]
CHAIN_IDS = [f"c{n * 7 % 37}" for n in range(37)]
CYCLE_IDS = [f"r{n}" for n in range(7)]
DOCUMENT_IDS = [f"f{n}" for n in range(90)] + ["F1", ""]
STORED_IDS = FOLDER_IDS + CHAIN_IDS + CYCLE_IDS + DOCUMENT_IDS
LISTED_IDS = [
    *STORED_IDS[::9],
    "gone",
    "ghost",
    "new1",
    "New1",
    "new1 ",
    "new2",
    "x" * 256,
    "😀" * 200,
]


def write_edge_case_export(output_dir, seed=1):
    rng = random.Random(seed)
    requests, pages = _make_listings(rng)
    return write_export(
        output_dir,
        {
            schemas.FILES: [
                _file(rng, n, file_id) for n, file_id in enumerate(STORED_IDS)
            ],
            schemas.PARENTS: _add_duplicates(rng, _edges(rng)),
            schemas.USER_FILES: _make_user_views(rng),
            schemas.PERMISSIONS: _make_grants(rng),
            schemas.REQUESTS: requests,
            schemas.PAGES: _add_duplicates(rng, pages),
            schemas.ACTIVITY_LOG: _add_duplicates(rng, _make_activity_entries(rng)),
            schemas.VERDICTS: _add_duplicates(rng, _make_verdicts(rng)),
            schemas.GROUP_MEMBERS: _add_duplicates(rng, _make_memberships()),
            schemas.LATER_GROUP_MEMBERS: _add_duplicates(
                rng, _make_later_memberships()
            ),
        },
    )


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_flag(rng):
    return rng.choice([True, False, False, None])


def _random_timestamp(rng):
    return rng.choice(TIMES * 2 + BAD_TIMES)


def _random_user(rng):
    return rng.choice(
        [{"emailAddress": rng.choice(USERS)}] * 8 + [{"emailAddress": 7}, {}, None]
    )


def _random_json_text(rng, value):
    text = json.dumps(value)
    return rng.choice(
        [text] * 12 + [f"{text} junk", f"{text}]", rng.choice(INVALID_JSON)]
    )


def _file(rng, index, file_id):
    mime_types = (
        ["text/plain", "image/png", None, ""]
        if file_id in DOCUMENT_IDS
        else [FOLDER_TYPE] * 9
    )
    coordinates = [0, 0, 45.5, 1e1, -90, 90.5, 180, "12", None]
    location = {
        "latitude": rng.choice(coordinates),
        "longitude": rng.choice(coordinates),
    }
    values = ["x", "X", "", 1, None, {"a": "b"}]
    properties = {
        key: rng.choice(values) for key in rng.sample(["a.b", "A", "a", ""], 2)
    }
    owners = [_random_user(rng) for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))]
    return {
        "id": file_id,
        "db_id": 3 * index + 5,
        "name": rng.choice(NAMES),
        "mime_type": rng.choice([*mime_types, None]),
        "trashed": _random_flag(rng),
        "created_time": _random_timestamp(rng),
        "modified_time": _random_timestamp(rng),
        "owners": _random_json_text(
            rng, rng.choice([owners] * 9 + [_random_user(rng)])
        ),
        "drive_id": rng.choice([None, None, "drive1", "drive2", "d0", ""]),
        "md5_checksum": (
            rng.choice(["m1", "m2", "M1", "m3", ""]) if rng.random() < 0.5 else None
        ),
        "size": rng.choice([None, 0, 10, 10, 2**40]),
        "quota_bytes_used": rng.choice([None, 0, 7, 2**33]),
        "properties": _random_json_text(
            rng, rng.choice([properties, properties, [], {}])
        ),
        "image_media_metadata": _random_json_text(rng, {"location": location}),
    }


def _edges(rng):
    """Build diamonds, a deep chain, open and closed cycles, self-loops and dangling edges."""
    edges = set()
    for index, folder in enumerate(FOLDER_IDS[1:], start=1):
        parent_ids = FOLDER_IDS[:index] + UNSTORED_IDS[:-1]
        edges |= {
            (folder, p) for p in rng.sample(parent_ids, rng.choice([0, 1, 1, 1, 2]))
        }
    for document in DOCUMENT_IDS:
        parent_ids = (
            FOLDER_IDS
            + UNSTORED_IDS[:-1]
            + CHAIN_IDS[-2:] * 2
            + CYCLE_IDS[-2:]
            + DOCUMENT_IDS[:2]
        )
        edges |= {
            (document, p)
            for p in rng.sample(parent_ids, rng.choice([0, 1, 1, 1, 2, 3]))
        }
    edges |= {
        (child, parent) for parent, child in pairwise(["0AannUk9PVA", *CHAIN_IDS])
    }
    edges |= {
        (CHAIN_IDS[3], CHAIN_IDS[14]),
        (CHAIN_IDS[20], CHAIN_IDS[21]),
        (CHAIN_IDS[30], CHAIN_IDS[30]),
    }
    edges |= {(child, parent) for parent, child in pairwise(CYCLE_IDS)}
    edges |= {
        ("r0", "r2"),
        ("r4", "r5"),
        ("gone", "d0"),
        ("ghost", "d1"),
        ("ghost", "r6"),
    }
    edges |= {(rng.choice(FOLDER_IDS[1:8]), rng.choice(FOLDER_IDS)) for _ in range(3)}
    return [{"file_id": child, "parent_id": parent} for child, parent in sorted(edges)]


def _make_user_views(rng):
    file_users = {
        (i, user)
        for i in STORED_IDS + UNSTORED_IDS
        for user in rng.sample(USERS, rng.randrange(3))
    }
    file_users |= {(i, USERS[0]) for i in CHAIN_IDS + CYCLE_IDS + FOLDER_IDS}
    file_users |= {(i, user) for i in DOCUMENT_IDS[:4] for user in USERS}
    views = [
        {
            "id": file_id,
            "user_email": user,
            "viewed_by_me": _random_flag(rng),
            "viewed_by_me_time": rng.choice([None, _random_timestamp(rng)]),
            "modified_by_me_time": _random_timestamp(rng),
            "shared_with_me_time": _random_timestamp(rng),
            "sharing_user": _random_json_text(rng, _random_user(rng)),
            "capabilities": _random_json_text(
                rng, {"canEdit": rng.choice([True, False, "true", 1])}
            ),
        }
        for file_id, user in sorted(file_users)
    ]
    sharing_chain = [f"relay{n}@corp.example" for n in range(40)]
    return views + [
        {
            "id": "f0",
            "user_email": recipient,
            "sharing_user": json.dumps({"emailAddress": sharer}),
        }
        for sharer, recipient in pairwise(sharing_chain)
    ]


def _make_grant(rng, grant_id):
    perm_type = {"a": "anyone", "d": "domain", "g": "group", "u": "user"}[grant_id[0]]
    return {
        "id": grant_id,
        "perm_type": rng.choice([perm_type] * 20 + [None, "everyone"]),
        "email_address": (
            rng.choice([*USERS, None]) if perm_type in ("user", "group") else None
        ),
        "domain": rng.choice(
            ["corp.example", "CORP.example", "other.example", "", None]
        ),
        "role": rng.choice([*ROLES, "owner", "reader", "Owner", None]),
        "deleted": rng.choice([True, False, False, False, None]),
        "allow_file_discovery": _random_flag(rng),
        "expiration_time": rng.choice([None, _random_timestamp(rng)]),
    }


def _random_grant_ids(rng):
    return rng.sample(["any", "dom", "grp", "u1", "u2", "u3", "u4"], rng.randrange(5))


def _make_grants(rng):
    grants = [
        {"file_id": file_id} | _make_grant(rng, grant_id)
        for file_id in STORED_IDS + UNSTORED_IDS
        for grant_id in _random_grant_ids(rng)
    ]
    team = [f"team{n}@corp.example" for n in range(6)]
    return grants + [
        {
            "file_id": i,
            "id": user,
            "perm_type": "user",
            "email_address": user,
            "role": "reader",
        }
        for i in DOCUMENT_IDS[:26]
        for user in rng.sample(team, rng.randrange(3, 7))
    ]


def _make_file_record(rng):
    # Limit each file to two candidate parents to avoid a combinatorial explosion of paths.
    file_id = rng.choice(LISTED_IDS)
    parent_ids = random.Random(file_id).sample(
        [*LISTED_IDS, *UNSTORED_IDS, "other", "0AnewUk9PVA"], 2
    )
    grants = [
        _make_grant(rng, grant_id)
        for grant_id in _random_grant_ids(rng) + _random_grant_ids(rng)[:1]
    ]
    record = {
        "name": rng.choice(NAMES),
        "mimeType": rng.choice([FOLDER_TYPE, "text/plain", "text/plain", None]),
        "description": rng.choice(NAMES),
        "trashed": _random_flag(rng),
        "modifiedTime": _random_timestamp(rng),
        "md5Checksum": rng.choice(["m1", "m4", None]),
        "owners": rng.choice([[_random_user(rng)], None, "text", 5]),
        "properties": {"z": "ü", "a": [1, None, 2.5]},
        "version": rng.choice(NUMBERS),
        "size": rng.choice(NUMBERS),
        "modifiedByMe": rng.choice([True, False, "true", 1, None]),
        "viewedByMeTime": _random_timestamp(rng),
        "capabilities": rng.choice([{"canEdit": True}, None]),
        "parents": rng.choices(parent_ids, k=rng.randrange(3)),
        "permissions": [
            {
                "id": g["id"],
                "type": g["perm_type"],
                "role": g["role"],
                "deleted": g["deleted"],
            }
            for g in grants
        ],
        "Name": rng.choice([7, [], 1.5]),
    }
    sampled_fields = {key: value for key, value in record.items() if rng.random() < 0.8}
    overrides = [
        *[{"id": None}, {"id": 7}, {"name": 7}, {"trashed": "true"}, {"viewedByMe": 0}],
        *[
            {"permissions": value}
            for value in (None, {}, [None], ["u1"], [{}], [{"id": 1}])
        ],
        *[
            {"permissions": [{"id": "u1", "deleted": "no"}]},
            {"permissions": None, "name": []},
        ],
        *[
            {"parents": value}
            for value in (None, "d1", {"a": 1}, ["d1", 1], [None], [["d1"]])
        ],
        *[
            {"webViewLink": "w" * 256},
            {"webViewLink": "😀" * 255},
            {"viewedByMeTime": "t" * 300},
        ],
    ]
    if rng.random() < 0.04:
        return rng.choice([None, "f1", 7, [], [{"id": "f1"}], {}, sampled_fields])
    return (
        {"id": file_id}
        | sampled_fields
        | (rng.choice(overrides) if rng.random() < 0.3 else {})
    )


def _make_listings(rng):
    invalid_bodies = [
        *[
            None,
            "",
            " ",
            "<html>",
            "{}",
            "[]",
            "null",
            '{"files": [',
            '{"files": null}',
        ],
        *[
            '{"files": {}}',
            '{"error": null}',
            '{"error": {"code": 403}}',
            '{"files": []} x',
        ],
        *['{"files": [], "x": 1}{}', '{"nextPageToken": "t1"}', '{"Files": []}'],
    ]
    tokens = [None, "t1", "t2", "T2", "t4", "t5"]
    requests, pages = [], []
    for run_id in (9, 10, 30, 40):
        for user_ord in range(6):
            listing = {
                "run_id": run_id,
                "user_ord": user_ord,
                "user_email": rng.choice(USERS[:6]),
            }
            if user_ord:
                requests.append(
                    listing | {"resume_token": rng.choice([*tokens, "", None])}
                )
            n_pages = rng.randrange(6)
            fetches = [
                n for n in range(n_pages) for _ in range(rng.choice([0, 1, 1, 2, 2, 3]))
            ]
            for page_no in fetches:
                next_token = tokens[page_no + 1] if page_no + 1 < n_pages else None
                response = {
                    "files": [_make_file_record(rng) for _ in range(rng.randrange(7))],
                    "nextPageToken": rng.choice([next_token] * 9 + ["", 7, "t1", "t1"]),
                } | rng.choice([{}, {}, {"error": {}}])
                body = json.dumps(response, ensure_ascii=rng.random() < 0.5)
                envelope = {
                    "page_no": page_no,
                    "page_token": rng.choice([tokens[page_no]] * 12 + ["", None]),
                    "landed_at": BASE_TIMESTAMP
                    + timedelta(days=rng.randrange(20), microseconds=page_no),
                    "body": rng.choice(invalid_bodies) if rng.random() < 0.25 else body,
                }
                pages.append(listing | envelope)
    rng.shuffle(pages)
    return requests, [
        page | {"fetch_id": fetch_id} for fetch_id, page in enumerate(pages)
    ]


def _make_activity_entries(rng):
    """Generate entries at fixed minute offsets around several midnights, plus a download burst."""
    entries = []
    for entry_id in rng.sample(range(5000), 900):
        in_burst = entry_id % 8 == 0
        minutes = rng.randrange(-12, 12) if in_burst else 10 * rng.randrange(-12, 12)
        event_time = BASE_TIMESTAMP + timedelta(
            days=3 if in_burst else rng.choice([0, 3, 9, 10, 24]),
            minutes=minutes,
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        time_strings = [
            f"{event_time.isoformat()}Z",
            f"{(event_time + timedelta(hours=9)).isoformat()}+09:00",
        ]
        entries.append(
            {
                "entry_id": entry_id,
                "received_at": event_time
                + timedelta(minutes=rng.choice([0, 5, 60, 61, 20_000])),
                "time": rng.choice(time_strings * 5 + [rng.choice(BAD_TIMES)]),
                "actor": rng.choice(USERS[:2] if in_burst else [*USERS, None]),
                "event_name": "download" if in_burst else rng.choice(EVENTS),
                "doc_id": rng.choice(
                    ["f1", "F1", "new1"] * 150 + [*STORED_IDS, *UNSTORED_IDS, None]
                ),
                "doc_title": rng.choice(NAMES),
                "destination_folder_id": rng.choice([*FOLDER_IDS, None]),
                "visibility": rng.choice(VISIBILITIES),
                "originating_app_id": rng.choice([None, None, "app", "App", ""]),
                "ip_address": rng.choice([None, f"192.0.2.{rng.randrange(200)}"]),
            }
        )
    return entries


def _make_verdicts(rng):
    return [
        {
            "file_id": rng.choice([*DOCUMENT_IDS, "ghost"]),
            "is_sensitive": _random_flag(rng),
            "reviewed_at": BASE_TIMESTAMP + timedelta(days=rng.choice([3, 20, 21, 25])),
        }
        for _ in range(150)
    ]


def _make_memberships():
    """Build groups with deep nesting, a cycle, a self-loop, multiple paths, or no users."""
    nested = [f"group{n}@corp.example" for n in range(14)]
    pairs = [
        *pairwise(["CY@corp.example", *nested, "bob@corp.example"]),
        *[
            (nested[9], nested[2]),
            (nested[4], nested[4].upper()),
            (nested[3], "new@corp.example"),
        ],
        *[
            (nested[1], "Ann@Corp.Example"),
            (nested[7], "ann@corp.example"),
            (nested[5], None),
        ],
        *[
            ("dee@corp.example", member)
            for member in (nested[12], "ÉVA@corp.example", "")
        ],
        *[
            ("nobody@", None),
            ("corp.example", "nobody@"),
            ("corp.example", "corp.example"),
        ],
    ]
    return [{"group_email": group, "member_email": member} for group, member in pairs]


def _make_later_memberships():
    """Build a later snapshot of the group memberships.

    Changes include a removed nested membership, a deleted group that is still referenced, and a
    user address that has become a group.
    """
    retained_rows = [
        row
        for row in _make_memberships()
        if row["group_email"] not in ("nobody@", "group13@corp.example")
        and row["member_email"] not in ("Ann@Corp.Example", "group3@corp.example")
    ]
    pairs = [
        *[
            ("Dee@corp.example", "ANN@corp.example"),
            ("dee@corp.example", "a@b@other.example"),
        ],
        *[("corp.example", "bob@corp.example"), ("corp.example", "ann@corp.example")],
        *[
            ("new@corp.example", "max@mail.corp.example"),
            ("cy@corp.example", "éva@corp.example"),
        ],
        ("bob@corp.example ", "new@corp.example"),
    ]
    return retained_rows + [
        {"group_email": group, "member_email": member} for group, member in pairs
    ]
