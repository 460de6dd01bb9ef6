"""Three synthetic listing pages whose catalog, paths and reports can be verified by hand."""

from foldersift.functions.files import FOLDER_TYPE
from tests.support.tables import page

ANN, BOB = "ann@corp.example", "bob@corp.example"


def folder(file_id, name, *parents, **fields):
    return {
        "id": file_id,
        "name": name,
        "mimeType": FOLDER_TYPE,
        "parents": list(parents),
    } | fields


def make_permission(grant_id, perm_type, role, **fields):
    return {"id": grant_id, "type": perm_type, "role": role} | fields


ANN_OWNER_PERMISSION = make_permission("pa", "user", "owner", emailAddress=ANN)
PUBLIC_PERMISSION = make_permission("any", "anyone", "reader")

ANN_FOLDERS = [
    folder(
        "A",
        "Team",
        "0AaUk9PVA",
        owners=[{"emailAddress": ANN}],
        permissions=[ANN_OWNER_PERMISSION],
    ),
    folder("B", "Ops", "A"),
    folder("C", "Shared", "A", "B"),
]
ANN_FILES = [
    {
        "id": "f1",
        "name": "Passwords.txt",
        "parents": ["C"],
        "owners": [{"emailAddress": ANN}, {"emailAddress": BOB}],
        "permissions": [
            ANN_OWNER_PERMISSION,
            PUBLIC_PERMISSION,
            make_permission("dom", "domain", "reader", domain="corp.example"),
        ],
    },
    {
        "id": "f2",
        "name": "monkey.png",
        "trashed": True,
        "parents": ["gone"],
        "permissions": [PUBLIC_PERMISSION],
    },
]
BOB_FILES = [
    {
        "id": "f1",
        "name": "renamed",
        "description": "late",
        "parents": ["0AbUk9PVA"],
        "permissions": [
            make_permission("any", "anyone", "writer"),
            make_permission("pb", "user", "writer", emailAddress=BOB),
        ],
    },
    folder("N", None, permissions=[make_permission("px", "user", "owner")]),
    {
        "id": "f3",
        "name": "notes",
        "parents": ["N"],
        "permissions": [
            make_permission("pb", "user", "owner", emailAddress=BOB, deleted=True),
            PUBLIC_PERMISSION,
        ],
    },
    folder("X", "x", "Y"),
    folder("Y", "y", "X"),
]

SMALL_PAGES = [
    page(1, ANN_FOLDERS, next_token="t1"),
    page(2, ANN_FILES, page_no=1, page_token="t1"),
    page(3, BOB_FILES, user_ord=1, user_email=BOB),
]

EXPECTED_ROW_COUNTS = {"files": 9, "user_files": 10, "permissions": 9, "parents": 10}

EXPECTED_FOLDER_PATHS = [
    ("0AaUk9PVA", "root"),
    ("0AbUk9PVA", "root"),
    ("A", "root > Team"),
    ("B", "root > Team > Ops"),
    ("C", "root > Team > Ops > Shared"),
    ("C", "root > Team > Shared"),
    ("N", None),
    ("f1", "root > Passwords.txt"),
    ("f1", "root > Team > Ops > Shared > Passwords.txt"),
    ("f1", "root > Team > Shared > Passwords.txt"),
    ("f2", "missing > monkey.png"),
    ("f3", "notes"),
    ("gone", "missing"),
]
