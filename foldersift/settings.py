"""Default parameters for the named queries. Each query accepts overrides as keyword arguments."""

# Addresses in any other domain are considered external.
OWN_DOMAIN = "corp.example"

# Catalog export timestamp, used as the reference time for expiry and freshness checks.
EXPORTED_AT = "2024-03-01T00:00:00Z"

# A shared file last used before this cutoff is stale.
STALE_BEFORE = "2023-04-01T00:00:00Z"

# A partial listing stores only these fields, or only files modified after this cutoff.
FIELD_LIST = "id,name,description,parents"
RECENT_AFTER = "2024-01-01T00:00:00Z"

# The time range stored by the activity command.
ACTIVITY_START = "2024-03-04T00:00:00Z"
ACTIVITY_END = "2024-03-25T00:00:00Z"

# Models are trained on verdicts and log entries before this cutoff and tested on the rest.
HOLDOUT_FROM = "2024-03-22T00:00:00Z"

# The sharing model is trained on files created before this cutoff and tested on the rest.
NEW_FILES_FROM = "2023-06-01T00:00:00Z"

# Auditor-defined sensitive keywords, and the auditor's id pattern for users' root folders.
AUDITOR_KEYWORDS = (
    "passw",
    "key",
    "api key",
    "token",
    "payroll",
    "PWD",
    "Wörter",
    "iban",
)
AUDITOR_ROOT_PATTERN = "0%"
