"""Helpers for building small, synthetic test corpora."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row version lines covered digest size length host score rank key row_id".split()
)


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def lowered(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def documents(spark, rows, **columns):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows, with conflicting columns."""
    rows = list(rows)
    texts = [text for _, text in rows]
    base_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(
        pa.table(base_columns | extra_columns | columns)
    ).repartition(3)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


LONG_TEXT = generate_text("long", 60_000)

# Null, empty, blank and very long texts, a duplicate row, the same text under two IDs, a null ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t\n \n"),
    (904, LONG_TEXT),
    (905, "Ünï😀 twice over"),
    (905, "Ünï😀 twice over"),
    (906, "Ünï😀 twice over"),
    (None, "no id here"),
]
