"""A uniform catalog of any size. File ``n`` is in folder ``n // 10``; folder 0 has no file row."""

import hashlib

from pyspark.sql import functions as F

from foldersift.schemas import FILES, PARENTS, PERMISSIONS, USER_FILES


def file_id(number):
    return hashlib.md5(str(number).encode()).hexdigest()


def populate_catalog(catalog, n_files, *tables):
    keys_df = catalog.spark.range(1, n_files + 1).selectExpr(
        "id AS n", "md5(string(id)) AS key"
    )
    email_expr = "concat('user', n % 500, '@corp.example')"
    exprs_by_table = {
        FILES: ["key AS id", "concat('file ', n) AS name", "n AS db_id"],
        USER_FILES: ["key AS id", f"{email_expr} AS user_email"],
        PERMISSIONS: [
            "key AS file_id",
            "string(n % 500) AS id",
            f"{email_expr} AS email_address",
        ],
        PARENTS: ["key AS file_id", "md5(string(n DIV 10)) AS parent_id"],
    }

    def write_tables(transaction):
        for table in tables or exprs_by_table:
            df = keys_df.selectExpr(*exprs_by_table[table])
            null_columns = {
                name: F.lit(None) for name in table.columns if name not in df.columns
            }
            transaction.replace(table, df.withColumns(null_columns), n_files)

    catalog.transact(write_tables)
    return catalog
