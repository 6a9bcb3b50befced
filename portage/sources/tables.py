"""Readers for the legacy source tables and the control tables.

Parquet carries no keys, so the declared schema of every legacy source table
lives here.  ``scan_declared`` compares the file schema against the declaration
before any row is read, which costs one footer read and no data scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the five legacy source tables, in column order.
SOURCE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "dept_master": [
        ("dept_id", "bigint"),
        ("dept_nm", "string"),
        ("dept_loc", "string"),
        ("active_flg", "string"),
    ],
    "prv_tbl": [
        ("prv_id", "bigint"),
        ("prv_nm", "string"),
        ("prv_typ_cd", "string"),
        ("dept_id", "bigint"),
        ("npi_num", "string"),
    ],
    "patient_records": [
        ("pat_id", "bigint"),
        ("pat_st_cd", "string"),
        ("fst_nm", "string"),
        ("lst_nm", "string"),
        ("dob", "date"),
        ("sex_cd", "string"),
        ("admit_dt", "timestamp_ntz"),
        ("discharge_dt", "timestamp_ntz"),
        ("created_ts", "timestamp"),
        ("updated_ts", "timestamp"),
    ],
    "enc_log": [
        ("enc_id", "bigint"),
        ("pat_id", "bigint"),
        ("prv_id", "bigint"),
        ("enc_typ_cd", "string"),
        ("enc_dt", "timestamp_ntz"),
        ("bill_amt", "decimal(10,2)"),
        ("pmt_st_cd", "string"),
        ("notes_txt", "string"),
    ],
    "dx_codes": [
        ("dx_id", "bigint"),
        ("enc_id", "bigint"),
        ("dx_cd", "string"),
        ("dx_desc", "string"),
        ("primary_flg", "string"),
    ],
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Schema under which the legacy source tables appear in the estate catalog.
LEGACY_SCHEMA = "ops_legacy"


def declared_struct(table: str) -> T.StructType:
    """The declared schema of a source table as a Spark struct."""
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in SOURCE_SCHEMAS[table])
    return T.StructType.fromDDL(ddl)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table as it is."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_declared(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a whole source table with its declared schema, names in lower case.

    Raises ``ValueError`` when a declared column is missing or stored with
    another type.  The check only needs the Parquet footer, so it runs before
    any row is read; the returned frame is lazy.
    """
    raw = read_table(spark, base_dir, table)
    stored = {}
    for field in raw.schema.fields:
        stored.setdefault(field.name.lower(), field)
    problems = []
    for name, dtype in SOURCE_SCHEMAS[table]:
        field = stored.get(name)
        if field is None:
            problems.append(f"{table}.{name} is missing")
        elif field.dataType.simpleString() != dtype:
            problems.append(
                f"{table}.{name} is {field.dataType.simpleString()}, declared {dtype}"
            )
    if problems:
        raise ValueError("declared schema check failed: " + "; ".join(problems))
    return raw.select(
        *[F.col(f"`{stored[name].name}`").alias(name) for name, _ in SOURCE_SCHEMAS[table]]
    )


def read_sources(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All five source tables, each checked against its declared schema."""
    return {t: scan_declared(spark, base_dir, t) for t in SOURCE_TABLES}
