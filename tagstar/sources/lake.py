"""Writing to the data lake and loading the warehouse.

Tables are folders of Parquet (or headed CSV) parts under a root URI, one
sub-folder per zone.  Nothing here deletes data: a write refuses an existing
folder unless told to append, and publishing writes every table of a run
into a new version folder (``<root>/<zone>/<table>/<run>``), then commits
the run by appending its rows to an append-only manifest
(``<root>/_published``).  The current version of a table is the one of the
latest committed run, so each run replaces the previous one for readers, a
run stopped before its commit is invisible, and a rerun on the same inputs
commits identical tables.  Warehouse tables are catalog tables whose data
folder is likewise new on every overwrite load; columns match by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstar.sources.tables import read_if_present

# CSV dialect of the model exports: header, comma, doubled quotes inside
# quoted fields, no trimming, null as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "multiLine": "true",
}


# A file whose fields may hold line breaks is read by one task, so files stay small.
CSV_ROWS_PER_FILE = 1 << 19


def zone_path(root: str, zone: str, table: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{table}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a new folder at ``path`` (Parquet or headed CSV), or append to it."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)
    else:
        w.format(fmt).save(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder written by ``write_table(..., fmt='csv')`` into the types of ``schema``.

    Columns are found by header name, whatever their order; other columns are
    left out.  A folder that lacks a column is refused, as are files whose
    headers differ.  An empty field is null, other text is kept as it is.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    types = {f.name: f.dataType for f in schema.fields}
    found = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header])
    reader = spark.read.schema(found).options(**CSV_OPTIONS, enforceSchema="false", mode="FAILFAST")
    return reader.csv(path).select(*types)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written data.

    Later steps read the staged copy, so they all see the same rows (dense
    keys, hashes) and the plan above the stage is not recomputed.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


MANIFEST = "_published"
MANIFEST_SCHEMA = ("run string, committed_at timestamp_ntz, table_name string, zone string, "
                   "location string, row_count bigint")


def publish(tables: Mapping[str, tuple[str, DataFrame]], root: str, fmt: str = "parquet",
            run: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write each ``name -> (zone, df)`` as a new version under ``root``; commit; return the manifest rows.

    Every table is written first; the manifest rows (``run, committed_at,
    table_name, zone, location, row_count``, counted from the written data)
    are appended last, which commits the run.
    """
    root = root.rstrip("/")
    run = run or uuid.uuid4().hex[:12]
    spark = None
    rows = []
    for name, (zone, df) in tables.items():
        spark = df.sparkSession
        path = f"{zone_path(root, zone, name)}/{run}"
        write_table(df, path, fmt, partition_by=partition_by)
        written = spark.read.parquet(path) if fmt == "parquet" else read_csv_table(spark, path, df.schema)
        rows.append((name, zone, path, written.count()))
    manifest = spark.createDataFrame(rows, "table_name string, zone string, location string, row_count bigint")
    manifest = manifest.select(F.lit(run).alias("run"), F.localtimestamp().alias("committed_at"), "*")
    manifest.coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")
    return manifest.select("table_name", "zone", "row_count")


def is_published(spark: SparkSession, root: str, table: str) -> bool:
    """Whether a version of ``table`` was ever committed under ``root``."""
    manifest = read_if_present(spark, f"{root.rstrip('/')}/{MANIFEST}", MANIFEST_SCHEMA)
    return manifest is not None and not manifest.where(F.col("table_name") == table).isEmpty()


def current_location(spark: SparkSession, root: str, table: str) -> str:
    """Folder of the latest committed version of ``table`` under ``root``."""
    m = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/{MANIFEST}")
    row = (m.where(F.col("table_name") == table)
           .agg(F.max_by("location", F.struct("committed_at", "run")).alias("loc")).first())
    if row is None or row["loc"] is None:
        raise KeyError(f"{table} was never published under {root}")
    return row["loc"]


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The latest committed version of a published Parquet table."""
    return spark.read.parquet(current_location(spark, root, table))


def read_versions(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The rows of every committed version of a published Parquet table, or None without one."""
    manifest = read_if_present(spark, f"{root.rstrip('/')}/{MANIFEST}", MANIFEST_SCHEMA)
    found = [] if manifest is None else manifest.where(F.col("table_name") == table).select("location").collect()
    return spark.read.parquet(*(r.location for r in found)) if found else None


def new_work_dir(root: str) -> str:
    """A new folder under ``root`` for the steps of one run, invisible to readers."""
    return f"{root.rstrip('/')}/work/{uuid.uuid4().hex[:12]}"


def load_table(df: DataFrame, table: str, location: str, mode: str = "overwrite") -> int:
    """Load ``df`` into catalog table ``table`` stored at ``location``, by column name.

    ``overwrite`` replaces the table's rows, ``append`` adds to them.
    Returns the table's row count after the load.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    spark = df.sparkSession
    if mode == "append" and spark.catalog.tableExists(table):
        target_cols = [c.name for c in spark.catalog.listColumns(table)]
        missing = set(target_cols) - set(df.columns)
        if missing:
            raise ValueError(f"columns {sorted(missing)} missing for {table}")
        df.select(*target_cols).write.mode("append").saveAsTable(table)
    else:
        # a new data folder on every load: the previous one is left alone
        df.write.mode("overwrite").option("path", f"{location.rstrip('/')}/{uuid.uuid4().hex[:12]}") \
            .saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table).count()


def load_warehouse(spark: SparkSession, published: Mapping[str, str], database: str,
                   location: str, mode: str = "overwrite") -> DataFrame:
    """Load published Parquet tables ``name -> path`` into ``database``; return row counts."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location.rstrip('/')}'")
    rows = []
    for name, path in published.items():
        n = load_table(spark.read.parquet(path), f"{database}.{name}", f"{location.rstrip('/')}/{name}", mode)
        rows.append((name, n))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")

