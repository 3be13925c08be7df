"""Catalog tables and views the pipeline writes (the sinks).

Tables are Parquet tables in one catalog database whose folder is given by
the caller, so the same code writes to a shared file system on a cluster and
to a scratch folder in tests.  Overwrites go through ``saveAsTable`` or
``INSERT OVERWRITE``; views are catalog views, re-resolved on every read, so
they keep working when the tables under them are replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.repeats import split_members
from ledgerline.session import checkpoint_root

# Typed 18-column landing table of the export.  Text columns are STRING:
# declared widths such as VARCHAR(200) would make Spark reject the long product
# names the export contains.
LANDING_TABLE_DDL = """
    row_id BIGINT,
    order_id STRING,
    order_date DATE,
    ship_date DATE,
    ship_mode STRING,
    customer_id STRING,
    customer_name STRING,
    segment STRING,
    country STRING,
    city STRING,
    state STRING,
    postal_code BIGINT,
    region STRING,
    product_id STRING,
    category STRING,
    sub_category STRING,
    product_name STRING,
    sales DECIMAL(18,4)
"""


#: Ends the name that a table has while its new version takes its place.
REPLACED = "__replaced"
#: A write task keeps files of so many partitions open; only if it meets more of them, the rest of its rows is sorted.
OPEN_PARTITIONS = "32"


@contextmanager
def _option(session: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session option that holds for one write."""
    before = session.conf.get(name)
    session.conf.set(name, value)
    try:
        yield
    finally:
        session.conf.set(name, before)


def _unsorted(df: DataFrame):
    """Lets tasks write partitioned rows as they come, without sorting (and spilling) all of them first."""
    return _option(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTITIONS)


class Warehouse:
    """A catalog database of Parquet tables at a given folder."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
        self._finish_switches()

    def name(self, table: str) -> str:
        """The quoted catalog name of a table of this database."""
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        """Whether the table or view exists in this database."""
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        """A stored table or view."""
        return self.spark.table(self.name(table))

    def replace(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
        """Replace schema and rows of a table (idempotent full load).

        All rows are written once, to a new folder under a name of their own;
        then the names are switched.  A job that stops before leaves the old
        table, and so does input or code that fails; one that stops between the
        two renames is finished by the next ``Warehouse`` of this database.
        Rows may stem from the table itself.  The files of the old version stay
        in its folder, for readers that are still at work; remove them when no
        job runs.
        """
        version = uuid.uuid4().hex
        new, old = f"{table}__new_{version}", f"{table}{REPLACED}"
        written = df.write.format("parquet").option("path", f"{self.location.rstrip('/')}/{table}-{version}")
        if partition_by:
            written = written.partitionBy(*partition_by)
        with _unsorted(df):
            written.saveAsTable(self.name(new))
        if self.exists(table):
            self._rename(table, old)
        self._rename(new, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(old)}")

    def _rename(self, table: str, to: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(to)}")

    def _finish_switches(self) -> None:
        """Give tables their name back where a replacement stopped between its two renames."""
        for row in self.spark.sql(f"SHOW TABLES IN `{self.database}` LIKE '*{REPLACED}'").collect():
            old = row["tableName"]
            table = old.removesuffix(REPLACED)
            if self.exists(table):
                self.spark.sql(f"DROP TABLE {self.name(old)}")
            else:
                self._rename(old, table)

    def refresh(self, df: DataFrame, table: str, schema: str) -> None:
        """Keep the table and its schema, swap its rows (views survive)."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema}) USING parquet")
        cols = [f.name for f in self.spark.table(self.name(table)).schema.fields]
        _overwrite_safely(
            self.spark, df.select(*cols), lambda f: f.write.insertInto(self.name(table), overwrite=True)
        )

    def overwrite_partitions(self, df: DataFrame, table: str, partition_cols) -> None:
        """Rewrite only the partitions present in ``df`` (dynamic overwrite).

        ``df`` must list the partition columns last, as the table stores them.
        """
        cols_by = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
        if not self.exists(table):
            self.replace(df, table, partition_by=cols_by)
            return
        cols = [f.name for f in self.spark.table(self.name(table)).schema.fields]
        # The mode is read from the session that runs the write, which inside
        # a streaming micro-batch is a clone of ``self.spark``.
        with _option(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            _overwrite_safely(
                self.spark, df.select(*cols), lambda f: f.write.insertInto(self.name(table), overwrite=True)
            )

    def partition_columns(self, table: str) -> list[str]:
        """The table's partition columns, in order."""
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}") if c.isPartition]

    def upsert(self, new_rows: DataFrame, table: str, keys: Sequence[str], touched: DataFrame | None = None,
               perhaps: DataFrame | None = None) -> None:
        """Replace the rows of ``table`` whose key is in ``new_rows``; insert the others.

        With ``touched``, a table of distinct keys that include all new ones,
        rows with these keys that have no new row are removed.

        ``perhaps`` are the rows of ``table`` whose key may be touched, if they
        are stored already: all that ``split_members`` finds for the touched keys.

        For a table partitioned on one column, only partitions that hold an
        old or a new version of a touched key are rewritten, and partitions
        left without rows are dropped; the rest of the table is not read beyond
        its key and partition columns.  A rewritten partition is written once,
        to a new folder that then becomes its location; its old files stay for
        readers that are still at work.  An unpartitioned table is rewritten whole.
        """
        current = self.read(table)
        cols = current.columns
        incoming = new_rows.select(*cols)
        touched_keys = incoming.select(*keys) if touched is None else touched.select(*keys)
        parts = self.partition_columns(table)
        if not parts:
            merged = current.join(touched_keys, list(keys), "left_anti").unionByName(incoming)
            self.replace(merged, table)
            return
        p = parts[0]
        # Rows whose key surely isn't touched are passed on as they are; only
        # the others are compared with the touched keys.
        found = split_members(current.select(*keys, p), touched_keys, keys)[0] if perhaps is None else perhaps
        old_parts = found.join(touched_keys, list(keys), "left_semi").select(p)
        touched_parts = old_parts.unionByName(incoming.select(p)).distinct()
        # Partition values are bounded by the partition count; as literals they
        # keep the scan to the touched partitions.
        values = [r[p] for r in touched_parts.collect()]
        found, others = split_members(current.where(F.col(p).isin(values)), touched_keys, keys)
        if perhaps is not None:
            found = perhaps.where(F.col(p).isin(values)).select(*cols)
        # Only rows that may have changed are shuffled; all others are written where they are read.
        compared = found.join(touched_keys, list(keys), "left_anti").unionByName(incoming).hint("rebalance", p)
        merged = others.unionByName(compared).select(*cols)
        folder = f"{self.location.rstrip('/')}/{table}-merged-{uuid.uuid4().hex}"
        with _unsorted(merged):
            merged.write.partitionBy(p).parquet(folder)
        filled = self._move_partitions(table, p, self.spark.read.schema(current.schema).parquet(folder).inputFiles())
        for v in sorted(set(map(str, values)) - filled):
            self.drop_partition(table, **{p: v})

    def _move_partitions(self, table: str, p: str, files: Sequence[str]) -> set[str]:
        """Let the folders of ``files``, which are partitioned as ``table`` is, take the place of its partitions; returns their values."""
        places = {unquote(file.rpartition("/")[0]) for file in files}
        values = {unquote(place.rpartition(f"/{p}=")[2]): place for place in places}
        for value, place in sorted(values.items()):
            partition = f"PARTITION ({p} = '{value}')"
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {partition} LOCATION '{place}'")
            self.spark.sql(f"ALTER TABLE {self.name(table)} {partition} SET LOCATION '{place}'")
        return set(values)

    def upsert_partitions(self, rows: DataFrame, table: str, partition_col: str, values) -> None:
        """Make the partitions ``values`` of ``table`` hold exactly ``rows``.

        Partitions in ``values`` that ``rows`` leaves empty are dropped; other
        partitions are not touched.
        """
        checkpoint_root(self.spark)
        rows = rows.checkpoint(eager=True)
        filled = {str(r[0]) for r in rows.select(partition_col).distinct().collect()}
        self.overwrite_partitions(rows, table, partition_col)
        for v in sorted(set(map(str, values)) - filled):
            self.drop_partition(table, **{partition_col: v})

    def drop_partition(self, table: str, **values: object) -> None:
        """Drop the partition with these values of all partition columns, if it is there."""
        spec = ", ".join(f"{column} = '{value}'" for column, value in values.items())
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({spec})")

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows to a table, creating it on first use."""
        if not self.exists(table):
            df.write.mode("overwrite").format("parquet").saveAsTable(self.name(table))
            return
        cols = [f.name for f in self.spark.table(self.name(table)).schema.fields]
        df.select(*cols).write.insertInto(self.name(table), overwrite=False)

    def publish_view(self, view: str, query: str) -> None:
        """Create or replace a catalog view; ``{db}`` in the query is this database."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query.format(db=f'`{self.database}`')}")

    def create_landing_table(self, table: str = "landing_sales") -> None:
        """Recreate the typed 18-column landing table, empty."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({LANDING_TABLE_DDL}) USING parquet")

    def row_count(self, table: str) -> int:
        """Rows of a stored table or view."""
        return int(self.read(table).count())


def _overwrite_safely(spark: SparkSession, df: DataFrame, write) -> None:
    """Run an overwrite; if Spark refuses because ``df`` reads the target,
    cut the lineage with a reliable checkpoint in the shared folder and retry."""
    try:
        write(df)
    except AnalysisException as e:
        if "UNSUPPORTED_OVERWRITE" not in str(e.getCondition() or ""):
            raise
        checkpoint_root(spark)
        write(df.checkpoint(eager=True))
