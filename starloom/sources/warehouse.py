"""Storage of a warehouse: calendar, country, city, conditions, the
temperature fact and the stage under one root folder.

The fact is partitioned by calendar month (yyyymm of its date; 0 for keys
outside the calendar), so a merge rewrites only the months its batch
touches.  All writes of a load take effect together (see ``snapshots``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import full_date_of, month_key
from starloom.operators.dimensions import dim_date
from starloom.sources.snapshots import TableStore, largest
from starloom.sources.tables import (CITY_SCHEMA, CONDITION_SCHEMA, COUNTRY_SCHEMA, DATE_SCHEMA, FACT_SCHEMA,
                                     STAGE_SCHEMA)

# Tables of the warehouse, their schemas, and the fact's partition column.
WAREHOUSE_SCHEMAS = {
    "date": DATE_SCHEMA,
    "country": COUNTRY_SCHEMA,
    "city": CITY_SCHEMA,
    "conditions": CONDITION_SCHEMA,
    "temperature": FACT_SCHEMA,
    "stage": STAGE_SCHEMA,
    "reply_rejects": "response_id BIGINT, city STRING, status INT, reason STRING, batch STRING",
    "line_rejects": "line_no BIGINT, line STRING, reason STRING",
}
FACT_TABLE = "temperature"
FACT_PARTITION = "month"
# INT columns by which tables are partitioned.
PARTITIONS = {FACT_TABLE: FACT_PARTITION, "reply_rejects": "minute"}
# Emptying order of a reset: the fact first, then the dimensions it references.
RESET_ORDER = ("temperature", "conditions", "city", "country", "date")

# Bits of day and of city that the curve tells apart.
_CURVE_BITS = 16


def fact_month(date_id_col="date_id"):
    return F.coalesce(month_key(full_date_of(date_id_col)), F.lit(0)).cast("int")


class Warehouse(TableStore):
    """A warehouse stored as Parquet folders under ``root``."""

    def columns(self, table: str) -> list[str]:
        return [c.strip().split(" ")[0] for c in WAREHOUSE_SCHEMAS[table].split(",")]

    def read(self, table: str, with_partition: bool = False) -> DataFrame:
        """The table's rows; a table that was never written raises FileNotFoundError."""
        part = PARTITIONS.get(table)
        rows = self.load(table, WAREHOUSE_SCHEMAS[table], part)
        return rows if with_partition or not part else rows.drop(part)

    def overwrite(self, table: str, df: DataFrame) -> None:
        if table == FACT_TABLE:
            self._write_fact(df, keep=False)
        else:
            self.store(table, df.select(*self.columns(table)))

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a table other than the fact."""
        self.add(table, df.select(*self.columns(table)), WAREHOUSE_SCHEMAS[table])

    def quarantine(self, rejects: DataFrame, load_time: _dt.datetime) -> None:
        """Keep a run's rejected replies, in place of those that an earlier attempt at the run left."""
        minute = int((load_time - _dt.datetime(1970, 1, 1)).total_seconds() // 60)
        rows = rejects.withColumn("batch", F.lit(str(load_time))).select(*self.columns("reply_rejects"))
        self.store("reply_rejects", rows.withColumn("minute", F.lit(minute)), "minute", keep=True, gone=[minute])

    def overwrite_fact_months(self, df: DataFrame, months: Iterable[int] = ()) -> None:
        """Replace only the fact months present in ``df``; those of ``months`` that it has no rows of become empty."""
        with self.changes():
            self._write_fact(df, keep=True, gone=months)

    def _write_fact(self, df: DataFrame, keep: bool, gone: Iterable[int] = ()) -> None:
        with self.changes():
            before = self.largest_fact_key() if keep else 0
            rows = df.select(*self.columns(FACT_TABLE))
            self.store(FACT_TABLE, rows.withColumn(FACT_PARTITION, fact_month()), FACT_PARTITION, keep, gone)
            self.note("largest fact key", max(before, largest(df, "temperature_id")))

    def cluster_fact(self, rows_per_file: int = 2_000_000) -> None:
        """Write the fact anew so that reports on few cities, or few days, skip most files of each month.

        Rows follow a space-filling curve: the bits of day and city key alternate, so
        each file holds a few days of a few cities.  Rows and keys stay as they are; later
        merges write the months that they touch in plain order.
        """
        fact = self.read(FACT_TABLE, with_partition=True)
        most = largest(fact, "city_id") + 1
        place = {"day": F.dayofmonth(full_date_of("date_id")) * (1 << _CURVE_BITS) / 32,
                 "city": F.greatest("city_id", F.lit(0)) * (1 << _CURVE_BITS) / most}
        curve = F.lit(0).cast("long")
        for shift, cell in enumerate(place.values()):
            cell = F.coalesce(F.floor(cell), F.lit(0)).cast("long")
            for bit in range(_CURVE_BITS):
                curve = curve.bitwiseOR(F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1).cast("long")), 2 * bit + shift))
        self.store(FACT_TABLE, fact, FACT_PARTITION, order=curve, rows_per_file=rows_per_file)

    def storage(self) -> DataFrame:
        """(table_name, folders, files, bytes) of what each table uses now."""
        rows = []
        for table in sorted(t for t in self._tables() if not t.startswith("#")):
            sizes = []
            for folder in self.folders(table):
                files, place = self._files(f"{self.root}/{table}/{folder}")
                sizes += [f.getLen() for f in files.listStatus(place) if f.getPath().getName().endswith(".parquet")]
            rows.append((table, len(self.folders(table)), len(sizes), sum(sizes)))
        return self.spark.createDataFrame(rows, "table_name STRING, folders BIGINT, files BIGINT, bytes BIGINT")

    def largest_fact_key(self) -> int:
        """Kept with the fact, so that merges need not scan it."""
        return self.noted("largest fact key") or 0

    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[table])

    def create(self) -> None:
        """Make each table that doesn't exist yet: the calendar complete, the others empty."""
        missing = [t for t in (*RESET_ORDER, "stage") if not self.exists(t)]
        with self.changes():
            for table in missing:
                self.overwrite(table, dim_date(self.spark) if table == "date" else self.empty(table))

    def reset(self) -> None:
        """Empty the fact, then the dimensions."""
        with self.changes():
            for table in RESET_ORDER:
                self.overwrite(table, self.empty(table))

    @classmethod
    def seeded(cls, spark: SparkSession, root: str, country: DataFrame, city: DataFrame,
               conditions: DataFrame, fact: DataFrame | None = None) -> Warehouse:
        """A warehouse at ``root`` holding copies of existing tables."""
        wh = cls(spark, root)
        with wh.changes():
            wh.overwrite("country", country)
            wh.overwrite("city", city)
            wh.overwrite("conditions", conditions)
            if fact is not None:
                wh.overwrite("temperature", fact)
            wh.create()
        return wh
