"""Expose a warehouse's tables in the Spark catalog, one database per layer.

After ``register_warehouse`` the tables can be queried with SQL, e.g.
``SELECT * FROM fact.temperature JOIN dim.city USING (city_id)``.  They are
views: dropping them leaves the files in place.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.sources.warehouse import WAREHOUSE_SCHEMAS, Warehouse

# Layer (catalog database) of each warehouse table.
LAYERS = {"date": "dim", "country": "dim", "city": "dim", "conditions": "dim",
          "temperature": "fact", "stage": "stage"}


def register_warehouse(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Create the layer databases and a view of each warehouse table as it is now.

    Returns the qualified names registered.  Call it again after a load, as the
    views keep showing the tables that they were made from.
    """
    names = []
    for table, layer in LAYERS.items():
        if not warehouse.exists(table):
            continue
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        folders = warehouse.folders(table)
        if folders:
            place = f"{warehouse.root}/{table}/{{{','.join(folders)}}}"
            rows = f"SELECT {', '.join(warehouse.columns(table))} FROM parquet.`{place}`"
        else:
            columns = [c.strip().split(" ") for c in WAREHOUSE_SCHEMAS[table].split(",")]
            rows = f"SELECT {', '.join(f'CAST(NULL AS {kind}) AS {name}' for name, kind in columns)} WHERE false"
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS {rows}")
        names.append(f"{layer}.{table}")
    return names
