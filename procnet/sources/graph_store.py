"""Persisting the audit graph as five Parquet tables and reading it back.

Dimension tables are written before contracts and links, so a reader never finds a
contract whose agency or supplier table is missing. Contracts are sorted inside each file
by agency, supplier and signing date, which lets Parquet min/max statistics skip row
groups for filters on those columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procnet.operators.entities import ProcurementGraph
from procnet.session import scratch_path
from procnet.sources import schemas

TABLE_ORDER = ["agencies", "suppliers", "modalities", "contracts", "supplier_links"]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a table to its declared graph schema."""
    schema = schemas.GRAPH_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_graph(graph: ProcurementGraph, path: str, mode: str = "overwrite") -> None:
    """Write the five tables under ``path``; ``overwrite`` replaces a previous graph."""
    tables = graph.tables()
    for name in TABLE_ORDER:
        df = conform(tables[name], name)
        if name == "contracts":
            df = df.sortWithinPartitions("agency_id", "supplier_id", "signed_on")
        df.write.mode(mode).parquet(f"{path.rstrip('/')}/{name}")


def read_graph(spark: SparkSession, path: str) -> ProcurementGraph:
    """Read the five tables with their declared schemas."""
    base = path.rstrip("/")
    return ProcurementGraph(**{
        name: spark.read.schema(schemas.GRAPH_SCHEMAS[name]).parquet(f"{base}/{name}")
        for name in TABLE_ORDER
    })


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty table when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # The limit tells the planner that nothing is there, and it leaves out joins with it.
        return spark.createDataFrame([], schema).limit(0)


def write_report(df: DataFrame, path: str, name: str) -> DataFrame:
    """Write a small report table beside the graph tables at ``path`` and read it back."""
    target = f"{path.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under the checkpoint root and read back.

    Like a checkpoint, this keeps plans short and lets work go on after an executor is lost.
    The planner also learns the size of the table from its files, and so joins small ones
    without shuffling the other side.
    """
    return write_report(df, scratch_path(df.sparkSession, name), "part")
