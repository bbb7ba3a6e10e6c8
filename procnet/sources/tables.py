"""Reading the relational extract and its side tables.

Every table is read with a declared schema, never inferred. A source is either a folder of
Parquet files named after the tables or a JDBC connection; JDBC reads can be split over a
numeric partition column so that the extract is pulled by many tasks at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procnet.sources import schemas

TABLE_SCHEMAS = {
    "fato_contratos": schemas.FACT,
    "dim_orgaos": schemas.AGENCY_DIM,
    "dim_fornecedores": schemas.SUPPLIER_DIM,
    "dim_modalidades": schemas.MODALITY_DIM,
    "estabelecimento": schemas.REGISTRY,
    "lookup_responses": schemas.RESPONSES,
    "partners": schemas.PARTNERS,
    "bids": schemas.BIDS,
}

# Column names of the second extract layout, renamed to the first layout on read.
REGISTRY_LAYOUT_RENAMES = {
    "dim_orgaos": {"orgao_entidade_nome": "nome_orgao"},
    "dim_modalidades": {"modalidade_nome": "nome_modalidade"},
}


@dataclass(frozen=True)
class JdbcSource:
    """A relational source. ``partitions`` maps a table to (column, lower, upper, count)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    partitions: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)


def read_table(spark: SparkSession, source: str | JdbcSource, name: str,
               layout: str = "http") -> DataFrame:
    """Read one table by name with its declared schema.

    ``layout`` is ``"http"`` (the default column names) or ``"registry"``, whose agency and
    method name columns are renamed on read. Columns the source lacks come back as nulls.
    """
    schema = TABLE_SCHEMAS[name]
    if isinstance(source, JdbcSource):
        part = source.partitions.get(name)
        if part:
            column, lower, upper, count = part
            raw = spark.read.jdbc(source.url, name, column=column, lowerBound=lower,
                                  upperBound=upper, numPartitions=count,
                                  properties=source.properties)
        else:
            raw = spark.read.jdbc(source.url, name, properties=source.properties)
        renames = REGISTRY_LAYOUT_RENAMES.get(name, {}) if layout == "registry" else {}
        for old, new in renames.items():
            if old in raw.columns:
                raw = raw.withColumnRenamed(old, new)
        return raw.select([
            (F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ])
    path = f"{source.rstrip('/')}/{name}.parquet"
    if layout == "registry" and name in REGISTRY_LAYOUT_RENAMES:
        raw = spark.read.parquet(path)
        for old, new in REGISTRY_LAYOUT_RENAMES[name].items():
            if old in raw.columns:
                raw = raw.withColumnRenamed(old, new)
        return raw.select([
            (F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ])
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Star:
    """The contract fact with its three dimensions."""

    fact: DataFrame
    agencies: DataFrame
    suppliers: DataFrame
    modalities: DataFrame


def read_star(spark: SparkSession, source: str | JdbcSource, layout: str = "http") -> Star:
    """Read the fact table and its agency, supplier and method dimensions."""
    return Star(
        fact=read_table(spark, source, "fato_contratos", layout),
        agencies=read_table(spark, source, "dim_orgaos", layout),
        suppliers=read_table(spark, source, "dim_fornecedores", layout),
        modalities=read_table(spark, source, "dim_modalidades", layout),
    )


def read_registry(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Company establishments with the 14-digit tax id built from its three text parts."""
    reg = read_table(spark, source, "estabelecimento")
    return reg.withColumn("tax_id", F.concat("cnpj_basico", "cnpj_ordem", "cnpj_dv"))


def read_responses(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return read_table(spark, source, "lookup_responses")


def read_partners(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return read_table(spark, source, "partners")


def read_bids(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    return read_table(spark, source, "bids")
