"""Continuous contract ingestion and alerting with Structured Streaming.

Fact rows are read as a stream (in arrival order) and each micro-batch is handled in
``foreachBatch``:

1. rows whose agency, supplier key (exact text) or method do not resolve in the dimensions
   go to a quarantine table with the failing references;
2. of the accepted rows, the earliest arrival of each contract key that no earlier batch
   holds is appended to the contracts table; later versions change nothing. The table is
   partitioned by the year in the contract key, and a batch looks its keys up only in the
   years that they name;
3. the new contracts are paired with each other and with every stored contract signed
   within the window of one of them (no watermark, so a late contract still pairs with all
   earlier ones), and the repeat-contract and split-purchase pairs they add are appended.
   Files are sorted by signing date, so those of other months are skipped;
4. per-agency count and spend deltas are appended.

Every output of batch ``N`` is written to its own ``batch_id=N`` folder in overwrite mode,
and a batch reads only the folders of earlier batches. A batch replayed after a failure
therefore rewrites the same rows: nothing is lost or written twice, and the result does
not depend on where the micro-batch boundaries fall.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procnet.functions.text import VERSION_KEY, strip_ws
from procnet.operators.entities import supplier_names
from procnet.operators.pairs import MAX_DAYS, NO_BID_LIMIT, REPEAT_COLUMNS, SPLIT_COLUMNS, close_pairs_with_new
from procnet.operators.records import resolve_records
from procnet.sources import schemas
from procnet.sources.graph_store import read_or_empty, stored
from procnet.sources.tables import Star

# Fact columns the stream reads; copies of a row share contract key and arrival instant.
_FACT_USED = ["id_contrato_pncp", "atualizado_em", "orgao_entidade_id", "cnpj_contratada",
              "id_modalidade", "numero_contrato", "valor_global", "data_assinatura"]

OUTPUTS = ("contracts", "quarantine", "repeat_alerts", "split_alerts", "agency_spend")

STREAM_CONTRACT = T.StructType([
    T.StructField("contract_id", T.StringType()), T.StructField("agency_id", T.StringType()),
    T.StructField("supplier_id", T.StringType()), T.StructField("modality_id", T.IntegerType()),
    T.StructField("contract_number", T.StringType()), T.StructField("total_value", schemas.MONEY),
    T.StructField("signed_on", T.DateType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()), T.StructField("key_year", T.StringType()),
])


@dataclass(frozen=True)
class StreamStore:
    """Folders of the stream's tables under one root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def read_fact_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The fact table as a stream of Parquet files, read with the declared schema."""
    return (spark.readStream.schema(schemas.FACT).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _write(df: DataFrame, store: StreamStore, name: str, batch_id: int, *partitions: str) -> None:
    (df.drop("batch_id").write.mode("overwrite").partitionBy(*partitions)
     .parquet(f"{store.path(name)}/batch_id={batch_id}"))


def key_year(contract_id: str) -> Column:
    """The year that a contract key ends with (``.../2025``), or ``none``."""
    year = F.regexp_extract(contract_id, "/([0-9]{4})$", 1)
    return F.when(year != "", year).otherwise("none")


def keys_in_years(stored: DataFrame, contracts: DataFrame) -> DataFrame:
    """The stored contract keys of the years that the keys of ``contracts`` name."""
    years = [r["_y"] for r in contracts.select(key_year("contract_id").alias("_y")).distinct().collect()]
    return stored.where(F.col("key_year").isin(years)).select("contract_id")


def signed_near(contracts: DataFrame, max_days: int) -> Column | None:
    """A filter for contracts signed at most ``max_days`` from a month in which one of
    ``contracts`` was, as date ranges; null when none of them has a signing date."""
    months = sorted(r["_m"] for r in contracts.where(F.col("signed_on").isNotNull())
                    .select(F.trunc("signed_on", "month").alias("_m")).distinct().collect())
    spans: list[list[dt.date]] = []
    for month in months:
        first = month - dt.timedelta(days=max_days)
        last = month + dt.timedelta(days=30 + max_days)
        if spans and first <= spans[-1][1]:
            spans[-1][1] = last
        else:
            spans.append([first, last])
    return reduce(lambda a, b: a | b, [F.col("signed_on").between(F.lit(a), F.lit(b)) for a, b in spans]) if spans else None


class ContractStreamBatch:
    """The ``foreachBatch`` handler; dimensions are static tables joined to every batch."""

    def __init__(self, star: Star, store: StreamStore, outputs: tuple[str, ...] = OUTPUTS,
                 threshold: int = NO_BID_LIMIT, max_days: int = MAX_DAYS):
        self.star = star
        self.store = store
        self.outputs = outputs
        self.threshold = threshold
        self.max_days = max_days
        self._keys: tuple[DataFrame, DataFrame, DataFrame] | None = None
        self._names: tuple[DataFrame, DataFrame] | None = None

    def names(self) -> tuple[DataFrame, DataFrame]:
        """Agency names, and the graph's supplier names, written once for the whole stream."""
        if self._names is None:
            agencies = self.star.agencies.select(F.col("orgao_entidade_id").alias("agency_id"),
                                                 F.col("nome_orgao").alias("agency_name"))
            self._names = agencies, stored(supplier_names(resolve_records(self.star)), "stream-names")
        return self._names

    def dimension_keys(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Distinct agency, supplier and method keys, written once for the whole stream.

        The dimensions are static, so every micro-batch joins to the same stored key sets
        instead of reading and de-duplicating the dimension tables again.
        """
        if self._keys is None:
            self._keys = (
                stored(self.star.agencies.select(F.col("orgao_entidade_id").alias("_a")).distinct(), "stream-keys"),
                stored(self.star.suppliers.select(F.col("cnpj_contratada").alias("_s")).distinct(), "stream-keys"),
                stored(self.star.modalities.select(F.col("id_modalidade").alias("_m")).distinct(), "stream-keys"),
            )
        return self._keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*_FACT_USED).dropDuplicates(VERSION_KEY)
        agency_keys, supplier_keys, modality_keys = self.dimension_keys()
        flagged = (rows.join(agency_keys, rows["orgao_entidade_id"] == agency_keys["_a"], "left")
                   .join(supplier_keys, rows["cnpj_contratada"] == supplier_keys["_s"], "left")
                   .join(F.broadcast(modality_keys), rows["id_modalidade"] == modality_keys["_m"], "left"))
        # Read for each output of the batch, and so resolved once.
        flagged = stored(flagged, "stream-batch")
        ok = F.col("_a").isNotNull() & F.col("_s").isNotNull() & F.col("_m").isNotNull()
        if "quarantine" in self.outputs:
            quarantine = flagged.where(~ok).select(
                F.col("id_contrato_pncp").alias("contract_id"), F.col("atualizado_em").alias("arrived_at"),
                "orgao_entidade_id", "cnpj_contratada", "id_modalidade",
                F.col("_a").isNull().alias("missing_agency"), F.col("_s").isNull().alias("missing_supplier"),
                F.col("_m").isNull().alias("missing_modality"))
            _write(quarantine, self.store, "quarantine", batch_id)
        accepted = flagged.where(ok).select(
            F.col("id_contrato_pncp").alias("contract_id"), F.col("orgao_entidade_id").alias("agency_id"),
            strip_ws("cnpj_contratada").alias("supplier_id"),
            F.col("id_modalidade").alias("modality_id"), F.col("numero_contrato").alias("contract_number"),
            F.coalesce("valor_global", F.lit(0).cast("decimal(18,2)")).alias("total_value"),
            F.col("data_assinatura").alias("signed_on"), F.col("atualizado_em").alias("arrived_at"))
        first = (accepted.groupBy("contract_id")
                 .agg(F.min_by(F.struct(*[c for c in accepted.columns if c != "contract_id"]),
                               F.col("arrived_at")).alias("_r"))
                 .select("contract_id", "_r.*"))
        prior = read_or_empty(spark, self.store.path("contracts"), STREAM_CONTRACT).where(F.col("batch_id") < batch_id)
        new = (first.join(keys_in_years(prior, flagged.select(F.col("id_contrato_pncp").alias("contract_id"))), "contract_id", "left_anti")
               .withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("key_year", key_year("contract_id")))
        _write(new.select(*STREAM_CONTRACT.fieldNames()).sortWithinPartitions("key_year", "signed_on"),
               self.store, "contracts", batch_id, "key_year")
        new = spark.read.schema(STREAM_CONTRACT).parquet(f"{self.store.path('contracts')}/batch_id={batch_id}")
        if "agency_spend" in self.outputs:
            delta = new.groupBy("agency_id").agg(F.count(F.lit(1)).alias("contract_count"),
                                                 F.sum("total_value").cast("decimal(28,2)").alias("total_value"))
            _write(delta, self.store, "agency_spend", batch_id)
        want_repeat = "repeat_alerts" in self.outputs
        want_split = "split_alerts" in self.outputs
        if not (want_repeat or want_split):
            return
        near = signed_near(new, self.max_days)
        old = prior.limit(0) if near is None else prior.where(near)
        agencies, suppliers = self.names()

        def named(pairs: DataFrame, columns: list[str]) -> DataFrame:
            return (pairs.join(agencies, "agency_id", "left")
                    .join(suppliers, "supplier_id", "left")
                    .select(*columns))

        if want_repeat:
            pairs = close_pairs_with_new(new, old, ["agency_id", "supplier_id"], self.max_days)
            _write(named(pairs, REPEAT_COLUMNS), self.store, "repeat_alerts", batch_id)
        if want_split:
            small = F.col("total_value") < F.lit(self.threshold)
            pairs = close_pairs_with_new(new.where(small), old.where(small), ["agency_id", "supplier_id"],
                                         self.max_days)
            _write(named(pairs, SPLIT_COLUMNS), self.store, "split_alerts", batch_id)


def run_contract_stream(stream: DataFrame, star: Star, store_root: str, checkpoint: str,
                        outputs: tuple[str, ...] = OUTPUTS, available_now: bool = True):
    """Start the stream; with ``available_now`` it processes what has arrived and stops."""
    handler = ContractStreamBatch(star, StreamStore(store_root), outputs)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_table(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """An output table of the stream, all batches together."""
    return spark.read.parquet(StreamStore(store_root).path(name))


def stream_contracts(spark: SparkSession, store_root: str) -> DataFrame:
    return spark.read.schema(STREAM_CONTRACT).parquet(StreamStore(store_root).path("contracts")).select(
        "contract_id", "agency_id", "supplier_id", "modality_id", "total_value", "signed_on", "arrived_at")


def agency_spend_totals(spark: SparkSession, store_root: str, up_to_batch: int | None = None) -> DataFrame:
    """Running per-agency totals: the sum of the deltas of all batches so far."""
    deltas = stream_table(spark, store_root, "agency_spend")
    if up_to_batch is not None:
        deltas = deltas.where(F.col("batch_id") <= up_to_batch)
    return (deltas.groupBy("agency_id")
            .agg(F.sum("contract_count").cast("bigint").alias("contract_count"),
                 F.sum("total_value").cast("decimal(28,2)").alias("total_value")))


def accepted_contracts(star: Star) -> DataFrame:
    """Batch form of the stream's contracts: per key, the earliest accepted arrival."""
    rows = star.fact.select(*_FACT_USED).dropDuplicates(VERSION_KEY)
    agency_keys = star.agencies.select(F.col("orgao_entidade_id").alias("_a")).distinct()
    supplier_keys = star.suppliers.select(F.col("cnpj_contratada").alias("_s")).distinct()
    modality_keys = star.modalities.select(F.col("id_modalidade").alias("_m")).distinct()
    ok = (rows.join(agency_keys, rows["orgao_entidade_id"] == agency_keys["_a"])
          .join(supplier_keys, rows["cnpj_contratada"] == supplier_keys["_s"])
          .join(F.broadcast(modality_keys), rows["id_modalidade"] == modality_keys["_m"]))
    accepted = ok.select(
        F.col("id_contrato_pncp").alias("contract_id"), F.col("orgao_entidade_id").alias("agency_id"),
        strip_ws("cnpj_contratada").alias("supplier_id"),
        F.col("id_modalidade").alias("modality_id"), F.col("numero_contrato").alias("contract_number"),
        F.coalesce("valor_global", F.lit(0).cast("decimal(18,2)")).alias("total_value"),
        F.col("data_assinatura").alias("signed_on"), F.col("atualizado_em").alias("arrived_at"))
    return (accepted.groupBy("contract_id")
            .agg(F.min_by(F.struct(*[c for c in accepted.columns if c != "contract_id"]),
                          F.col("arrived_at")).alias("_r"))
            .select("contract_id", "_r.*"))
