"""From the raw extract to load records, and the checks run on the extract before a load.

A *record* is a fact row whose agency, supplier and method all resolve in the dimensions,
joined to their names, with amounts coerced. The graph entities are built from records.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procnet.functions.text import VERSION_KEY, digits_only, strip_ws, text_id
from procnet.operators.combine import side_by_side
from procnet.sources.tables import Star


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


RECORD_COLUMNS = [
    "contract_id", "contract_number", "process_number", "description", "category",
    "agency_id", "agency_name", "unit_code", "unit_name", "supplier_id", "supplier_name",
    "legal_name", "modality_id", "modality_name", "initial_value", "total_value",
    "installment_value", "signed_on", "valid_from", "valid_to", "published_on", "arrived_at",
]


def resolve_records(star: Star) -> DataFrame:
    """Records with two extra columns: ``raw_total`` (the uncoerced total, which fixes load
    order) and ``raw_supplier`` (the supplier key exactly as written in the fact).

    The joins are exact: null keys never match and supplier keys are not trimmed. The method
    dimension has a fixed dozen rows and is broadcast; the agency and supplier joins are left
    to the planner, which broadcasts them while small and otherwise shuffles with skew splits
    (one supplier may hold a large share of the fact).
    """
    agencies = star.agencies.select(
        F.col("orgao_entidade_id").alias("agency_id"), F.col("nome_orgao").alias("agency_name"),
        F.col("codigo_unidade").alias("unit_code"), F.col("nome_unidade").alias("unit_name"))
    suppliers = star.suppliers.select(
        F.col("cnpj_contratada").alias("raw_supplier"),
        F.col("nome_contratada").alias("supplier_name"),
        F.col("nome_razao_social").alias("legal_name"))
    modalities = star.modalities.select(
        F.col("id_modalidade").alias("modality_id"), F.col("nome_modalidade").alias("modality_name"))
    fact = star.fact.select(
        F.col("id_contrato_pncp").alias("contract_id"),
        F.col("numero_contrato").alias("contract_number"),
        F.col("processo").alias("process_number"),
        F.col("objeto_contrato").alias("description"),
        F.col("categoria_processo").alias("category"),
        F.col("orgao_entidade_id").alias("agency_id"),
        F.col("cnpj_contratada").alias("raw_supplier"),
        F.col("id_modalidade").alias("modality_id"),
        F.coalesce("valor_inicial", _zero()).alias("initial_value"),
        F.coalesce("valor_global", _zero()).alias("total_value"),
        F.coalesce("valor_parcelas", _zero()).alias("installment_value"),
        F.col("valor_global").alias("raw_total"),
        F.col("data_assinatura").alias("signed_on"),
        F.col("data_vigencia_inicio").alias("valid_from"),
        F.col("data_vigencia_fim").alias("valid_to"),
        F.col("data_publicacao").alias("published_on"),
        F.col("atualizado_em").alias("arrived_at"),
    )
    joined = (fact.join(agencies, "agency_id")
              .join(suppliers, "raw_supplier")
              .join(F.broadcast(modalities), "modality_id"))
    return joined.withColumn("supplier_id", strip_ws("raw_supplier")).select(
        *RECORD_COLUMNS, "raw_total", "raw_supplier")


def with_text_ids(star: Star) -> Star:
    """``star`` with the ``text_id`` of each description in its place, for the joins of its rows."""
    return replace(star, fact=star.fact.withColumn("objeto_contrato", text_id("objeto_contrato")))


def denormalized_contracts(star: Star) -> DataFrame:
    """Each resolving fact row joined to its agency, supplier and method; repeats kept."""
    return resolve_records(star).select(*RECORD_COLUMNS)


def _reference_flags(star: Star) -> DataFrame:
    """The fact with ``agency_ok``, ``supplier_ok`` and ``modality_ok`` flags.

    Each dimension is reduced to its distinct keys before the left join, so the join side
    is at most one row per key.
    """
    agency_keys = star.agencies.select(F.col("orgao_entidade_id").alias("_a")).distinct()
    supplier_keys = star.suppliers.select(F.col("cnpj_contratada").alias("_s")).distinct()
    modality_keys = star.modalities.select(F.col("id_modalidade").alias("_m")).distinct()
    f = star.fact
    return (f.join(agency_keys, f["orgao_entidade_id"] == agency_keys["_a"], "left")
            .join(supplier_keys, f["cnpj_contratada"] == supplier_keys["_s"], "left")
            .join(F.broadcast(modality_keys), f["id_modalidade"] == modality_keys["_m"], "left")
            .withColumn("agency_ok", F.col("_a").isNotNull())
            .withColumn("supplier_ok", F.col("_s").isNotNull())
            .withColumn("modality_ok", F.col("_m").isNotNull())
            .drop("_a", "_s", "_m"))


def orphan_contract_rows(star: Star) -> DataFrame:
    """Fact rows the load drops, with which of their references fail to resolve."""
    flagged = _reference_flags(star)
    return flagged.where(~(F.col("agency_ok") & F.col("supplier_ok") & F.col("modality_ok"))).select(
        F.col("id_contrato_pncp").alias("contract_id"),
        F.col("atualizado_em").alias("arrived_at"),
        (~F.col("agency_ok")).alias("missing_agency"),
        (~F.col("supplier_ok")).alias("missing_supplier"),
        (~F.col("modality_ok")).alias("missing_modality"),
    )


QUALITY_CHECKS = [
    "repeated_row", "multi_version_key", "unknown_agency", "null_supplier", "unknown_supplier",
    "null_modality", "unknown_modality", "null_total", "negative_total", "null_signed",
    "published_before_signed", "ends_before_starts",
]


def contract_quality_report(star: Star) -> DataFrame:
    """Counts of dirty fact rows per check, one row per check, always all of them.

    Row-level checks are counted in one pass. The two checks about repeats need the
    distinct rows, which a partial aggregation reduces on each task before shuffling.
    """
    flagged = _reference_flags(star)

    def count_if(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    row_checks = flagged.agg(
        F.count(F.lit(1)).alias("_rows"),
        count_if(~F.col("agency_ok")).alias("unknown_agency"),
        count_if(F.col("cnpj_contratada").isNull()).alias("null_supplier"),
        count_if(F.col("cnpj_contratada").isNotNull() & ~F.col("supplier_ok")).alias("unknown_supplier"),
        count_if(F.col("id_modalidade").isNull()).alias("null_modality"),
        count_if(F.col("id_modalidade").isNotNull() & ~F.col("modality_ok")).alias("unknown_modality"),
        count_if(F.col("valor_global").isNull()).alias("null_total"),
        count_if(F.col("valor_global") < 0).alias("negative_total"),
        count_if(F.col("data_assinatura").isNull()).alias("null_signed"),
        count_if(F.col("data_publicacao") < F.col("data_assinatura")).alias("published_before_signed"),
        count_if(F.col("data_vigencia_fim") < F.col("data_vigencia_inicio")).alias("ends_before_starts"),
    )
    # Copies share contract key and arrival, so distinct rows are distinct (key, arrival)
    # pairs: two narrow columns are shuffled instead of whole rows.
    distinct_rows = star.fact.select(*VERSION_KEY).distinct()
    repeat_checks = (distinct_rows.groupBy("id_contrato_pncp").agg(F.count(F.lit(1)).alias("_v"))
                     .agg(F.count(F.lit(1)).alias("_distinct_ids"),
                          F.sum(F.col("_v")).cast("bigint").alias("_distinct_rows"),
                          count_if(F.col("_v") >= 2).alias("multi_version_key")))
    both = side_by_side(row_checks, repeat_checks).withColumn(
        "repeated_row", (F.col("_rows") - F.coalesce(F.col("_distinct_rows"), F.lit(0))).cast("bigint"))
    stack = ", ".join(f"'{name}', `{name}`" for name in QUALITY_CHECKS)
    return both.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) as (check, rows)")


def contract_version_conflicts(fact: DataFrame) -> DataFrame:
    """Contract keys whose versions name more than one agency or supplier tax id."""
    versions = (fact.select(*VERSION_KEY, "orgao_entidade_id", "cnpj_contratada")
                .dropDuplicates(VERSION_KEY)).withColumn(
        "_digits", F.when(F.col("cnpj_contratada").isNotNull(), digits_only("cnpj_contratada")))
    return (versions.groupBy(F.col("id_contrato_pncp").alias("contract_id"))
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("orgao_entidade_id").alias("agencies"),
                 F.count_distinct("_digits").alias("suppliers"),
                 F.min("atualizado_em").alias("first_arrival"),
                 F.max("atualizado_em").alias("last_arrival"))
            .where((F.col("agencies") > 1) | (F.col("suppliers") > 1)))


def key_violations(star: Star, records: DataFrame | None = None) -> DataFrame:
    """Business keys that occur more than once in the load input, per entity."""
    records = resolve_records(star) if records is None else records

    def repeated(df: DataFrame, entity: str, key: Column) -> DataFrame:
        return (df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1)
                .select(F.lit(entity).alias("entity"), "key", "copies"))

    return (repeated(records, "contract", F.col("contract_id"))
            .unionByName(repeated(star.suppliers, "supplier", strip_ws("cnpj_contratada")))
            .unionByName(repeated(star.agencies, "agency", F.col("orgao_entidade_id")))
            .unionByName(repeated(star.modalities, "modality", F.col("id_modalidade").cast("string"))))


def tax_id_spelling_variants(fact: DataFrame, suppliers_dim: DataFrame) -> DataFrame:
    """Tax ids written in several spellings across the fact and the supplier dimension.

    Fact rows are first counted per spelling (a partial aggregation), so the per-tax-id
    step only sees distinct spellings, of which one number has a handful at most.
    """
    fact_spellings = (fact.where(F.col("cnpj_contratada").isNotNull())
                      .groupBy(strip_ws("cnpj_contratada").alias("spelling"))
                      .agg(F.count(F.lit(1)).alias("fact_rows")))
    dim_spellings = (suppliers_dim.where(F.col("cnpj_contratada").isNotNull())
                     .select(strip_ws("cnpj_contratada").alias("spelling")).distinct()
                     .withColumn("in_dim", F.lit(1)))
    spellings = (fact_spellings.join(dim_spellings, "spelling", "full")
                 .withColumn("tax_id", digits_only("spelling"))
                 .where(F.col("tax_id") != ""))
    return (spellings.groupBy("tax_id")
            .agg(F.sort_array(F.collect_list("spelling")).alias("spellings"),
                 F.sum(F.coalesce("in_dim", F.lit(0))).cast("bigint").alias("dimension_spellings"),
                 F.sum(F.coalesce("fact_rows", F.lit(0))).cast("bigint").alias("fact_rows"))
            .where(F.size("spellings") >= 2))


def one_supplier_per_tax_id(star: Star) -> Star:
    """``star`` with supplier ids reduced to their digits, in the fact and in the dimension.

    Spellings of one tax id become one supplier, named as its first spelling in byte order is,
    and fact rows resolve whichever spelling they use. An id without digits stays as written.
    """
    digits = digits_only("cnpj_contratada")
    identity = F.when(digits != "", digits).otherwise(F.col("cnpj_contratada"))
    named = [c for c in star.suppliers.columns if c != "cnpj_contratada"]
    first = F.min_by(F.struct(*named), F.col("cnpj_contratada")).alias("_first")
    suppliers = star.suppliers.groupBy(identity.alias("_id")).agg(first).select(F.col("_id").alias("cnpj_contratada"), "_first.*")
    return replace(star, fact=star.fact.withColumn("cnpj_contratada", identity), suppliers=suppliers)


def contract_version_history(fact: DataFrame) -> DataFrame:
    """Every published version of each contract, how long it held and what it changed.

    Copies of a row are one version; versions whose references do not resolve count too. The
    newest version of a contract has no ``replaced_at``. Changes are against the version
    before: of the total (nulls read as 0), of the end date, and of the supplier's tax id.
    """
    columns = ["valor_global", "data_vigencia_fim", "cnpj_contratada"]
    # Copies are merged on each task before anything is shuffled.
    versions = fact.groupBy(*VERSION_KEY).agg(F.first(F.struct(*columns)).alias("_v")).select(*VERSION_KEY, "_v.*")
    order = Window.partitionBy("id_contrato_pncp").orderBy("atualizado_em")
    before = {c: F.lag(c).over(order) for c in columns}
    number = F.row_number().over(order)
    zero = F.lit(0).cast("decimal(18,2)")
    changed = F.coalesce(digits_only("cnpj_contratada"), F.lit("")) != F.coalesce(digits_only(before["cnpj_contratada"]), F.lit(""))
    return versions.select(
        F.col("id_contrato_pncp").alias("contract_id"), number.cast("int").alias("version"),
        F.col("atualizado_em").alias("arrived_at"), F.lead("atualizado_em").over(order).alias("replaced_at"),
        F.col("valor_global").alias("total_value"),
        F.when(number > 1, F.coalesce("valor_global", zero) - F.coalesce(before["valor_global"], zero)).cast("decimal(28,2)").alias("value_change"),
        F.datediff("data_vigencia_fim", before["data_vigencia_fim"]).cast("bigint").alias("days_extended"),
        ((number > 1) & changed).alias("supplier_changed"))
