"""Supplier keys, tax ids and addresses from the registry or from stored lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procnet.functions import address as addr
from procnet.functions.text import digits_only, party_type, strip_ws


def supplier_tax_ids(suppliers_dim: DataFrame) -> DataFrame:
    """One row per trimmed supplier key with its digits-only tax id and party type."""
    keys = suppliers_dim.select(strip_ws("cnpj_contratada").alias("supplier_id")).distinct()
    return keys.select("supplier_id", digits_only("supplier_id").alias("tax_id")).withColumn(
        "party_type", party_type("tax_id"))


def registry_rows(registry: DataFrame) -> DataFrame:
    """One registry row per 14-digit id, with the formatted address and its street parts."""
    reg = registry
    if "tax_id" not in reg.columns:
        reg = reg.withColumn("tax_id", F.concat("cnpj_basico", "cnpj_ordem", "cnpj_dv"))
    reg = reg.dropDuplicates(["cnpj_basico", "cnpj_ordem", "cnpj_dv"])
    return reg.select(
        "tax_id",
        addr.street(F.col("tipo_logradouro"), F.col("logradouro")).alias("street"),
        "numero", "municipio", "uf",
        addr.registry_address(F.col("tipo_logradouro"), F.col("logradouro"), F.col("numero"),
                              F.col("bairro"), F.col("municipio"), F.col("uf")).alias("address"),
    )


def registry_addresses(tax_ids: DataFrame, registry: DataFrame) -> DataFrame:
    """Supplier addresses from the company registry; persons and unknown ids get null."""
    reg = registry_rows(registry).select(F.col("tax_id").alias("_reg_id"), "address")
    on = (tax_ids["tax_id"] == reg["_reg_id"]) & (F.length(tax_ids["tax_id"]) == 14)
    return tax_ids.join(reg, on, "left").select("supplier_id", "tax_id", "address")


def response_addresses(tax_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Supplier addresses from stored lookup responses.

    Only status 200 responses are parsed; failed, empty or non-JSON bodies give no address
    and never an error.
    """
    parsed = (responses.where(F.col("status") == 200)
              .select(F.col("tax_id").alias("_resp_id"),
                      addr.response_address(addr.response_fields(F.col("body"))).alias("address"))
              .dropDuplicates(["_resp_id"]))
    on = (tax_ids["tax_id"] == parsed["_resp_id"]) & (F.length(tax_ids["tax_id"]) == 14)
    return tax_ids.join(parsed, on, "left").select("supplier_id", "tax_id", "address")


def address_source_mismatches(registry_addr: DataFrame, response_addr: DataFrame) -> DataFrame:
    """Suppliers whose registry and lookup addresses are both present and differ as text."""
    r = registry_addr.select("supplier_id", "tax_id", F.col("address").alias("registry_address"))
    s = response_addr.select("supplier_id", F.col("address").alias("response_address"))
    return (r.join(s, "supplier_id")
            .where(F.col("registry_address").isNotNull() & F.col("response_address").isNotNull()
                   & (F.col("registry_address") != F.col("response_address")))
            .select("supplier_id", "tax_id", "registry_address", "response_address"))
