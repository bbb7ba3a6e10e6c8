"""Declared schemas of the source tables and of the five graph tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FACT = _schema(
    ("id_contrato_pncp", T.StringType()), ("numero_contrato", T.StringType()),
    ("processo", T.StringType()), ("orgao_entidade_id", T.StringType()),
    ("cnpj_contratada", T.StringType()), ("id_modalidade", T.IntegerType()),
    ("categoria_processo", T.StringType()), ("objeto_contrato", T.StringType()),
    ("valor_inicial", MONEY), ("valor_global", MONEY), ("valor_parcelas", MONEY),
    ("data_assinatura", T.DateType()), ("data_vigencia_inicio", T.DateType()),
    ("data_vigencia_fim", T.DateType()), ("data_publicacao", T.DateType()),
    ("atualizado_em", T.TimestampType()),
)

AGENCY_DIM = _schema(
    ("orgao_entidade_id", T.StringType()), ("nome_orgao", T.StringType()),
    ("codigo_unidade", T.StringType()), ("nome_unidade", T.StringType()),
)

SUPPLIER_DIM = _schema(
    ("cnpj_contratada", T.StringType()), ("nome_contratada", T.StringType()),
    ("nome_razao_social", T.StringType()),
)

MODALITY_DIM = _schema(("id_modalidade", T.IntegerType()), ("nome_modalidade", T.StringType()))

REGISTRY = _schema(
    ("cnpj_basico", T.StringType()), ("cnpj_ordem", T.StringType()), ("cnpj_dv", T.StringType()),
    ("tipo_logradouro", T.StringType()), ("logradouro", T.StringType()),
    ("numero", T.StringType()), ("bairro", T.StringType()), ("municipio", T.StringType()),
    ("uf", T.StringType()),
)

RESPONSES = _schema(
    ("tax_id", T.StringType()), ("status", T.IntegerType()), ("body", T.StringType()),
    ("fetched_at", T.TimestampType()),
)

PARTNERS = _schema(
    ("company_root", T.StringType()), ("partner_id", T.StringType()),
    ("partner_name", T.StringType()), ("partner_type", T.StringType()),
    ("joined_on", T.DateType()),
)

BIDS = _schema(
    ("tender_id", T.StringType()), ("agency_id", T.StringType()),
    ("supplier_id", T.StringType()), ("tender_date", T.DateType()),
    ("bid_value", MONEY), ("is_winner", T.BooleanType()),
)

# Fields of a stored company lookup response that make up an address.
RESPONSE_ADDRESS = _schema(
    ("descricao_tipo_de_logradouro", T.StringType()), ("logradouro", T.StringType()),
    ("numero", T.StringType()), ("bairro", T.StringType()), ("municipio", T.StringType()),
    ("uf", T.StringType()),
)

# The five graph tables.
AGENCIES = _schema(
    ("agency_id", T.StringType()), ("agency_name", T.StringType()),
    ("unit_code", T.StringType()), ("unit_name", T.StringType()),
)

SUPPLIERS = _schema(
    ("supplier_id", T.StringType()), ("supplier_name", T.StringType()),
    ("party_type", T.StringType()), ("address", T.StringType()),
)

MODALITIES = _schema(("modality_id", T.IntegerType()), ("modality_name", T.StringType()))

CONTRACTS = _schema(
    ("contract_id", T.StringType()), ("agency_id", T.StringType()),
    ("supplier_id", T.StringType()), ("modality_id", T.IntegerType()),
    ("contract_number", T.StringType()), ("process_number", T.StringType()),
    ("description", T.StringType()), ("category", T.StringType()),
    ("initial_value", MONEY), ("total_value", MONEY), ("installment_value", MONEY),
    ("signed_on", T.DateType()), ("valid_from", T.DateType()), ("valid_to", T.DateType()),
    ("published_on", T.DateType()),
)

SUPPLIER_LINKS = _schema(
    ("src", T.StringType()), ("dst", T.StringType()), ("link_type", T.StringType()),
)

GRAPH_SCHEMAS = {
    "agencies": AGENCIES,
    "suppliers": SUPPLIERS,
    "modalities": MODALITIES,
    "contracts": CONTRACTS,
    "supplier_links": SUPPLIER_LINKS,
}
