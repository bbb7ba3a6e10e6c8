"""Tax ids, names and dates as column expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_OUTER_WS = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space; inner text and punctuation are kept."""
    return F.regexp_replace(_col(col), _OUTER_WS, "")


def digits_only(col: Column | str) -> Column:
    """Keep the ASCII digits of a tax id: ``12.345.678/0001-90`` gives ``12345678000190``."""
    return F.regexp_replace(_col(col), "[^0-9]", "")


def party_type(tax_id: Column | str) -> Column:
    """``PJ`` for a 14-digit company id, else ``PF``. Check digits are not validated."""
    return F.when(F.length(_col(tax_id)) == 14, F.lit("PJ")).otherwise(F.lit("PF"))


def company_root(tax_id: Column | str) -> Column:
    """The 8-digit root that all establishments of one company share."""
    return F.substring(_col(tax_id), 1, 8)


def partner_name_key(col: Column | str) -> Column:
    return F.upper(F.trim(_col(col)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """``YYYY-MM`` of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# A fact row is identified by its contract key and arrival instant: rows equal in both are
# copies of one published version.
VERSION_KEY = ["id_contrato_pncp", "atualizado_em"]


def text_id(col: Column | str) -> Column:
    """The 16 bytes that stand for a text, so that long texts need not be carried along."""
    return F.unhex(F.md5(_col(col)))


def plain_text(col: Column | str) -> Column:
    """Text in lower case without accents, equal for composed and decomposed spellings.

    Spark SQL cannot take a letter and its accent apart, so this runs in Python, batch by batch.
    """
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c)[0] != "M").lower(),
                         na_action="ignore")

    return F.pandas_udf(plain, "string")(_col(col))
