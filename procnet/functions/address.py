"""Address text from registry columns or from a stored lookup response.

Addresses are compared as exact text downstream, so nothing beyond what is documented here
is cleaned: case, accents, Unicode form and inner spaces stay as they were delivered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procnet.sources import schemas


def street(street_type: Column, street_name: Column) -> Column:
    """Street type and name joined by one space, null parts skipped, outer spaces trimmed."""
    return F.trim(F.concat_ws(" ", street_type, street_name))


def _layout(street_text: Column, number: Column, district: Column, city: Column,
            state: Column) -> Column:
    """``street, number - district, city/state`` with null parts written as empty text."""
    return F.concat(
        street_text, F.lit(", "), F.coalesce(number, F.lit("")), F.lit(" - "),
        F.coalesce(district, F.lit("")), F.lit(", "), F.coalesce(city, F.lit("")),
        F.lit("/"), F.coalesce(state, F.lit("")),
    )


def registry_address(street_type: Column, street_name: Column, number: Column,
                     district: Column, city: Column, state: Column) -> Column:
    """Registry address; null when the street is empty and the city is null or empty."""
    s = street(street_type, street_name)
    no_city = city.isNull() | (city == F.lit(""))
    return F.when((s == F.lit("")) & no_city, F.lit(None).cast("string")).otherwise(
        _layout(s, number, district, city, state))


def response_fields(body: Column) -> Column:
    """Parse a response body; malformed, empty or non-object bodies give all-null fields.

    The parser stops at the end of the first object, so the body is read as an array, in
    which a second object shows.
    """
    whole = F.when(body.rlike(r"(?s)^\s*\{.*\}\s*$"), F.concat(F.lit('{"found":['), body, F.lit("]}")))
    schema = T.StructType([T.StructField("found", T.ArrayType(schemas.RESPONSE_ADDRESS))])
    found = F.from_json(whole, schema, {"allowSingleQuotes": "false"})["found"]
    return F.when(F.size(found) == 1, found[0])


def response_address(parsed: Column) -> Column:
    """Address from parsed response fields; null when the text has fewer than 10 characters.

    Missing fields and JSON nulls read as empty text. A body that is not a JSON object parses
    to all-null fields, whose text (``", - , /"``) is too short and so gives null.
    """
    def part(name: str) -> Column:
        return F.coalesce(parsed[name], F.lit(""))

    s = F.trim(F.concat_ws(" ", F.nullif(part("descricao_tipo_de_logradouro"), F.lit("")),
                           F.nullif(part("logradouro"), F.lit(""))))
    text = _layout(s, part("numero"), part("bairro"), part("municipio"), part("uf"))
    return F.when(F.length(text) >= 10, text)
