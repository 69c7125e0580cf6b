"""Missing-contact check on the JSON handed to the agent.

``mail_to_agent`` looks like ``{"Parametros": {"PERSONA CONTACTO": ..., "TELEFONO CONTACTO": ...}}``.
A contact field is missing when it is absent or holds a falsy JSON value: null, ``""``,
0, false, ``[]`` or ``{}``.  Non-empty strings such as ``"0"`` or ``" "`` are present.
Parsing uses Spark's variant type, so the check is native and never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailflow.functions.sqltext import quote_ident, quote_str

CONTACT_FIELDS = ("PERSONA CONTACTO", "TELEFONO CONTACTO")
PARAMS_FIELD = "Parametros"


def _falsy_sql(v: str) -> str:
    kind = f"schema_of_variant({v})"
    numeric_zero = (f"(NOT ({kind} IN ('STRING', 'BOOLEAN', 'VOID') OR startswith({kind}, 'ARRAY') "
                    f"OR startswith({kind}, 'OBJECT')) AND try_variant_get({v}, '$', 'double') = 0)")
    return (f"({v} IS NULL OR coalesce(to_json({v}) IN ('null', '\"\"', 'false', '[]', '{{}}') "
            f"OR {numeric_zero}, false))")


def contact_gap_sql(arg: str) -> str:
    """SQL text of ``contact_gap`` over the SQL expression ``arg``."""
    # The parser ignores what follows a value, so the text has to be the only element before an end mark.
    marked = f"try_parse_json(concat('[', {arg}, ', \"~end~\"]'))"
    whole = (f"try_variant_get({marked}, '$[1]', 'string') = '~end~' "
             f"AND size(try_variant_get({marked}, '$', 'array<variant>')) = 2")
    doc = f"CASE WHEN {whole} THEN try_parse_json({arg}) END"
    params = f"try_variant_get({doc}, '$.{PARAMS_FIELD}', 'variant')"
    missing = " OR ".join(_falsy_sql(f"try_variant_get({params}, {quote_str(f'$[{chr(39)}{name}{chr(39)}]')}, "
                                     f"'variant')") for name in CONTACT_FIELDS)
    is_obj = "coalesce(startswith(schema_of_variant({}), 'OBJECT'), false)"
    return f"coalesce({is_obj.format(doc)} AND {is_obj.format(params)} AND ({missing}), false)"


def contact_gap(json_text: str) -> Column:
    """True when the JSON is an object whose ``Parametros`` object lacks a contact field."""
    return F.expr(contact_gap_sql(quote_ident(json_text)))


def missing_contact(automation: str, json_text: str, marker: str = "Apertura") -> Column:
    """``faltan_datos``: the automation contains ``marker`` (case-sensitive) and a contact is missing."""
    return F.expr(f"coalesce(contains({quote_ident(automation)}, {quote_str(marker)}), false) "
                  f"AND {contact_gap_sql(quote_ident(json_text))}")
