"""Reading the API request log: one parsed body per request and strict field typing.

Bodies are JSON objects posted to the hospital API. A body is parsed once into a
``map<string,string>`` (nested objects and arrays stay as JSON text), so every
field test below is a built-in expression evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.time import parse_date, parse_timestamp

BODY = "b"
_INT_TEXT = r"\A[+-]?[0-9]+\z"


def requests_of(api_request: DataFrame, *ops: str) -> DataFrame:
    """Requests whose op is exactly one of ``ops``, one row per seq, with the parsed body ``b``.

    ``b`` is NULL when the body is empty or not a JSON object. Requests that have ``b`` already, as this
    function returns them, are not parsed again.
    """
    df = api_request.where(F.col("op").isin(*ops)) if ops else api_request
    if BODY in df.columns:
        return df
    return df.dropDuplicates(["seq"]).withColumn(BODY, parse_body(F.col("body")))


def parse_body(body: Column) -> Column:
    """The body as a string map, or NULL when it is not one JSON object (text after it counts as malformed)."""
    trimmed = F.regexp_replace(body, r"^\s+|\s+$", "")
    # read as the only element of an array, so that nothing can follow the object
    parsed = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), "array<map<string,string>>")
    return F.when(trimmed.startswith("{") & trimmed.endswith("}") & (F.size(parsed) == 1), F.get(parsed, F.lit(0)))


def string_list(field: str, body: str = "body") -> Column:
    """The strings of a JSON list in the request text; NULL when the field is not a list."""
    value = F.try_variant_get(F.try_parse_json(F.col(body)), f"$.{field}", "variant")
    items = F.try_variant_get(value, "$", "array<variant>")
    texts = F.filter(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.when(F.schema_of_variant(value).startswith("ARRAY"), F.transform(texts, lambda x: F.try_variant_get(x, "$", "string")))


def body_ok() -> Column:
    return F.col(BODY).isNotNull()


def raw(field: str, body: str = BODY) -> Column:
    """Field text as sent (numbers as their JSON text); NULL when absent or JSON null."""
    return F.try_element_at(F.col(body), F.lit(field))


def missing(field: str, body: str = BODY) -> Column:
    """Absent, JSON null or the empty string."""
    value = raw(field, body)
    return value.isNull() | (value == "")


def any_missing(*fields: str, body: str = BODY) -> Column:
    cond = F.lit(False)
    for f in fields:
        cond = cond | missing(f, body)
    return cond


def to_long(text: Column) -> Column:
    """A JSON integer or a string of optional sign and digits (trimmed); NULL otherwise or out of range."""
    t = F.trim(text)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("bigint"))


def to_int(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def long_field(field: str, body: str = BODY) -> Column:
    return to_long(raw(field, body))


def int_field(field: str, body: str = BODY) -> Column:
    return to_int(raw(field, body))


def ts_field(field: str, body: str = BODY) -> Column:
    return parse_timestamp(raw(field, body))


def date_field(field: str, body: str = BODY) -> Column:
    return parse_date(F.trim(raw(field, body)))


def bad(typed: Column, field: str, body: str = BODY) -> Column:
    """The field is present and not empty but did not type."""
    return ~missing(field, body) & typed.isNull()


def first_rule(*rules: tuple[str, Column]) -> Column:
    """Name of the first rule whose condition is true (NULL conditions count as false)."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def trimmed_blank(text: Column) -> Column:
    """Empty after removing leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "") == ""
