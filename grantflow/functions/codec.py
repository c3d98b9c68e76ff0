"""Messages: the record as UTF-8 JSON with a source_type header, and back.

Decoding parses the value once into a VARIANT and reads each field by its JSON
type, so a text field only takes a JSON string and a number field only a JSON
number (the plain JSON reader would turn 1234.0 into the text '1234.0').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.schema import DOUBLE_FIELDS, INT_FIELDS, RECORD_FIELDS, TEXT_FIELDS

# A bare NaN token used as a value, which strict JSON does not allow, and all before it since the last one. Quoted
# strings are matched as a whole, so a NaN inside them stays.
_BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+"|N(?!aN))*+)NaN'


def record_json(fields: list[str] | None = None) -> Column:
    """The record as a JSON object text: every field, nulls and NaN as null, non-ASCII as is."""
    cols = []
    for name in fields or RECORD_FIELDS:
        c = F.col(name)
        if name in DOUBLE_FIELDS:
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def record_value(fields: list[str] | None = None) -> Column:
    """record_json as UTF-8 bytes, the message value."""
    return F.encode(record_json(fields), "UTF-8")


def source_headers(tag: str | Column) -> Column:
    """A one-header list: source_type with the tag as UTF-8 bytes."""
    tag_col = tag if isinstance(tag, Column) else F.lit(tag)
    return F.array(F.struct(F.lit("source_type").alias("key"), F.encode(tag_col, "UTF-8").alias("value")))


def header_value(headers: Column, name: str = "source_type") -> Column:
    """UTF-8 value of the first header with the given key, else null."""
    hit = F.try_element_at(F.filter(headers, lambda h: h["key"] == F.lit(name)), F.lit(1))
    return F.decode(hit["value"], "UTF-8")


def parse_value(value: Column) -> Column:
    """The message value as a VARIANT array of it alone; null unless it is UTF-8 and could be a JSON object.

    The JSON parser stops after the first value it meets. Inside brackets it reads on to the closing one, so text after
    the object makes the parse fail or adds elements. Only text that itself closes the bracket needs the second parse,
    inside braces, which it can't close as well.
    """
    text = value.cast("string")
    strict = F.when(text.contains("NaN"), F.regexp_replace(text, _BARE_NAN, "$1null")).otherwise(text)
    alone = ~text.rlike(r"\}\s*\]") | F.try_parse_json(F.concat(F.lit('{"v":'), strict, F.lit("}"))).isNotNull()
    return F.when(F.is_valid_utf8(text) & text.rlike(r"\}[ \t\r\n]*\z") & alone, F.try_parse_json(F.concat(F.lit("["), strict, F.lit("]"))))


def decoded_fields(v: Column) -> list[Column]:
    """The 34 typed fields read from a parsed value.

    Keys match field names exactly; a text field takes only a JSON string, a number field only a JSON number, and an
    int field also a whole value such as 24.0. Anything else gives null.
    """
    out = []
    for name in RECORD_FIELDS:
        path = f"$.{name}"
        kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
        if name in TEXT_FIELDS:
            out.append(F.when(kind == "STRING", F.try_variant_get(v, path, "string")).alias(name))
            continue
        d = F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(v, path, "double"))
        if name in INT_FIELDS:
            whole = (d == F.floor(d)) & (F.abs(d) <= F.lit(2147483647.0))
            out.append(F.when(whole, d.cast("int")).alias(name))
        else:
            out.append(d.alias(name))
    return out


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode each message into its source tag, a corrupt flag and the 34 fields.

    ``keep`` lists envelope columns to carry along (partition, offset, ...).
    A message is corrupt when its value is null, empty, not JSON or not a JSON
    object; its 34 fields are then null.
    """
    keep = keep or []
    parsed = messages.select(
        *keep,
        header_value(F.col("headers")).alias("source_type"),
        parse_value(F.col("value")).alias("__values"),
    )
    second = F.try_variant_get("__values", "$[1]", "variant")
    parsed = parsed.select(*keep, "source_type", F.when(second.isNull(), F.try_variant_get("__values", "$[0]", "variant")).alias("__v"))
    typed = parsed.select(*keep, "source_type", "__v", F.schema_of_variant(F.col("__v")).alias("__kinds"))
    is_object = F.coalesce(F.col("__kinds").startswith("OBJECT<"), F.lit(False))
    flagged = typed.select(
        *keep,
        (~is_object).alias("corrupt"),
        "source_type",
        F.when(is_object, F.col("__v")).alias("__v"),
    )
    fields = decoded_fields(F.col("__v"))
    out = [F.col(c) for c in keep] + [F.col("corrupt"), F.col("source_type")] + fields
    # The record is produced by a generator so that later filters on decoded
    # fields stay above it: pushed below, each would repeat the JSON parse.
    return flagged.select(F.inline(F.array(F.struct(*out))))
