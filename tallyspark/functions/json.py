"""Strictly typed reads of JSON message values, evaluated in the JVM.

A value is parsed once, in a streaming pass that reads only the fields of
interest, each into a small VARIANT; those fields and their JSON types are
added as columns of their own. Catalyst keeps those projections apart (it does
not inline costly expressions used more than once), so the text is parsed once
per row however many fields are read. A field is read
only when its JSON type is the one asked for: a number sent where text is
expected comes out null instead of as its digits, and type errors can be told
apart from absent fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON type names as schema_of_variant reports them, grouped by what a field may hold.
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FLOAT_TYPES = ["DOUBLE", "FLOAT"]
_JSON_SPACE = " \t\r\n"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Microseconds of the years 1 to 9999, which every client can show.
_FIRST_MICROS, _LAST_MICROS = -62_135_596_800_000_000, 253_402_300_799_999_999


def _is_number(jtype: Column) -> Column:
    return jtype.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | jtype.startswith("DECIMAL")

KINDS = ("text", "number", "integer", "boolean", "time")


def utf8_text(value: Column) -> Column:
    """Binary value as text, null when it is not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def kind_allows(kind: str, jtype: Column) -> Column:
    """True when a field of this kind may hold a value of JSON type ``jtype`` (null and absent allowed)."""
    is_null = jtype.isNull() | (jtype == "VOID")
    if kind == "text":
        return is_null | (jtype == "STRING")
    if kind == "number":
        return is_null | _is_number(jtype)
    if kind == "integer":
        return is_null | jtype.isin(*_INTEGER_TYPES)
    if kind == "boolean":
        return is_null | (jtype == "BOOLEAN")
    if kind == "time":
        return is_null | (jtype == "STRING") | _is_number(jtype)
    raise ValueError(f"unknown field kind {kind!r}")


class JsonObjects:
    """A DataFrame whose ``value`` column has been parsed as one JSON object per row.

    One streaming parse (``from_json`` with a VARIANT per wanted field) reads
    only the named fields and skips the rest of the message; each field keeps
    its JSON type. With ``with_keys`` a second, keys-only parse lists the
    object's top-level keys, which also tells objects apart from other JSON.
    ``df`` carries helper columns (prefixed ``_j``); the accessors return
    columns over them, and ``drop`` removes them.
    """

    def __init__(self, df: DataFrame, value: str, names: list[str], with_keys: bool = False):
        self.names = list(dict.fromkeys(names))
        self._index = {n: i for i, n in enumerate(self.names)}
        x = df.withColumn("_jtext", utf8_text(F.col(value)))
        schema = ", ".join("`" + n.replace("`", "``") + "`: variant" for n in self.names) or "_none: variant"
        # Wrapped in an array, the text must be one complete value: anything after the
        # object, be it another object or junk, breaks the array or makes it longer. Only
        # a text that closes the array itself could get around that. It has a bracket and is no value of a field.
        field = F.json_object_keys(F.concat(F.lit('{"v":'), "_jtext", F.lit("}")))
        whole = (~F.contains("_jtext", F.lit("]")) | field.isNotNull()) & F.ltrim("_jtext", F.lit(_JSON_SPACE)).startswith("{") & F.rtrim("_jtext", F.lit(_JSON_SPACE)).endswith("}")
        wrapped = F.from_json(F.concat(F.lit('{"v":['), "_jtext", F.lit("]}")), f"v array<struct<{schema}>>", _STRICT)
        x = x.withColumn("_jall", F.when(whole, wrapped["v"]))
        x = x.withColumn("_jrec", F.when(F.size("_jall") == 1, F.get("_jall", F.lit(0))))
        if with_keys:
            x = x.withColumn("_jkeys", F.when(F.col("_jrec").isNotNull(), F.json_object_keys("_jtext")))
        x = x.select("*", *[F.col("_jrec")[n].alias(f"_jf{i}") for i, n in enumerate(self.names)])
        x = x.select("*", *[F.schema_of_variant(f"_jf{i}").alias(f"_jt{i}") for i in range(len(self.names))])
        self.df = x

    def helper_columns(self) -> list[str]:
        return [c for c in self.df.columns if c.startswith("_j")]

    def drop(self, df: DataFrame) -> DataFrame:
        return df.drop(*[c for c in self.helper_columns() if c in df.columns])

    @property
    def is_object(self) -> Column:
        """True when the text is one JSON object (needs ``with_keys``)."""
        return F.col("_jkeys").isNotNull()

    @property
    def keys(self) -> Column:
        return F.col("_jkeys")

    def raw(self, name: str) -> Column:
        return F.col(f"_jf{self._index[name]}")

    def type(self, name: str) -> Column:
        """JSON type of a field (STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID for null); null when absent."""
        return F.col(f"_jt{self._index[name]}")

    def text(self, name: str) -> Column:
        """A JSON string field as text; null for any other JSON type."""
        return F.when(self.type(name) == "STRING", F.try_variant_get(self.raw(name), "$", "string"))

    def number(self, name: str, spark_type: str = "double") -> Column:
        """A JSON number field cast to ``spark_type``; null for any other JSON type."""
        return F.when(_is_number(self.type(name)), F.try_variant_get(self.raw(name), "$", spark_type))

    def integer(self, name: str, spark_type: str = "int") -> Column:
        """A JSON integer field; null for fractions and other JSON types."""
        return F.when(self.type(name).isin(*_INTEGER_TYPES), F.try_variant_get(self.raw(name), "$", spark_type))

    def boolean(self, name: str) -> Column:
        """A JSON boolean field; null for any other JSON type."""
        return F.when(self.type(name) == "BOOLEAN", F.try_variant_get(self.raw(name), "$", "boolean"))

    def as_text(self, name: str) -> Column:
        """Any non-null JSON value as its text (a number's digits), null for JSON null or absent."""
        return F.when(self.type(name) != "VOID", F.try_variant_get(self.raw(name), "$", "string"))

    def allows(self, name: str, kind: str) -> Column:
        return kind_allows(kind, self.type(name))


def epoch_to_timestamp(number: Column, unit_ms: Column | bool = True) -> Column:
    """Epoch milliseconds (or seconds when ``unit_ms`` is false) to a timestamp, kept to microseconds.

    Numbers outside the years 1 to 9999 give null.
    """
    is_ms = F.lit(unit_ms) if isinstance(unit_ms, bool) else unit_ms
    micros_per_unit = F.when(is_ms, F.lit(1000)).otherwise(F.lit(1000000))
    micros = F.floor(number.try_cast("decimal(20,6)") * micros_per_unit).try_cast("long")
    return F.when(micros.between(_FIRST_MICROS, _LAST_MICROS), F.timestamp_micros(micros))


def settle(df: DataFrame) -> DataFrame:
    """Re-emit decoded rows through a one-element generator.

    Catalyst pushes filters through projections by inlining the projected
    expressions, so a filter on a decoded field would re-run the JSON parse
    inside the filter, once per use. A filter cannot pass a generator, so
    after this the decoder runs once per row and filters apply to its output.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
