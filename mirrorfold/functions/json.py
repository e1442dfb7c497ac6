"""JSON text as column expressions: strict validity and exact field lookup. All run JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
           "columnNameOfCorruptRecord": "refused"}


def is_json(text: Column) -> Column:
    """Whether the text is exactly one JSON value; keys may repeat. NULL is not.

    Spark's parsers stop after the first value. Put in an array and in an object,
    text with anything after that value breaks one of the two.
    """
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, refused string", _STRICT)
    return text.isNotNull() & in_array.isNotNull() & in_object["refused"].isNull()


def json_field(text: Column, key: str, kind: str = "string") -> Column:
    """The value of a top-level key, which may hold any character; the last one if the key repeats.

    ``kind`` is ``string`` or ``variant``. NULL if the text is no object or lacks the key.
    """
    entries = F.map_entries(F.from_json(text, f"map<string,{kind}>", _STRICT))
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == F.lit(key)), F.lit(-1))["value"]


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = rf'\G([^"0-9-]*+(?:{_STRING}[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def json_texts(text: Column) -> Column:
    """``key, value`` pairs of a JSON object, in order: strings as text, other values as JSON without white space.

    Numbers keep the digits they are written with. Spark's parser would shorten
    them, so they pass through it as marked strings.
    """
    pairs = F.map_entries(F.from_json(F.regexp_replace(text, _NUMBER, '$1"\\\\u0001#$2"'), "map<string,string>", _STRICT))
    return F.transform(pairs, lambda p: F.struct(p["key"].alias("key"), F.when(
        p["value"].startswith("\x01#"), F.substring(p["value"], 3, 1 << 30)).when(
        p["value"].contains(r'"\u0001#'), F.regexp_replace(p["value"], r'"\\u0001#([^"]*)"', "$1"))
        .otherwise(p["value"]).alias("value")))
