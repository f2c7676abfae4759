"""Typed reads from JSON text through Spark's variant type.

A field's JSON type decides whether it is usable, so every value is parsed
once into a variant and each field is checked by ``schema_of_variant`` before
it is cast. Everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonecredit.constants import MAX_PHONE_CHARS, MAX_URL_CHARS, REQUEST_KEYS
from phonecredit.functions.binary import utf8_text
from phonecredit.functions.timefmt import parse_datetime_text

_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,[0-9]+\)|FLOAT|DOUBLE)$"
_DIGITS = r"\A[0-9]+\z"
_NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def json_type(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path``: 'STRING', 'BIGINT', 'VOID' for
    a JSON null, and so on; null when the key is absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


# The helpers below read one field that has already been taken out of its
# document: ``t`` is its JSON type name, ``s`` its text (a string's content,
# a number's decimal text) and ``x`` the field itself as a variant.

def text_or_number(t: Column, s: Column) -> Column:
    """A string as it is, a number as its decimal text, anything else null."""
    return F.when((t == "STRING") | t.rlike(_NUMBER_TYPE), s)


def integer_or_digits(t: Column, s: Column, x: Column) -> Column:
    """A JSON integer or a string of ASCII digits as a long, else null."""
    return F.when(t.rlike(_INTEGER_TYPE), F.try_variant_get(x, "$", "bigint")) \
        .when((t == "STRING") & s.rlike(_DIGITS), s.try_cast("long"))


def number_or_numeric_text(t: Column, s: Column, x: Column) -> Column:
    """A JSON number or a numeric string as a double, else null."""
    return F.when(t.rlike(_NUMBER_TYPE), F.try_variant_get(x, "$", "double")) \
        .when((t == "STRING") & s.rlike(_NUMERIC_TEXT), F.trim(s).try_cast("double"))


def _with_fields(df: DataFrame, doc: str, fields: dict[str, str]) -> DataFrame:
    """Take each field out of the parsed document once, then its type and
    text once, each stage in its own projection."""
    v = F.col(doc)
    taken = df.withColumns({f"_x_{n}": F.variant_get(v, p, "variant") for n, p in fields.items()})
    return taken.withColumns({
        **{f"_t_{n}": F.schema_of_variant(F.col(f"_x_{n}")) for n in fields},
        **{f"_s_{n}": F.try_variant_get(F.col(f"_x_{n}"), "$", "string") for n in fields},
    })


def _drop_fields(df: DataFrame, fields) -> DataFrame:
    return df.drop(*[f"_{k}_{n}" for n in fields for k in ("x", "t", "s")])


def with_json(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the variant that a whole text holds; null if the text is
    not one JSON value.

    Spark's parser stops after the first value. The text is therefore read as
    the first of two elements, the second being its length: anything after the
    value would move or hide that number.
    """
    size = F.length(F.col(text)).cast("string")
    pair = df.withColumn("_pair", F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), size, F.lit("]"))))
    whole = ((F.try_variant_get("_pair", "$[1]", "string") == size)
             & F.try_variant_get("_pair", "$[2]", "variant").isNull())
    return pair.withColumn(name, F.when(whole, F.try_variant_get("_pair", "$[0]", "variant"))).drop("_pair")


def with_parsed_request(df: DataFrame, body: str = "body", url: str = "url") -> DataFrame:
    """Add the typed request fields ctn, iin, smartphone_id, income,
    creation_date and ``problem``, the first check that fails in this order:
    'json' (not a JSON object), 'keys' (not exactly the five keys), 'url'
    (over 255 characters), 'ctn' (null, not text or number, or over 10
    characters), 'type' (smartphoneID or income of an unusable type). When
    ``problem`` is set the other fields are null.

    Each body is parsed once (its keys come from the parsed object); every
    field is then taken out, typed and cast once, each stage in its own
    projection, all inside whole-stage code generation.
    """
    fields = {"ctn": "$.ctn", "sid": "$.smartphoneID", "inc": "$.income",
              "iin": "$.iin", "cd": "$.creationDate"}
    parsed = with_json(df, body, "_v")
    keyed = parsed.withColumn(
        "_keys", F.map_keys(F.try_variant_get(F.col("_v"), "$", "map<string,variant>")))
    staged = _with_fields(keyed, "_v", fields)
    t = {n: F.col(f"_t_{n}") for n in fields}
    s = {n: F.col(f"_s_{n}") for n in fields}
    x = {n: F.col(f"_x_{n}") for n in fields}
    typed = staged.withColumns({
        "_ctn": text_or_number(t["ctn"], s["ctn"]),
        "_sid": integer_or_digits(t["sid"], s["sid"], x["sid"]),
        "_sid_null": F.coalesce(t["sid"] == "VOID", F.lit(False)),
        "_inc": number_or_numeric_text(t["inc"], s["inc"], x["inc"]),
        "_inc_null": F.coalesce(t["inc"] == "VOID", F.lit(False)),
    })
    expected = F.array(*[F.lit(k) for k in sorted(REQUEST_KEYS)])
    ctn = F.col("_ctn")
    problem = (
        F.when(F.col("_v").isNull() | F.col("_keys").isNull(), F.lit("json"))
        .when(F.sort_array(F.col("_keys")) != expected, F.lit("keys"))
        .when(F.length(F.col(url)) > MAX_URL_CHARS, F.lit("url"))
        .when(ctn.isNull() | (F.length(ctn) > MAX_PHONE_CHARS), F.lit("ctn"))
        .when(~((F.col("_sid").isNotNull() | F.col("_sid_null"))
                & (F.col("_inc").isNotNull() | F.col("_inc_null"))), F.lit("type")))
    checked = typed.withColumn("problem", problem)
    ok = F.col("problem").isNull()
    out = checked.withColumns({
        "ctn": F.when(ok, F.col("_ctn")),
        "iin": F.when(ok, s["iin"]),
        "smartphone_id": F.when(ok, F.col("_sid")),
        "income": F.when(ok, F.col("_inc")),
        "creation_date": F.when(ok, s["cd"]),
    })
    return _drop_fields(out, fields).drop("_v", "_keys", "_ctn", "_sid", "_sid_null", "_inc", "_inc_null")


def with_blacklist_value(df: DataFrame, value: str = "value") -> DataFrame:
    """Add id, phone, datetime and ``error`` read from a topic message value.

    The value must be UTF-8 JSON holding an object with id (an integer or a
    string of digits), phone (a string, or a number taken as its decimal text,
    at most 10 characters) and datetime (``y-M-d H:m:s`` forming a real time).
    Extra fields are ignored. ``error`` names the first problem; when it is set
    the other fields are null.
    """
    fields = {"id": "$.id", "phone": "$.phone", "dt": "$.datetime"}
    decoded = df.withColumn("_text", utf8_text(F.col(value)))
    parsed = with_json(decoded, "_text", "_v")
    staged = _with_fields(parsed.withColumn("_obj", is_object(F.col("_v"))), "_v", fields)
    t = {n: F.col(f"_t_{n}") for n in fields}
    s = {n: F.col(f"_s_{n}") for n in fields}
    typed = staged.withColumns({
        "_id": integer_or_digits(t["id"], s["id"], F.col("_x_id")),
        "_phone": text_or_number(t["phone"], s["phone"]),
        "_dt": parse_datetime_text(F.when(t["dt"] == "STRING", s["dt"])),
    })
    error = (
        F.when(F.col(value).isNull(), F.lit("null value"))
        .when(F.col("_text").isNull(), F.lit("invalid utf-8"))
        .when(~F.col("_obj"), F.lit("not a json object"))
        .when(F.col("_id").isNull(), F.lit("bad id"))
        .when(F.col("_phone").isNull(), F.lit("bad phone"))
        .when(F.length(F.col("_phone")) > MAX_PHONE_CHARS, F.lit("phone too long"))
        .when(F.col("_dt").isNull(), F.lit("bad datetime")))
    checked = typed.withColumn("error", error)
    ok = F.col("error").isNull()
    out = checked.withColumns({
        "id": F.when(ok, F.col("_id")),
        "phone": F.when(ok, F.col("_phone")),
        "datetime": F.when(ok, F.col("_dt")),
    })
    return _drop_fields(out, fields).drop("_text", "_v", "_obj", "_id", "_phone", "_dt")
