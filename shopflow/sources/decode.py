"""Decoding of JSON purchase payloads into the twelve typed purchase fields.

Two dialects are supported, both built from Spark's JSON and variant
functions, so decoding runs in generated code on the executors:

* ``strict`` (the live dialect): standard JSON only (no single quotes, no
  NaN), no field outside the twelve purchase fields, numbers given as text are
  accepted, a fractional quantity is truncated toward zero, and dates are
  ISO-8601 text or integer epoch milliseconds.
* ``lenient`` (the tolerant dialect): unknown fields are ignored, single-quoted
  names and strings are accepted, a fractional quantity is an error, and dates
  are ISO-8601 text or US-style text such as ``Mar 4, 2026 1:05:09 PM``.

Each record gets a ``status``: ``ok``, ``null_payload`` (null value or the JSON
literal null) or ``undecodable``. The twelve fields are null unless the
status is ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType, TimestampType

from shopflow.schemas import PURCHASE, PURCHASE_FIELDS

STRICT = "strict"
LENIENT = "lenient"

STATUS_OK = "ok"
STATUS_NULL = "null_payload"
STATUS_UNDECODABLE = "undecodable"

# ISO-8601 date-time: date, 'T', hours and minutes, optional seconds and
# fraction, optional 'Z' or numeric offset.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
ISO_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)\z"
# US-style date-time text, read as UTC: 'MMM d, yyyy h:mm:ss a'.
US_DATE_TIME = r"^[A-Za-z]{3} \d{1,2}, \d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]\z"
US_DATE_TIME_PATTERN = "MMM d, yyyy h:mm:ss a"
INTEGER_TEXT = r"^-?\d+\z"
NUMERIC_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# The JSON literal null, with JSON whitespace around it.
_JSON_NULL = r"^[ \t\r\n]*null[ \t\r\n]*$"
# Epoch milliseconds beyond this cannot be held as a timestamp, which counts microseconds.
_MAX_EPOCH_MS = (2**63 - 1) // 1000


def _is_numeric(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _absent(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def _quantity_field(fv: Column, kind: Column, dialect: str) -> tuple[Column, Column]:
    as_text = F.try_variant_get(fv, "$", "string")
    from_text = F.when(as_text.rlike(INTEGER_TEXT), as_text.try_cast("int"))
    number = F.try_variant_get(fv, "$", "int")
    if dialect == LENIENT:
        as_double = F.try_variant_get(fv, "$", "double")
        number = F.when(as_double == F.floor(as_double), number)
    value = (
        F.when(_absent(kind), F.lit(0))
        .when(_is_numeric(kind), number)
        .when(kind == "STRING", from_text)
    )
    return value, value.isNull()


def _price_field(fv: Column, kind: Column) -> tuple[Column, Column]:
    as_text = F.try_variant_get(fv, "$", "string")
    value = (
        F.when(_absent(kind), F.lit(0.0))
        .when(_is_numeric(kind), F.try_variant_get(fv, "$", "double"))
        .when((kind == "STRING") & as_text.rlike(NUMERIC_TEXT), as_text.try_cast("double"))
    )
    return value, value.isNull()


def _to_millis(ts: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(ts))


def iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 date-time text, without a zone meaning UTC; null if it is not a real instant."""
    zoned = F.when(text.rlike(ISO_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), _to_millis(zoned.try_cast("timestamp")))


def us_timestamp(text: Column) -> Column:
    """Parse 'MMM d, yyyy h:mm:ss a' text with English month names, as UTC."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(US_DATE_TIME_PATTERN + " Z"))
    return F.when(text.rlike(US_DATE_TIME), parsed)


def _date_field(fv: Column, kind: Column, dialect: str) -> tuple[Column, Column]:
    as_text = F.try_variant_get(fv, "$", "string")
    if dialect == STRICT:
        millis = F.try_variant_get(fv, "$", "bigint")
        from_number = F.when(F.abs(millis) <= F.lit(_MAX_EPOCH_MS), F.timestamp_millis(millis))
        value = F.when(kind == "BIGINT", from_number).when(kind == "STRING", iso_timestamp(as_text))
    else:
        value = F.when(kind == "STRING", F.coalesce(iso_timestamp(as_text), us_timestamp(as_text)))
    return value, ~_absent(kind) & value.isNull()


def decode_payloads(
    df: DataFrame,
    dialect: str = STRICT,
    value: str = "value",
    keep_payload: bool = False,
    schema: StructType = PURCHASE,
) -> DataFrame:
    """Add ``status`` and the typed fields of ``schema`` decoded from a JSON payload column.

    String fields take text, a number's text or a boolean's text; integer
    fields follow the quantity rules; double fields the price rules; timestamp
    fields the purchase date rules. Other input columns are kept; the payload
    column is dropped unless ``keep_payload`` is set, since it carries the
    unmasked card.
    """
    if dialect not in (STRICT, LENIENT):
        raise ValueError(f"unknown dialect {dialect!r}")
    raw = F.col(value)
    names = [f.name for f in schema.fields]
    keep = [c for c in df.columns if c != value or keep_payload]

    # One JSON pass reads text fields as strings (a number gives its text)
    # and the other fields as variants, whose JSON type decides how they are
    # read (text "2" and number 2 differ). Malformed text lands in the
    # corrupt-record column. Single quotes are only allowed by the tolerant
    # dialect, NaN by neither.
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_corrupt",
        "allowSingleQuotes": "true" if dialect == LENIENT else "false",
        "allowNonNumericNumbers": "false",
    }
    text_names = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    typed = [f for f in schema.fields if not isinstance(f.dataType, StringType)]
    wire = ",".join(f"`{n}`:{'string' if n in text_names else 'variant'}" for n in names)
    staged = df.withColumn("_s", F.from_json(raw, f"struct<{wire},_corrupt:string>", options))
    # The parser stops at the end of the object. What follows it shows when the payload is put into an array.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1, F.lit(False))
    keys = F.json_object_keys(raw) if dialect == STRICT else F.lit(None).cast("array<string>")
    staged = staged.select(
        *df.columns,
        (raw.isNull() | raw.rlike(_JSON_NULL)).alias("_null"),
        (F.col("_s").isNull() | F.col("_s._corrupt").isNotNull() | ~alone).alias("_unparsed"),
        keys.alias("_keys"),
        *[F.col(f"_s.`{n}`").alias(f"_x_{n}") for n in text_names],
        *[F.col(f"_s.`{f.name}`").alias(f"_f_{f.name}") for f in typed],
    )
    # An object or array given to a text field reads as its JSON text, which
    # starts with '{' or '['; only such rows are parsed again to see the type.
    looks_nested = [F.col(f"_x_{n}").startswith("{") | F.col(f"_x_{n}").startswith("[") for n in text_names]
    suspicious = F.lit(False)
    for flag in looks_nested:
        suspicious = suspicious | F.coalesce(flag, F.lit(False))
    probe_wire = "struct<" + ",".join(f"`{n}`:variant" for n in text_names) + ">"
    staged = staged.select(
        *df.columns, "_null", "_unparsed", "_keys",
        *[F.col(f"_x_{n}") for n in text_names],
        *[F.col(f"_f_{f.name}") for f in typed],
        *[F.schema_of_variant(F.col(f"_f_{f.name}")).alias(f"_k_{f.name}") for f in typed],
        F.when(suspicious, F.from_json(raw, probe_wire, options)).alias("_probe"),
    )

    values = [F.col(f"_x_{n}") for n in text_names]
    flags = []
    for n in text_names:
        kind = F.schema_of_variant(F.col(f"_probe.`{n}`"))
        nested = F.col("_probe").isNotNull() & (kind.startswith("OBJECT") | kind.startswith("ARRAY"))
        flags.append(F.coalesce(nested, F.lit(False)).alias(f"_b_{n}"))
    for field in typed:
        fv, kind = F.col(f"_f_{field.name}"), F.col(f"_k_{field.name}")
        if isinstance(field.dataType, IntegerType):
            col, bad = _quantity_field(fv, kind, dialect)
        elif isinstance(field.dataType, DoubleType):
            col, bad = _price_field(fv, kind)
        elif isinstance(field.dataType, TimestampType):
            col, bad = _date_field(fv, kind, dialect)
        else:
            raise TypeError(f"no decoding rule for {field.dataType.simpleString()}")
        values.append(col.cast(field.dataType).alias(f"_x_{field.name}"))
        flags.append(bad.alias(f"_b_{field.name}"))
    staged = staged.select(*df.columns, "_null", "_unparsed", "_keys", *values, *flags)

    any_bad = F.lit(False)
    for n in names:
        any_bad = any_bad | F.coalesce(F.col(f"_b_{n}"), F.lit(False))
    if dialect == STRICT:
        known = F.array(*[F.lit(n) for n in names])
        any_bad = any_bad | (F.size(F.array_except(F.col("_keys"), known)) > 0)
    status = (
        F.when(F.col("_null"), F.lit(STATUS_NULL))
        .when(F.col("_unparsed"), F.lit(STATUS_UNDECODABLE))
        .when(any_bad, F.lit(STATUS_UNDECODABLE))
        .otherwise(F.lit(STATUS_OK))
    )
    staged = staged.withColumn("status", status)
    ok = F.col("status") == STATUS_OK
    return staged.select(*keep, "status", *[F.when(ok, F.col(f"_x_{n}")).alias(n) for n in names])


def decode_with_fallback(df: DataFrame, value: str = "value") -> DataFrame:
    """Decode strictly, and only where the strict dialect says undecodable, try the tolerant one.

    ``dialect`` names the dialect whose fields were kept, or is null when
    neither decoded the record; ``status`` is then the strict status.
    """
    strict = decode_payloads(df, STRICT, value, keep_payload=True)
    renamed = strict.select(
        *[c for c in strict.columns if c not in PURCHASE_FIELDS],
        *[F.col(n).alias(f"_s_{n}") for n in PURCHASE_FIELDS],
    ).withColumnRenamed("status", "_s_status")
    # A null payload costs the tolerant decoder nothing.
    again = renamed.withColumn(value, F.when(F.col("_s_status") == STATUS_UNDECODABLE, F.col(value)))
    both = decode_payloads(again, LENIENT, value, keep_payload=False)
    use_strict = F.col("_s_status") == STATUS_OK
    use_lenient = (F.col("_s_status") == STATUS_UNDECODABLE) & (F.col("status") == STATUS_OK)
    dialect = F.when(use_strict, F.lit(STRICT)).when(use_lenient, F.lit(LENIENT))
    keep = [c for c in df.columns if c != value]
    return both.select(
        *keep,
        F.when(dialect.isNotNull(), F.lit(STATUS_OK)).otherwise(F.col("_s_status")).alias("status"),
        dialect.alias("dialect"),
        *[
            F.when(use_strict, F.col(f"_s_{n}")).when(use_lenient, F.col(n)).alias(n)
            for n in PURCHASE_FIELDS
        ],
    )
