"""Decoding and validation of topic records into typed event rows.

A record's value must be valid UTF-8 text holding one JSON object in which
every known field present has its declared JSON type. Validation is done with
Spark's VARIANT parser (strict JSON) so the JSON token type of every field is
known: a quoted number is a string, ``1e3`` is not an integer, and a number
given for a string field is a type error rather than silently becoming text.
All of it runs as built-in expressions; no Python touches a record.

Every record ends up in exactly one of two outputs: the typed rows, or the
quarantine with the first reason it fails (``null_value``, ``not_utf8``,
``not_json``, ``wrong_type``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions import event_time

_NUMBER_OR_NULL = "^(VOID|BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _field_type(variant: Column, field: str) -> Column:
    """Spark's name for the JSON type of a top-level field; NULL when absent."""
    return F.schema_of_variant(F.variant_get(variant, f"$.{field}", "variant"))


def _field_ok(variant: Column, field: str, kind: str) -> Column:
    # The type is looked up once: each mention of it would walk the record again. An absent field is like a null one.
    t = F.coalesce(_field_type(variant, field), F.lit("VOID"))
    if kind == "string":
        return t.isin("VOID", "STRING")
    if kind == "integer":
        # Integers that do not fit in 64 bits come back as DECIMAL(n,0).
        return t.isin("VOID", "BIGINT")
    if kind == "number":
        return t.rlike(_NUMBER_OR_NULL)
    raise ValueError(f"unknown JSON kind {kind!r}")


def _target_type(kind: str) -> str:
    return {"string": "string", "integer": "bigint", "number": "double"}[kind]


def _parsed(text: Column) -> Column:
    """The one JSON value that valid UTF-8 text holds, as a VARIANT; NULL for any other text."""
    # The parser stops after the first value. Only one whole value still parses inside an array and as a field.
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(F.is_valid_utf8(text), F.when(in_field.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant")))


def classify(records: DataFrame, fields: dict[str, str], decode: bool = True) -> DataFrame:
    """Add ``_reason`` (NULL when valid) and, unless ``decode`` is False, the decoded fields to each record."""
    text = F.col("value").cast("string")
    all_typed = F.lit(True)
    for name, kind in fields.items():
        all_typed = all_typed & _field_ok(F.col("_v"), name, kind)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(F.col("_v").isNull() | ~F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit("not_json"))
        .when(~all_typed, F.lit("wrong_type"))
    )
    decoded = [
        F.try_variant_get(F.col("_v"), f"$.{name}", _target_type(kind)).alias(name)
        for name, kind in fields.items()
    ] if decode else []
    # The outcome is produced by a generator (one struct per record). A filter
    # on generated columns cannot be pushed below it, so the JSON is parsed
    # once per record instead of once per reference inside a pushed filter.
    outcome = F.inline(F.array(F.struct(reason.alias("_reason"), *decoded)))
    return (records
            .withColumn("_v", _parsed(text))
            .select(*records.columns, outcome))


def typed_rows(classified: DataFrame, fields: dict[str, str]) -> DataFrame:
    return (classified
            .where(F.col("_reason").isNull())
            .select(*fields.keys(),
                    event_time("event_timestamp").alias("event_time"),
                    "topic", "partition", "offset"))


def quarantined_records(classified: DataFrame) -> DataFrame:
    return (classified
            .where(F.col("_reason").isNotNull())
            .select("topic", "partition", "offset", "key", "value",
                    F.col("_reason").alias("reason")))


def decode_impressions(records: DataFrame) -> DataFrame:
    """Valid impression records as typed rows with topic, partition and offset."""
    return typed_rows(classify(records, schemas.IMPRESSION_FIELDS), schemas.IMPRESSION_FIELDS)


def decode_clicks(records: DataFrame) -> DataFrame:
    """Valid click records as typed rows with topic, partition and offset."""
    return typed_rows(classify(records, schemas.CLICK_FIELDS), schemas.CLICK_FIELDS)


def quarantine(records: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Records that do not decode, with the first reason each fails."""
    return quarantined_records(classify(records, fields, decode=False))


def split_records(records: DataFrame, fields: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined records) from one classification of the input."""
    classified = classify(records, fields)
    return typed_rows(classified, fields), quarantined_records(classified)


def _json_type(variant: Column) -> Column:
    kind = F.schema_of_variant(variant)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def field_report(records: DataFrame) -> DataFrame:
    """Per topic, the top-level fields that records carry, by JSON type, with how many records and since when.

    Covers records whose value is one JSON object, whether or not its fields have their declared types. A record counts
    at each of its offsets. An object that repeats a name is not read as JSON here, as in decoding.
    """
    objects = (records.select("topic", "timestamp", _parsed(F.col("value").cast("string")).alias("_v"))
               .where(F.schema_of_variant("_v").startswith("OBJECT")))
    named = F.transform(F.map_entries(F.col("_v").cast("map<string,variant>")),
                        lambda entry: F.struct(entry["key"].alias("field"), _json_type(entry["value"]).alias("json_type")))
    # An entry without a name stands for the record itself, so one pass counts both.
    itself = F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type"))
    counted = (objects.select("topic", "timestamp", F.inline(F.concat(F.array(itself), named)))
               .groupBy("topic", "field", "json_type")
               .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    totals = counted.where(F.col("field").isNull()).select("topic", F.col("records").alias("topic_records"))
    return counted.where(F.col("field").isNotNull()).join(totals, "topic").select(
        "topic", "field", "json_type", "records", "topic_records", "first_seen", "last_seen")


def encode_records(df: DataFrame, key_col: str, value_cols: list[str] | None = None,
                   keep_nulls: bool = False) -> DataFrame:
    """Topic records: ``key`` is ``key_col`` as UTF-8, ``value`` the row as a JSON object."""
    cols = value_cols or df.columns
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return df.select(
        F.encode(F.col(key_col), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*cols), options), "UTF-8").alias("value"),
    )


def decode_sql(table: str, fields: dict[str, str]) -> str:
    """DuckDB SQL classifying each record of ``table`` with the same rules."""
    checks, values = [], []
    for name, kind in fields.items():
        t = f"json_type(j, '$.{name}')"
        if kind == "string":
            checks.append(f"coalesce({t} IN ('VARCHAR', 'NULL'), true)")
            values.append(f"json_extract_string(j, '$.{name}') AS {name}")
        elif kind == "integer":
            checks.append(f"coalesce({t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') AND "
                          f"try_cast(json_extract(j, '$.{name}') AS BIGINT) IS NOT NULL), true)")
            values.append(f"try_cast(json_extract(j, '$.{name}') AS BIGINT) AS {name}")
        else:
            checks.append(f"coalesce({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)")
            values.append(f"try_cast(json_extract(j, '$.{name}') AS DOUBLE) AS {name}")
    typed = " AND ".join(checks)
    return f"""
WITH d AS (SELECT *, try(decode(value)) AS s FROM {table}),
v AS (SELECT *, CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s END END AS j FROM d)
SELECT *, CASE WHEN value IS NULL THEN 'null_value'
               WHEN s IS NULL THEN 'not_utf8'
               WHEN j IS NULL THEN 'not_json'
               WHEN NOT ({typed}) THEN 'wrong_type' END AS reason,
       {", ".join(values)}
FROM v
"""


def _typed_sql(table: str, fields: dict[str, str]) -> str:
    return f"""
SELECT {", ".join(fields)}, make_timestamptz(event_timestamp * 1000) AS event_time, topic, "partition", "offset"
FROM ({decode_sql(table, fields)}) WHERE reason IS NULL
"""


# Reference SQL (DuckDB) for decoding and quarantine.
INGEST_IMPRESSION_MESSAGES_SQL = _typed_sql("impression_messages", schemas.IMPRESSION_FIELDS)
INGEST_CLICK_MESSAGES_SQL = _typed_sql("click_messages", schemas.CLICK_FIELDS)
QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", key, value, reason
FROM ({decode_sql("impression_messages", schemas.IMPRESSION_FIELDS)}) WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", key, value, reason
FROM ({decode_sql("click_messages", schemas.CLICK_FIELDS)}) WHERE reason IS NOT NULL
"""

MESSAGE_FIELD_REPORT_SQL = """
WITH r AS (
  SELECT topic, "timestamp", try(decode(value)) AS s FROM impression_messages
  UNION ALL SELECT topic, "timestamp", try(decode(value)) FROM click_messages
), o AS (SELECT *, CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s::JSON END END AS j FROM r),
f AS (SELECT topic, "timestamp", e.key AS field, e.type AS kind FROM o, json_each(j) e WHERE j IS NOT NULL)
SELECT topic, field, CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
                          ELSE 'number' END AS json_type,
       count(*) AS records, (SELECT count(j) FROM o WHERE o.topic = f.topic) AS topic_records,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM f GROUP BY 1, 2, 3
"""
