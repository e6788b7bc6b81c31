"""Decoding of raw topic payloads into typed rows, with a reason for every reject.

JSON is parsed once per record into Spark's binary VARIANT form
(``try_parse_json``), so type checks that a schema-bound parser would hide --
an amount given as text, an id given as a fraction -- stay visible, and all of
it runs inside the JVM.  Each decoder returns one DataFrame holding both
accepted and rejected records: ``reason`` is null for accepted ones.  Callers
split it with :func:`accepted` / :func:`rejected`, which keeps a single scan
and a single parse for both outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import is_iso_local, local_text_to_instant, local_text_to_ntz

NULL_PAYLOAD = "null_payload"
MALFORMED_JSON = "malformed_json"
INVALID_FIELD = "invalid_field"

ORDER_TYPES = ("GENERAL", "RESTAURANT")

LINE_ITEM = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]
)
LINE_ITEMS = T.ArrayType(LINE_ITEM)
MONEY = T.DecimalType(18, 2)


def _get(v: Column, path: str) -> Column:
    """Sub-variant at ``path``; SQL null when absent."""
    return F.variant_get(v, path, "variant")


def _kind(v: Column) -> Column:
    """Type name of a variant value (OBJECT<...>, STRING, BIGINT, DECIMAL(p,s), VOID...)."""
    return F.schema_of_variant(v)


def _present(v: Column) -> Column:
    """True when the value exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _first_present(*vs: Column) -> Column:
    out = F.lit(None).cast("variant")
    for v in reversed(vs):
        out = F.when(_present(v), v).otherwise(out)
    return out


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull())


def decode_orders(raw: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Classify and type order payloads.

    Accepted orders are JSON objects with an integral 32-bit ``orderId``, a
    string ``locationId``, a numeric ``finalAmount``, ``orderType`` exactly
    GENERAL or RESTAURANT, line items under either spelling, and an ISO local
    order time (or none) under either spelling.  Strings are kept byte for byte.
    ``event_time`` is the order time read at the fixed -06:00 offset.

    The payload is parsed once; the parsed value and its fields are projected
    as columns in stages, so no expression re-parses the text.

    Output: ``part_no, log_offset, key, [payload,] order_id, location_id,
    final_amount, order_type, line_items, event_time, ts, reason``.
    """
    env = ["part_no", "log_offset", "key", "ts"] + (["payload"] if keep_payload else [])
    v = F.col("_v")
    parsed = raw.select(
        *env,
        F.col("payload").isNull().alias("_null"),
        F.try_parse_json(F.col("payload")).alias("_v"),
        # A parsed payload is an object exactly when it opens with a brace;
        # cheaper than rendering the schema of the whole parsed value.
        F.col("payload").rlike(r"^[ \t\n\r]*\{").alias("_brace"),
    )
    fields = parsed.select(
        *env,
        "_null",
        v.isNull().alias("_bad_json"),
        F.col("_brace").alias("_obj"),
        _kind(_get(v, "$.orderId")).alias("_oid_k"),
        F.try_variant_get(v, "$.orderId", "int").alias("_oid"),
        _kind(_get(v, "$.locationId")).alias("_loc_k"),
        F.try_variant_get(v, "$.locationId", "string").alias("_loc"),
        _kind(_get(v, "$.finalAmount")).alias("_amt_k"),
        F.try_variant_get(v, "$.finalAmount", "decimal(18,2)").alias("_amt"),
        _kind(_get(v, "$.orderType")).alias("_type_k"),
        F.try_variant_get(v, "$.orderType", "string").alias("_type"),
        _first_present(_get(v, "$.orderLineItems"), _get(v, "$.orderLineItemList")).alias("_items_v"),
        _first_present(_get(v, "$.orderedDateTime"), _get(v, "$.orderDateTime")).alias("_time_v"),
    )
    typed = fields.select(
        *env,
        "_null",
        "_bad_json",
        "_obj",
        "_oid_k",
        "_oid",
        "_loc_k",
        "_loc",
        "_amt_k",
        "_amt",
        "_type_k",
        "_type",
        F.col("_items_v").isNull().alias("_no_items"),
        F.try_variant_get(F.col("_items_v"), "$", LINE_ITEMS.simpleString()).alias("_items"),
        F.col("_time_v").isNull().alias("_no_time"),
        _kind(F.col("_time_v")).alias("_time_k"),
        F.try_variant_get(F.col("_time_v"), "$", "string").alias("_time"),
    )
    oid_ok = ((F.col("_oid_k") == "BIGINT") | F.col("_oid_k").rlike(r"^DECIMAL\([0-9]+,0\)$")) & F.col("_oid").isNotNull()
    loc_ok = F.col("_loc_k") == "STRING"
    amt_k = F.col("_amt_k")
    amt_ok = (amt_k.startswith("DECIMAL") | amt_k.isin("BIGINT", "DOUBLE", "FLOAT")) & F.col("_amt").isNotNull()
    type_ok = (F.col("_type_k") == "STRING") & F.col("_type").isin(*ORDER_TYPES)
    items_ok = F.col("_no_items") | F.col("_items").isNotNull()
    time_ok = F.col("_no_time") | ((F.col("_time_k") == "STRING") & is_iso_local(F.col("_time")))
    valid = F.col("_obj") & oid_ok & loc_ok & amt_ok & type_ok & items_ok & time_ok
    reason = (
        F.when(F.col("_null"), F.lit(NULL_PAYLOAD))
        .when(F.col("_bad_json"), F.lit(MALFORMED_JSON))
        .when(~F.coalesce(valid, F.lit(False)), F.lit(INVALID_FIELD))
    )
    checked = typed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    out = [F.col("part_no"), F.col("log_offset"), F.col("key")] + ([F.col("payload")] if keep_payload else [])
    out += [
        F.when(ok, F.col("_oid")).alias("order_id"),
        F.when(ok, F.col("_loc")).alias("location_id"),
        F.when(ok, F.col("_amt")).alias("final_amount"),
        F.when(ok, F.col("_type")).alias("order_type"),
        F.when(ok, F.col("_items")).alias("line_items"),
        F.when(ok, local_text_to_instant(F.col("_time"))).alias("event_time"),
        F.col("ts"),
        F.col("reason"),
    ]
    return checked.select(*out)


def order_branch_fields(raw: DataFrame) -> DataFrame:
    """Fields the order router needs, whatever the rest of the order looks like.

    ``routable`` is true for a JSON object with a string ``locationId`` and a
    numeric ``finalAmount``; ``order_type`` is the raw type text (or null).
    """
    v = F.try_parse_json(F.col("payload"))
    amt_kind = _kind(_get(v, "$.finalAmount"))
    final_amount = F.try_variant_get(v, "$.finalAmount", "decimal(18,2)")
    amt_ok = (amt_kind.startswith("DECIMAL") | amt_kind.isin("BIGINT", "DOUBLE", "FLOAT")) & final_amount.isNotNull()
    routable = _kind(v).startswith("OBJECT") & (_kind(_get(v, "$.locationId")) == "STRING") & amt_ok
    otype = _get(v, "$.orderType")
    return raw.select(
        "part_no",
        "log_offset",
        F.coalesce(routable, F.lit(False)).alias("routable"),
        F.variant_get(v, "$.locationId", "string").alias("location_id"),
        final_amount.alias("final_amount"),
        F.when(_kind(otype) == "STRING", F.variant_get(v, "$.orderType", "string")).alias("order_type"),
    )


STORE_FIELDS = ("address_line1", "address_line2", "city", "state", "zip", "contact_num")


def decode_stores(raw: DataFrame) -> DataFrame:
    """Classify store-table records: update, deletion (null payload) or invalid.

    A payload is valid when it is a JSON object whose ``address`` is an object
    or null.  Output keeps the envelope and adds ``deleted``, the address and
    contact fields, and ``reason`` (null unless the payload is invalid).
    """
    v = F.try_parse_json(F.col("payload"))
    addr = _get(v, "$.address")
    addr_ok = addr.isNull() | F.is_variant_null(addr) | _kind(addr).startswith("OBJECT")
    valid_update = _kind(v).startswith("OBJECT") & addr_ok
    deleted = F.col("payload").isNull()
    reason = F.when(deleted, F.lit(None)).when(v.isNull(), F.lit(MALFORMED_JSON)).when(
        ~F.coalesce(valid_update, F.lit(False)), F.lit(INVALID_FIELD)
    )
    live = ~deleted & reason.isNull()

    def field(path: str) -> Column:
        return F.when(live, F.try_variant_get(v, path, "string"))

    return raw.select(
        "part_no",
        "log_offset",
        "key",
        "ts",
        deleted.alias("deleted"),
        field("$.address.addressLine1").alias("address_line1"),
        field("$.address.addressLine2").alias("address_line2"),
        field("$.address.city").alias("city"),
        field("$.address.state").alias("state"),
        field("$.address.zip").alias("zip"),
        field("$.contactNum").alias("contact_num"),
        reason.alias("reason"),
    )


def decode_messages(raw: DataFrame) -> DataFrame:
    """Classify greeting messages: ``{"message": string|null, "timeStamp": ISO local|null}``."""
    v = F.try_parse_json(F.col("payload"))
    msg = _get(v, "$.message")
    tsv = _get(v, "$.timeStamp")
    ts_text = F.variant_get(v, "$.timeStamp", "string")
    msg_ok = ~_present(msg) | (_kind(msg) == "STRING")
    ts_ok = ~_present(tsv) | ((_kind(tsv) == "STRING") & is_iso_local(ts_text))
    valid = _kind(v).startswith("OBJECT") & msg_ok & ts_ok
    reason = (
        F.when(F.col("payload").isNull(), F.lit(NULL_PAYLOAD))
        .when(v.isNull(), F.lit(MALFORMED_JSON))
        .when(~F.coalesce(valid, F.lit(False)), F.lit(INVALID_FIELD))
    )
    ok = reason.isNull()
    return raw.select(
        "source_topic",
        "part_no",
        "log_offset",
        "key",
        "payload",
        "ts",
        F.when(ok & _present(msg), F.variant_get(v, "$.message", "string")).alias("message"),
        F.when(ok & _present(tsv), local_text_to_ntz(ts_text)).alias("time_stamp"),
        reason.alias("reason"),
    )


def conform_required(raw: DataFrame, required: list[str], defaults: dict[str, Column] | None = None) -> DataFrame:
    """Schema conformance for decoded records: defaults, then required-field check.

    ``reason`` names the first missing required field (``missing:<field>``).
    """
    out = raw
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), value))
    reason = F.lit(None).cast("string")
    for name in reversed(required):
        reason = F.when(F.col(name).isNull(), F.lit(f"missing:{name}")).otherwise(reason)
    return out.withColumn("reason", reason)


def conform_electronic_orders(raw: DataFrame) -> DataFrame:
    """ElectronicOrder conformance: price defaults to 0.0; ids and time are required."""
    out = conform_required(
        raw,
        ["order_id", "electronic_id", "user_id", "time"],
        {"price": F.lit(0.0)},
    )
    return out.withColumn("event_time", F.timestamp_millis(F.col("time")))
