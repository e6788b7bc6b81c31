"""Avro binary encoding of flat records as column expressions, with registry framing.

A record of strings and longs is encoded field by field in schema order:
a long as a zig-zag variable-length integer, a string as its UTF-8 length
(a long) followed by its bytes, a nullable field as a union branch index
followed by the value.  The bytes are assembled as hex text and converted
once, so the whole encoding runs as built-in JVM expressions; no Avro library
is needed on the cluster.  Framing for a schema registry prefixes a zero
magic byte and the 4-byte big-endian schema id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hex_byte(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def zigzag_varint_hex(n: Column) -> Column:
    """Hex text of the Avro encoding of a long: zig-zag, then 7 bits per byte, low first."""
    v = n.cast("long")
    z = F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))
    parts = []
    for i in range(10):
        group = F.shiftrightunsigned(z, 7 * i).bitwiseAND(F.lit(0x7F))
        # The tenth byte is always the last (shift counts wrap modulo 64).
        more = F.lit(False) if i == 9 else F.shiftrightunsigned(z, 7 * (i + 1)) != F.lit(0)
        byte = F.when(more, group.bitwiseOR(F.lit(0x80))).otherwise(group)
        needed = F.lit(True) if i == 0 else F.shiftrightunsigned(z, 7 * i) != F.lit(0)
        parts.append(F.when(needed, _hex_byte(byte)).otherwise(F.lit("")))
    return F.concat(*parts)


def string_hex(s: Column) -> Column:
    """Hex text of the Avro encoding of a (non-null) string."""
    return F.concat(zigzag_varint_hex(F.octet_length(s)), F.hex(F.encode(s, "UTF-8")))


def nullable_hex(value_hex: Column, is_null: Column) -> Column:
    """Union ``["null", T]``: branch 0 for null, branch 1 followed by the value."""
    return F.when(is_null, F.lit("00")).otherwise(F.concat(F.lit("02"), value_hex))


def record(fields: list[tuple[str, Column]]) -> Column:
    """Binary Avro body of a record; ``fields`` are ``(avro_type, column)`` in schema order.

    Types: ``string``, ``long``, ``["null","string"]`` and ``["null","long"]``.
    """
    parts = []
    for kind, col in fields:
        if kind == "string":
            parts.append(string_hex(col))
        elif kind == "long":
            parts.append(zigzag_varint_hex(col))
        elif kind == "nullable_string":
            parts.append(nullable_hex(string_hex(F.coalesce(col, F.lit(""))), col.isNull()))
        elif kind == "nullable_long":
            parts.append(nullable_hex(zigzag_varint_hex(F.coalesce(col, F.lit(0))), col.isNull()))
        else:
            raise ValueError(f"unsupported Avro field type {kind!r}")
    return F.unhex(F.concat(*parts))


def registry_framed(schema_id: int, body: Column) -> Column:
    """Prefix the registry wire header: magic byte 0, then the schema id (4 bytes, big-endian)."""
    header = bytes([0]) + int(schema_id).to_bytes(4, "big")
    return F.concat(F.unhex(F.lit(header.hex())), body)
