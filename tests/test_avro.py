"""Avro encoding built from column functions decodes back to the same values."""

import struct

from pyspark.sql import functions as F

from tidemark.functions.avro import record, registry_framed


def _read_long(buf, i):
    shift = result = 0
    while True:
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            break
    return (result >> 1) ^ -(result & 1), i


def _read_string(buf, i):
    n, i = _read_long(buf, i)
    return buf[i:i + n].decode("utf-8"), i + n


def test_round_trip(spark):
    rows = [
        ("eo-1", 0, "Ünïcödé 寿司 😀"),
        ("", -1, ""),
        ("x" * 300, 2**63 - 1, "a"),
        ("y", -(2**63), "b"),
        ("z", 1777854250155, "c"),
    ]
    df = spark.createDataFrame(rows, "s string, n long, t string")
    body = record([("string", F.col("s")), ("long", F.col("n")), ("string", F.col("t"))])
    out = df.select("s", "n", "t", registry_framed(7, body).alias("v")).collect()
    for r in out:
        buf = bytes(r.v)
        assert buf[0] == 0 and struct.unpack(">I", buf[1:5])[0] == 7
        s, i = _read_string(buf, 5)
        n, i = _read_long(buf, i)
        t, i = _read_string(buf, i)
        assert (s, n, t) == (r.s, r.n, r.t) and i == len(buf)
