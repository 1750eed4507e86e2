import json

import pytest
from pyspark.sql import functions as F

from custodian.functions import (draw, is_single_json_object, normalized_email, parse_iso_utc,
                                 parse_loose_utc, split_csv_line, strict_int)


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


JSON_LINES = [
    '{"a":"x","b":1,"c":{"d":2}}', '{"a":"x"} trailing', '{"a":"x"', '[1,2]', '"str"', '',
    '   ', 'null', '{"a":"x"}   ', '{"a":"x"}{"b":1}', '{"a":1}}', '{"a":1}]', '123',
    '{"t":"brace } inside \\" quote"}', '{"a":[{"x":1},{"y":2}]}', '{"a":1},{"b":2}',
]


def _python_is_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_single_json_object_matches_python_parser(spark):
    got = _eval(spark, JSON_LINES, is_single_json_object)
    assert got == [_python_is_object(v) for v in JSON_LINES]


CSV_LINES = ['a,b,c', 'x,,"",z', '"q,1","he said ""hi""",  sp ,', 'only', '',
             '"multi\nline",2', ',']


def _python_csv(line):
    import csv
    import io
    if line == "":
        return [None]
    row = next(csv.reader(io.StringIO(line)))
    # csv.reader cannot tell quoted empty from unquoted empty; mark by position
    fields, out, i = row, [], 0
    pos = 0
    for f in fields:
        raw_quoted = line[pos:pos + 1] == '"'
        out.append(f if (f != "" or raw_quoted) else None)
        # advance past this field in the raw text
        if raw_quoted:
            j = pos + 1
            while True:
                j = line.index('"', j)
                if j + 1 < len(line) and line[j + 1] == '"':
                    j += 2
                    continue
                break
            pos = j + 2
        else:
            nxt = line.find(",", pos)
            pos = len(line) + 1 if nxt < 0 else nxt + 1
        i += 1
    return out


def test_csv_split_follows_rfc4180(spark):
    got = _eval(spark, CSV_LINES, split_csv_line)
    assert got == [_python_csv(v) for v in CSV_LINES]


def test_strict_int(spark):
    values = ["100001", "+12", "-7", " 12", "12 ", "abc", "1.5", "99999999999", "", None,
              "ACCT-100001"]
    got = _eval(spark, values, strict_int)
    assert got == [100001, 12, -7, None, None, None, None, None, None, None, None]


def test_iso_instants(spark):
    values = ["2025-01-17T20:44:00.000Z", "2025-01-17T20:44:00Z", "n/a", "2025-13-01T00:00:00Z",
              "2025-01-17 20:44:00", None]
    got = _eval(spark, values, lambda c: F.date_format(parse_iso_utc(c), "yyyy-MM-dd HH:mm:ss"))
    assert got == ["2025-01-17 20:44:00", "2025-01-17 20:44:00", None, None, None, None]


def test_loose_instants(spark):
    values = ["2025-01-15 04:58:00", "2025-01-15T02:30:00.000Z", "2025-01-15T02:30:00",
              "01/15/2025 04:58", "", None]
    got = _eval(spark, values, lambda c: F.date_format(parse_loose_utc(c), "yyyy-MM-dd HH:mm:ss"))
    assert got == ["2025-01-15 04:58:00", "2025-01-15 02:30:00", "2025-01-15 02:30:00",
                   None, None, None]


def test_normalized_email(spark):
    got = _eval(spark, [" A@X.COM ", "b@x\t", None], normalized_email)
    assert got == ["a@x.com", "b@x", None]


def test_draw_is_md5_prefix(spark):
    import hashlib
    got = _eval(spark, [5], lambda c: draw("fn", c), "bigint")[0]
    assert got == int(hashlib.md5(b"fn|5").hexdigest()[:8], 16)


@pytest.mark.parametrize("line", ['{"a":"x"}'])
def test_json_object_simple(spark, line):
    assert _eval(spark, [line], is_single_json_object) == [True]
