"""Text rules checked against direct Python readings of their specification,
on random strings built from characters that matter to each rule."""

import random
import re

from placeflow.functions.delay import delay_ms
from placeflow.operators.tables import space_tokens

SAFE = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789.-*_")


def encode(text):
    return "".join(c if c in SAFE else "".join(f"%{b:02X}" for b in c.encode("utf-8"))
                   for c in text)


def tokens(text):
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def delay(text):
    m = re.fullmatch(r"([^0-9|.]*)([0-9.]+)\s*([^\n\r]*)", text)
    if not m or not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", m.group(2)):
        return None
    return float(m.group(2)) if m.group(3).lower() == "ms" else 0.0


def _strings(alphabet, n, seed, longest=12):
    rng = random.Random(seed)
    return [""] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, longest)))
                   for _ in range(n)]


def test_space_tokens(spark):
    texts = _strings(list("ab  \t\nÅ"), 400, 2)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", space_tokens("t").alias("w")).collect():
        assert row.w == tokens(row.t), repr(row.t)


def test_delay_rule(spark):
    texts = _strings(list("12.. msMS|x\n\t"), 600, 3, longest=10)
    texts += ["took 12.5 ms", "7MS", "5 ms ", "v1.2.3 took 3 ms", "a\nb 4ms", "4 ms\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", delay_ms("t").alias("d")).collect():
        assert row.d == delay(row.t), repr(row.t)


def status_reason(line):
    import datetime as dt
    if line is None:
        return "null_line"
    parts = line.split(",")
    if len(parts) != 5:
        return "field_count"
    t = parts[0].strip(" \t")
    if not re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}", t):
        return "bad_time"
    try:
        dt.datetime.strptime(t, "%Y/%m/%d %H:%M:%S.%f")
    except ValueError:
        return "bad_time"
    return None


def point_reason(line):
    parts = line.split("\t")
    if len(parts) < 2:
        return "unparsable"
    values = []
    for p in parts[:2]:
        p = p.strip(" ")
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", p):
            return "unparsable"
        v = float(p)
        if v != v or v in (float("inf"), float("-inf")):
            return "unparsable"
        values.append(v)
    lon, lat = values
    return None if -180 <= lon <= 180 and -90 <= lat <= 90 else "out_of_range"


def test_status_line_rules(spark):
    from pyspark.sql import functions as F

    from placeflow.operators.records import classify_status_lines
    rng = random.Random(4)
    times = ["2025/01/01 00:04:38.289", "2025/02/30 00:00:00.000", "2025/1/01 00:00:00.000",
             "2025/01/01 24:00:00.000", "2025/01/01 00:04:38.28", "2024/02/29 23:59:59.999",
             "2025-01-01 00:00:00.000", "garbage", ""]
    pads = ["", " ", "\t", " \t "]
    lines = [None]
    for _ in range(400):
        fields = [rng.choice(pads) + rng.choice(times) + rng.choice(pads)]
        fields += [rng.choice(["A", " b ", "", "Ñy\t"]) for _ in range(rng.choice([3, 4, 4, 4, 5]))]
        lines.append(",".join(fields) + rng.choice(["", "", ","]))
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)],
                               "msg_offset long, line string").withColumn(
        "arrived", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    for row in classify_status_lines(df).select("line", "reason").collect():
        assert row.reason == status_reason(row.line), repr(row.line)


def test_point_line_rules(spark):
    from placeflow.operators.records import classify_point_lines
    rng = random.Random(5)
    values = ["1.5", "-180", "180.0000001", "90", "-90.5", "1e2", "1e999", ".5", "5.", "+3",
              "NaN", "Infinity", "abc", "", " 7 ", "0x10", "1.2.3", "-0"]
    lines = ["\t".join(rng.choice(values) for _ in range(rng.choice([1, 2, 2, 3])))
             for _ in range(400)]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for row in classify_point_lines(df).select("line", "reason").collect():
        assert row.reason == point_reason(row.line), repr(row.line)


def order_reason(value):
    if value is None:
        return "null_value", None
    n = len(re.sub(r"\|+\Z", "", value).split("|"))
    return (None if n == 14 else "field_count"), n


def address_reason(line):
    parts = line.split(",")
    if len(parts) < 7:
        return "too_few_fields"
    ident = parts[0].strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", ident) or not -2**31 <= int(ident) < 2**31:
        return "bad_id"
    return None


def test_order_message_rules(spark):
    from pyspark.sql import functions as F

    from placeflow.operators.records import classify_order_messages
    rng = random.Random(6)
    values = [None, ""]
    for _ in range(400):
        n = rng.choice([12, 13, 14, 14, 14, 15])
        fields = [rng.choice(["x", "", " y ", "é"]) for _ in range(n)]
        values.append("|".join(fields) + rng.choice(["", "", "|", "|||"]))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                               "msg_offset long, value string").withColumn(
        "arrived", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    for row in classify_order_messages(df).select("value", "reason", "n_fields").collect():
        assert (row.reason, row.n_fields) == order_reason(row.value), repr(row.value)


def test_address_line_rules(spark):
    from placeflow.operators.records import classify_address_lines
    rng = random.Random(7)
    ids = ["1", " 2 ", "+3", "-4", "007", "2147483647", "2147483648", "-2147483648", "ID", "",
           "1.0", "\t5", "1e3"]
    lines = [""]
    for _ in range(400):
        rest = [rng.choice(["a", "", "01234", "12345-6789"]) for _ in range(rng.choice([4, 5, 6, 6, 7]))]
        lines.append(",".join([rng.choice(ids), *rest]))
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)],
                               "file_name string, line_no int, line string")
    for row in classify_address_lines(df).select("line", "reason").collect():
        assert row.reason == address_reason(row.line), repr(row.line)


NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def read_wkt(text):
    """Nested rings of a 2-D (multi)polygon as floats, or None."""
    if text is None:
        return None
    t = " ".join(text.split())
    m = re.fullmatch(r"(?i)(MULTIPOLYGON|POLYGON) ?(\(.*\))", t)
    if not m:
        return None
    kind, body = m.group(1).upper(), re.sub(r" ?([(),]) ?", r"\1", m.group(2))
    pos = 0

    def expect(ch):
        nonlocal pos
        if pos >= len(body) or body[pos] != ch:
            raise ValueError
        pos += 1

    def vertex():
        nonlocal pos
        m2 = re.match(r"([^ (),]+) ([^ (),]+)(?=[,)])", body[pos:])
        if not m2:
            raise ValueError
        pos += m2.end()
        out = []
        for tok in m2.groups():
            if not re.fullmatch(NUMBER, tok) or float(tok) in (float("inf"), float("-inf")):
                raise ValueError
            out.append(float(tok))
        return out

    def seq(item):
        expect("(")
        items = [item()]
        while pos < len(body) and body[pos] == ",":
            expect(",")
            items.append(item())
        expect(")")
        return items

    try:
        parts = seq(lambda: seq(lambda: seq(vertex))) if kind == "MULTIPOLYGON" else [
            seq(lambda: seq(vertex))]
        if pos != len(body):
            return None
    except ValueError:
        return None
    return parts


def polygon_summary(text):
    import math
    parts = read_wkt(text)
    if parts is None:
        return "bad_wkt", None
    snap = [[[[math.floor(c * 1e6 + 0.5) / 1e6 for c in v] for v in r] for r in p] for p in parts]
    if any(len(r) < 4 or r[0] != r[-1] for p in snap for r in p):
        return "bad_wkt", None
    xs = [v[0] for p in snap for r in p for v in r]
    ys = [v[1] for p in snap for r in p for v in r]
    box = (min(xs), min(ys), max(xs), max(ys))
    if box[2] < -180 or box[0] > 180 or box[3] < -90 or box[1] > 90:
        return "outside_world", None
    return None, (*box, len(snap), sum(len(p) for p in snap), len(xs))
