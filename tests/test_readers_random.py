"""The text readers against plain-Python versions of their rules, on generated text."""

import datetime
import random
import re

from pyspark.sql import functions as F

from tillroll.functions import read_date, read_double, read_integer

WS = " \t\n\r\x0b\x0c"


def py_integer(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", t):
        return None
    sign = -1 if t.startswith("-") else 1
    whole = t.lstrip("+-").split(".")[0] or "0"
    value = sign * int(whole)
    return value if -(2**63) <= value < 2**63 else None


def py_double(text):
    if text is None:
        return None
    t = text.strip(WS)
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t) or re.fullmatch(r"(?i)nan|infinity", t):
        return float(t)
    return None


def py_date(text):
    if text is None:
        return None
    found = re.fullmatch(
        r"(\d{4})-(\d{1,2})-(\d{1,2})([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d([.,]\d+)?)?\s*(Z|UTC|[+-]\d{2}:?\d{2})?)?", text.strip(WS)
    )
    if not found:
        return None
    try:
        return datetime.date(int(found.group(1)), int(found.group(2)), int(found.group(3)))
    except ValueError:
        return None


def numbers(rng, n):
    pieces = ["0", "1", "7", "9", "00", "12", "9223372036854775807", "9223372036854775808", "9100000000000000123",
              ".", ".", "+", "-", "e", "E", "e-", " ", "\t", "x", ",", "NaN", "nan", "Infinity", "inf", "d"]
    out = []
    for _ in range(n):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))))
    return out + [None]


def dates(rng, n):
    out = []
    for _ in range(n):
        y, m, d = rng.randint(1000, 2999), rng.randint(0, 14), rng.randint(0, 32)
        text = f"{y}-{m if rng.random() < 0.5 else f'{m:02d}'}-{d if rng.random() < 0.5 else f'{d:02d}'}"
        tail = rng.choice(["", " 10:00:00", "T08:11", " ", "x", "\t", "-1", " garbage"])
        lead = rng.choice(["", " ", "\t", "  "])
        out.append(lead + text + tail)
    return out + ["05/31/2019", "unknown", "", "2019", None]


def check(spark, values, column_fn, reference):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(column_fn(F.col("v"))).collect()]
    for value, g in zip(values, got):
        expected = reference(value)
        if isinstance(expected, float) and expected != expected:
            assert g != g, value
        else:
            assert g == expected, (value, g, expected)


def test_integer_reader(spark):
    check(spark, numbers(random.Random(1), 3000), read_integer, py_integer)


def test_double_reader(spark):
    check(spark, numbers(random.Random(2), 3000), read_double, py_double)


def test_date_reader(spark):
    check(spark, dates(random.Random(3), 3000), read_date, py_date)


def py_tidy(text):
    if text is None:
        return None
    out, previous = [], " "
    for ch in text.strip(" ").lower():
        out.append(ch.upper() if previous == " " else ch)
        previous = ch
    return "".join(out)


def test_name_tidying_on_every_drop_name(spark, small_dir, odd_dir):
    from tillroll.functions import tidy_name

    for folder in (small_dir, odd_dir):
        names = spark.read.parquet(f"{folder}/customer_drop.parquet").select("customer_name").distinct()
        for raw, tidy in names.select("customer_name", tidy_name("customer_name")).collect():
            assert tidy == py_tidy(raw), raw
