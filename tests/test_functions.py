"""Edge cases of the expression rules, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ticketlake.functions import custom_fields as cf
from ticketlake.functions import money as M
from ticketlake.functions import text as X
from ticketlake.functions import timestamps as TS


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_iso_parse_accepts_only_iso_forms(spark):
    texts = [
        "2025-07-01T10:00:00", "2025-07-01 10:00:00", "2025-07-01T10:00:00Z", "2025-07-01",
        "2025-07-01T10:00:00.1234567", "2025-07-01T10:00:00.5Z",
        "", "junk", "0000-00-00T00:00:00", " 2025-07-01", "2025-02-30", "2025-07-01T24:00:00",
        "01/07/2025 10:00", None,
    ]
    got = column(one_col(spark, texts), TS.parse_iso_timestamp("s"))
    assert got[:6] == [
        dt.datetime(2025, 7, 1, 10), dt.datetime(2025, 7, 1, 10), dt.datetime(2025, 7, 1, 10),
        dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 1, 10, 0, 0, 123456), dt.datetime(2025, 7, 1, 10, 0, 0, 500000),
    ]
    assert got[6:] == [None] * 8


def test_whole_seconds_and_local_shift(spark):
    df = one_col(spark, ["2024-01-01T02:59:59.1234567"])
    parsed = df.select(TS.parse_iso_timestamp("s", keep_fraction=False).alias("t"))
    assert column(parsed, TS.shift_to_local("t")) == [dt.datetime(2023, 12, 31, 23, 59, 59)]


def test_day_first_round_trip_and_dates(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 10, 0, 0, 999999),), (None,)], "t timestamp_ntz")
    text = df.select(TS.format_day_first("t").alias("x"))
    assert column(text, "x") == ["05/01/2024 10:00:00", None]
    assert column(text, TS.day_first_to_iso("x")) == ["2024-01-05 10:00:00", None]
    dates = one_col(spark, ["5/1/2024", "05/01/2024", "31/02/2024", "2024-01-05", "5/1/24"])
    assert column(dates, TS.parse_day_first_date("s")) == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None]


def test_custom_dates_move_to_the_local_day(spark):
    df = one_col(spark, ["2024-03-10T03:00:00", "2024-03-10", "junk", "10/03/2024"])
    assert column(df, TS.custom_local_date("s")) == [dt.date(2024, 3, 10), dt.date(2024, 3, 9), None, None]


def test_formatting_ignores_the_session_time_zone(spark):
    # 2018-11-04 00:30 does not exist on Sao Paulo wall clocks (DST gap).
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(dt.datetime(2018, 11, 4, 0, 30),)], "t timestamp_ntz")
        assert column(df, TS.format_day_first("t")) == ["04/11/2018 00:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("text,amount", [
    ("R$ 150,50", Decimal("150.5")), ("1.234", Decimal("1.234")), ("", None), ("R$ 1.234,56", Decimal("1234.56")),
    ("a combinar", None), ("1.2.3", None), ("-1.234.567", Decimal("-1234567")), (" R$ 10,00 ", Decimal("10")),
    ("0,00005", Decimal("0.0001")), ("-0,00005", Decimal("-0.0001")), ("R$", None), (None, None),
    ("99999999999999,99", Decimal("99999999999999.99")), ("999999999999999", None),
])
def test_money_amounts(spark, text, amount):
    got = column(one_col(spark, [text]), M.money_amount("s"))[0]
    assert got == amount


def test_strip_and_blank(spark):
    df = one_col(spark, ["  R$ 1 2 ", "R$R$", " \t"])
    assert column(df, M.strip_currency("s")) == ["1 2", "", ""]
    assert column(df.select(M.strip_currency("s").alias("t")), M.blank_to_null("t")) == ["1 2", None, None]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.5,), (None,)], "d double")
    assert column(df, M.nan_to_null("d")) == [None, None, 1.5, None]


def test_tags(spark):
    df = spark.createDataFrame([(["usina parada", "a,b"],), ([],), (None,), (["x", None, "[y]", "it's"],),
                                (["a", "b", "c", "d", "e", "f"],)], "tags array<string>")
    text = df.select(X.clean_tags("tags").alias("t"))
    assert column(text, "t") == ["usinaparada,a,b", "", "", "x,y,its", "a,b,c,d,e,f"]
    rows = text.select(*X.split_tags("t")).collect()
    assert [tuple(r) for r in rows] == [
        ("usinaparada", "a", "b", None, None), ("", None, None, None, None), ("", None, None, None, None),
        ("x", "y", "its", None, None), ("a", "b", "c", "d", "e")]


def test_parent_flag_and_link_ids(spark):
    df = spark.createDataFrame([([],), ([(1,)],), (None,), ([(None,)],), ([(1,), (None,), (3,), (1,)],)],
                               "p array<struct<id:bigint>>")
    assert column(df, X.parent_child_flag("p")) == ["Pai", "Filho", "Filho", "Filho", "Filho"]
    assert column(df, X.link_ids_text("p")) == ["", "1", "", "", "1, 3, 1"]


def test_status_normalization(spark):
    df = spark.createDataFrame([("Fechado ", None), ("aberto", True), (None, None), (" Resolvido", False)],
                               "s string, d boolean")
    assert column(df, X.normalize_status("s")) == ["fechado", "aberto", "", "resolvido"]
    assert column(df, X.is_open("s", "d")) == [False, False, True, False]


CF = "v array<struct<customFieldId:bigint,value:string,items:array<struct<customFieldItem:string>>>>"


@pytest.mark.parametrize("entries,answer", [
    ([(7, "", [("Sim",), ("Não",)])], "Sim"),
    ([(7, "N/A", [("Sim",)])], ""),
    ([(7, "N/a", None)], "N/a"),
    ([(7, "", None), (7, "x", None)], ""),
    ([(7, None, [])], ""),
    ([(8, "x", None)], ""),
    ([(None, "x", None), (7, " ", None)], " "),
    (None, ""),
])
def test_custom_field_lookup(spark, entries, answer):
    df = spark.createDataFrame([(entries,)], CF)
    assert column(df, cf.custom_field_value("v", 7)) == [answer]


def test_custom_field_pivot_agrees_with_the_lookup(spark, sf001):
    from ticketlake.plans import fields
    wide = fields.custom_field_pivot(spark, sf001)
    names = [c for c in wide.columns if c != "seq"]
    assert len(names) == 27 and all(n.split("_", 1)[0].isdigit() for n in names)
    long = wide.unpivot("seq", names, "name", "value").select(
        "seq", F.split("name", "_").getItem(0).cast("bigint").alias("field_id"), "value")
    lookup = fields.custom_field_lookup(spark, sf001)
    assert long.exceptAll(lookup).count() == 0 and lookup.exceptAll(long).count() == 0


def _expected_amount(t):
    import re
    from decimal import ROUND_HALF_UP, InvalidOperation
    if t is None:
        return None
    if re.fullmatch(M.DOT_GROUPING, t):
        t = t.replace(".", "")
    t = t.replace(",", ".")
    if not re.fullmatch(M.PLAIN_NUMBER, t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 14 else None


def test_decimal_comma_rule_on_generated_texts(spark):
    import random
    rng = random.Random(5)
    texts = ["".join(rng.choice("0123456789.,-") for _ in range(rng.randint(1, 16))) for _ in range(3000)]
    for _ in range(1000):
        head = str(rng.randint(0, 999))
        groups = "".join("." + str(rng.randint(0, 999)).zfill(3) for _ in range(rng.randint(0, 5)))
        tail = rng.choice(["", "," + str(rng.randint(0, 99999)), ",", ".5"])
        texts.append(rng.choice(["", "-"]) + head + groups + tail)
    got = column(one_col(spark, texts), M.parse_decimal_comma("s"))
    bad = [(t, g, _expected_amount(t)) for t, g in zip(texts, got) if g != _expected_amount(t)]
    assert not bad, bad[:10]
