"""Golden rows for the column functions.  All values are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from trasloco.functions.html import anchor_hrefs, diary_title, html_text, section_title, url_param
from trasloco.functions.text import (
    double_text,
    email_is_valid,
    first_digit_run,
    is_blank,
    normalise_lower,
    short_name,
    strip_ws,
    tax_code_is_valid,
)
from trasloco.functions.timefmt import clock_text, duration_micros, epoch_seconds


def one(spark, value, fn, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    ("  Corso \t", "Corso"), ("\t", ""), ("", ""), (None, None), ("a  b", "a  b"), (" x ", "x"),
])
def test_strip_ws(spark, value, expected):
    assert one(spark, value, strip_ws) == expected


@pytest.mark.parametrize("value,expected", [(None, True), ("", True), ("  ", True), ("\t", True), (" a ", False)])
def test_is_blank(spark, value, expected):
    assert one(spark, value, is_blank) is expected


@pytest.mark.parametrize("value,expected", [
    ("mario.rossi@example.org", True), ("Mario.Rossi@Example.ORG", True), ("mario rossi@example.org", False),
    ("mario@localhost", False), ("mario at example.org", False), (".mario@example.org", False),
    ("mario@example.org\n", False), ("mario@example.o", False), ("m'o&p+q%r@ex-ample.it", True),
    ("mario@example.or|", False), (None, False),
])
def test_email(spark, value, expected):
    assert one(spark, value, email_is_valid) is expected


@pytest.mark.parametrize("value,expected", [
    ("RSSMRA80A01H501U", True), ("RSSMRA80A01H501", False), ("rssmra80a01h501u", False), (None, False),
])
def test_tax_code(spark, value, expected):
    assert one(spark, value, tax_code_is_valid) is expected


def test_normalise_lower(spark):
    assert one(spark, "  Mario.ROSSI ", normalise_lower) == "mario.rossi"


@pytest.mark.parametrize("name,expected", [
    ("Corso di Matematica di base", "Cor_di_Mat_di_12_3"),
    ("Perché sì", "Per_sì_12_3"),
    ("Unità  doppia", "Uni__dop_12_3"),
    ("A-B_C x", "A_B_x_12_3"),
    ("", "_12_3"),
])
def test_short_name(spark, name, expected):
    df = spark.createDataFrame([(name, 12, 3)], "n string, c long, p long")
    assert df.select(short_name("n", "c", "p").alias("s")).first()["s"] == expected


def test_short_name_diary(spark):
    df = spark.createDataFrame([("Diario di lezione - Corso", 7)], "n string, c long")
    assert df.select(short_name("n", "c").alias("s")).first()["s"] == "Dia_di_lez___7"


@pytest.mark.parametrize("value,expected", [
    (50.0, "50.0"), (12.25, "12.25"), (1e7, "10000000.0"), (0.00001, "0.00001"), (-1.5e-5, "-0.000015"),
    (123456789.125, "123456789.125"), (0.1, "0.1"), (-3.0, "-3.0"), (None, None),
])
def test_double_text(spark, value, expected):
    assert one(spark, value, double_text, "double") == expected


@pytest.mark.parametrize("value,expected", [("3^ edizione", "3"), ("Gruppo A", None), ("12a 3", "12"), (None, None)])
def test_first_digit_run(spark, value, expected):
    assert one(spark, value, first_digit_run) == expected


@pytest.mark.parametrize("html,expected", [
    ("<p><strong> </strong><strong>Titolo &amp; altro</strong> testo</p>", "Titolo & altro"),
    ("<p>solo testo</p>", "solo testo..."),
    ("<p>" + "x" * 120 + "</p>", "x" * 100 + "..."),
    ("<p><strong>  " + "y" * 120 + "</strong></p>", "y" * 98),
    ("", "..."),
    (None, None),
])
def test_section_title(spark, html, expected):
    assert one(spark, html, section_title) == expected


def test_diary_title_cut_after_trim(spark):
    html = "<p><strong>" + "z" * 150 + "</strong></p>"
    assert one(spark, html, diary_title) == "z" * 100
    assert one(spark, " ", diary_title) == "..."


def test_html_text(spark):
    assert one(spark, "<div><p>a &amp; b</p><p>c&egrave;</p></div>", html_text) == "a & bcè"


def test_anchor_hrefs(spark):
    html = ('<a name="x">no link</a><a href="/View.aspx?idFile=1&amp;idCommunity=2">a</a>'
            "<a class='c' href='/View.aspx?idFile=3'>b</a><a href=/x?idFile=4>c</a>")
    assert one(spark, html, anchor_hrefs) == [
        "/View.aspx?idFile=1&idCommunity=2", "/View.aspx?idFile=3", "/x?idFile=4"]
    assert one(spark, None, anchor_hrefs) == []


@pytest.mark.parametrize("url,name,expected", [
    ("/v?idFile=10&idCommunity=3", "idFile", "10"), ("/v?idFile=10&idCommunity=3", "idCommunity", "3"),
    ("/v?idfile=10", "idFile", None), ("/v?xidFile=1", "idFile", None), ("/v?idFile=", "idFile", None),
])
def test_url_param(spark, url, name, expected):
    assert one(spark, url, lambda c: url_param(c, name)) == expected


@pytest.mark.parametrize("text,expected", [
    ("PT00H10M05S", "0:10:05"), ("PT0000H01M16.28S", "0:01:16.280000"), ("00:10:05", "0:10:05"),
    ("PT26H00M00S", "26:00:00"), (" PT01H02M03S ", "1:02:03"), ("10 minuti", None), (None, None),
])
def test_durations(spark, text, expected):
    assert one(spark, text, lambda c: clock_text(duration_micros(c))) == expected


def test_epoch_reads_stored_time_as_utc(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2012-01-06 07:45:00.9' AS t")
    assert df.select(epoch_seconds("t").alias("e")).first()["e"] == 1325835900
