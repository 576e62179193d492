"""Wide two-header download files: parsing, reshaping, normalising and writing."""

import datetime as dt
import random
import re

import pytest

from helpers import exports_df
from marketlens.functions.columns import decimal_text
from marketlens.sources.wide_csv import (
    non_empty_dates,
    prices_normalize,
    prices_wide_to_long,
    wide_cells,
    wide_lines,
)

# Invented values; BBB starts a day late.
SAMPLE = """Price,Close,Close,High,High,Low,Low,Open,Open,Volume,Volume
Ticker,AAA,BBB,AAA,BBB,AAA,BBB,AAA,BBB,AAA,BBB
Date,,,,,,,,,,
2024-01-02,100.0,,101.0,,99.0,,99.5,,1000,
2024-01-03,110.0,50.0,111.0,51.0,100.0,49.0,100.5,49.5,1200,300
"""


def test_long_rows_keep_all_null_symbols(spark):
    out = prices_normalize(prices_wide_to_long(exports_df(spark, {1: SAMPLE})))
    rows = {(r.ticker, r.date): r for r in out.collect()}
    assert len(rows) == 4
    bbb = rows[("BBB", dt.date(2024, 1, 2))]
    assert all(bbb[c] is None for c in ("open", "high", "low", "close", "adj_close", "volume"))
    aaa = rows[("AAA", dt.date(2024, 1, 3))]
    assert (aaa.open, aaa.close, aaa.adj_close, aaa.volume) == (100.5, 110.0, 110.0, 1200.0)


def test_adjusted_close_field_and_crlf_lines(spark):
    text = ("Price,Adj Close,Close,High,Low,Open,Volume\r\nTicker,CCC,CCC,CCC,CCC,CCC,CCC\r\n"
            "2024-01-02 00:00:00,9.5,10.0,10.5,9.0,9.8,1234.0\r\n")
    (row,) = prices_normalize(prices_wide_to_long(exports_df(spark, {2: text}))).collect()
    assert (row.adj_close, row.close, row.volume, row.date) == (9.5, 10.0, 1234.0, dt.date(2024, 1, 2))


def test_cells_and_empty_lines(spark):
    text = SAMPLE + "2024-01-04,,,,,,,,,,\n"
    ex = exports_df(spark, {1: text})
    cells = wide_cells(ex)
    assert cells.count() == 30
    assert cells.where("value IS NULL").count() == 5 + 10
    dates = {r.date: r.n_values for r in non_empty_dates(ex).collect()}
    assert dates == {dt.date(2024, 1, 2): 5, dt.date(2024, 1, 3): 10}


def test_file_without_headers_is_rejected(spark):
    text = "2024-01-02,1.0,2.0\n2024-01-03,1.0,2.0\n"
    with pytest.raises(Exception, match="lacks the Price and Ticker header lines"):
        wide_cells(exports_df(spark, {9: text})).collect()


def test_missing_required_field_names_it(spark):
    text = "Price,Close,High,Low,Open\nTicker,AAA,AAA,AAA,AAA\n2024-01-02,1,1,1,1\n"
    with pytest.raises(Exception, match="volume"):
        prices_normalize(prices_wide_to_long(exports_df(spark, {3: text}))).collect()


def test_written_lines_parse_back_to_the_same_values(spark):
    from helpers import bars_df
    from marketlens.sources.bars import latest_bars
    src = latest_bars(bars_df(spark, {"AAA": [1.5, None, 106420751.0], "BBB": [None, 0.1, 3.0]},
                                       {"AAA": [10.0, None, 3.0], "BBB": [None, 2.0, 1e-7]}))
    lines = wide_lines(src, ["AAA", "BBB"])
    rows = sorted((r.line_no, r.line) for r in lines.collect())
    assert rows[0][1].startswith("Price,Adj Close,Adj Close,Close")
    assert rows[2][1] == "Date" + "," * 12
    assert "106420751.0" in rows[5][1]
    text = "\n".join(line for _, line in rows)
    back = prices_normalize(prices_wide_to_long(exports_df(spark, {5: text})))
    orig = {(r.ticker, r.date): (r.adj_close, r.volume) for r in src.collect()}
    got = {(r.ticker, r.date): (r.adj_close, r.volume) for r in back.collect()}
    assert got == orig


def test_written_file_is_one_text_file_in_line_order(spark, data_root, scratch):
    import glob

    from marketlens.plans.prices import wide_csv_write

    out = f"{scratch}/wide"
    lines = wide_csv_write(spark, f"{data_root}/odd", out_path=out)
    files = glob.glob(f"{out}/part-*")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        written = fh.read().split("\n")
    if written and written[-1] == "":
        written.pop()
    expected = [r.line for r in lines.orderBy("line_no").collect()]
    assert written == expected and expected[0].startswith("Price,Adj Close")


def test_decimal_text_reads_back_at_every_size(spark):
    rng = random.Random(4)
    values = [0.0012345678901234567, 1e-19, 1e20, 1234.0, 12345678.0, 123456789.125, -1.5e-7, 0.0]
    values += [rng.choice([-1, 1]) * rng.random() * 10.0 ** rng.randint(-300, 300) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", decimal_text("x").alias("t"))
    for x, t in df.collect():
        assert float(t) == x and re.fullmatch(r"-?\d+\.\d+", t), (x, t)


@pytest.mark.parametrize("text", [
    "2024-01-02x,1.0\nmore,2.0\n",                                # no header, no dated line
    "Ticker,AAA\nPrice,Close\n2024-01-02,1.0\n",                 # swapped
    "Price,Close\nTicker,AAA\n2024-01-02,1.0,2.0\n",             # a value beyond the header
])
def test_files_with_wrong_headers_are_rejected(spark, text):
    good = "Price,Close\nTicker,BBB\n2024-01-02,1.0,\n"
    assert wide_cells(exports_df(spark, {1: good})).count() == 1
    with pytest.raises(Exception, match="header lines"):
        wide_cells(exports_df(spark, {1: good, 2: text})).collect()
