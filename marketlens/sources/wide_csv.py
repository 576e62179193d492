"""Wide CSV price downloads: two header lines, one column per (field, symbol).

A download file looks like::

    Price,Close,Close,High,High,...
    Ticker,AAA,BBB,AAA,BBB,...
    Date,,,,,...                      (optional)
    2024-01-02,100.0,,101.0,,...

Files are landed one text line per row (``export_id``, ``line_no``, ``line``), so
any number of files is read in parallel.  Parsing never gathers a file in one
place: each data line is joined to its file's two header lines (one row per
file, which adaptive execution broadcasts once measured small) and reshaped on
its own with array functions.  No shuffle of the data lines is needed beyond
that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import decimal_text, with_computed

REQUIRED_FIELDS = ["open", "high", "low", "close", "volume"]
WIDE_FIELDS = ["Adj Close", "Close", "High", "Low", "Open", "Volume"]
_DAY = r"^\d{4}-\d{2}-\d{2}"


def _normal_name(c: Column) -> Column:
    """Field names in lower case with spaces replaced by ``_`` (``Adj Close`` -> ``adj_close``)."""
    return F.regexp_replace(F.lower(c), " ", "_")


def split_lines(exports: DataFrame) -> DataFrame:
    """Lines as cell arrays, a trailing ``\\r`` dropped; ``date`` set on data lines.

    A data line's first cell starts with a valid ``YYYY-MM-DD`` day (an optional
    time may follow); every other line is a header line.
    """
    line = F.regexp_replace("line", "\r$", "")
    out = exports.select("export_id", "line_no", F.split(line, ",", -1).alias("cells"))
    first = F.col("cells")[0]
    day = F.when(first.rlike(_DAY), F.expr("try_to_date(substring(cells[0], 1, 10), 'yyyy-MM-dd')"))
    return out.withColumn("date", day)


def _bad_file(reason: str) -> Column:
    return F.raise_error(F.concat(F.lit("bar export file "), F.col("export_id").cast("string"), F.lit(reason)))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``fields`` from line 1 (``Price``) and ``tickers`` from line 2 (``Ticker``).

    A file whose first two lines are not these, in this order, fails the job.
    """
    def header(line_no: int, name: str) -> Column:
        here = (F.col("line_no") == line_no) & (F.col("cells")[0] == name)
        return F.first(F.when(here, F.slice("cells", 2, F.size("cells"))), ignorenulls=True)

    heads = lines.where(F.col("line_no").isin(1, 2)).groupBy("export_id").agg(
        header(1, "Price").alias("fields"), header(2, "Ticker").alias("tickers"))
    bad = F.col("fields").isNull() | F.col("tickers").isNull()
    return heads.withColumn("fields", F.when(bad, _bad_file(" lacks the Price and Ticker header lines")).otherwise(F.col("fields")))


def data_lines(exports: DataFrame) -> DataFrame:
    """Data lines with their file's header arrays.

    A file without both header lines fails the job, and so does a line with values beyond
    its header's width.  The failure is raised by the executors while reading
    (``raise_error``), so the checks cost no extra pass over the data.
    """
    lines = split_lines(exports)
    data = lines.where(F.col("date").isNotNull()).select(
        "export_id", "line_no", "date", F.slice("cells", 2, F.size("cells")).alias("values"))
    joined = data.join(file_headers(lines), "export_id", "left")
    beyond = F.exists(F.slice("values", F.size("fields") + 1, F.size("values")), lambda c: F.trim(c) != "")
    return joined.withColumn("values", F.when(F.col("fields").isNull(), _bad_file(" lacks the Price and Ticker header lines"))
                             .when((F.size("values") > F.size("fields")) & beyond, _bad_file(" has values beyond its header lines"))
                             .otherwise(F.col("values")))


def _cell_value(c: Column) -> Column:
    """A cell as a double; an empty cell is NULL."""
    t = F.trim(c)
    return F.when(t != "", t.try_cast("double"))


def wide_cells(exports: DataFrame) -> DataFrame:
    """One row per data-line cell: ``export_id, date, field, ticker, value``."""
    lines = data_lines(exports)
    cells = F.arrays_zip(F.col("fields").alias("field"), F.col("tickers").alias("ticker"),
                         F.col("values").alias("cell"))
    out = lines.select("export_id", "date", F.inline(cells))
    return out.where(F.col("field").isNotNull() & F.col("cell").isNotNull()).select(
        "export_id", "date", "field", "ticker", _cell_value(F.col("cell")).alias("value"))


def non_empty_dates(exports: DataFrame) -> DataFrame:
    """Per file and data line with at least one non-empty cell: ``n_values``.

    Each line is judged on its own; nothing is shuffled.
    """
    lines = split_lines(exports).where(F.col("date").isNotNull())
    n = F.size(F.filter(F.slice("cells", 2, F.size("cells")), lambda c: F.trim(c) != ""))
    return (lines.select("export_id", "date", n.cast("int").alias("n_values"))
            .where(F.col("n_values") > 0))


def prices_wide_to_long(exports: DataFrame, keep_empty_lines: bool = True) -> DataFrame:
    """One row per file, data line and symbol, with one column per field.

    Each line is reshaped by itself: its (field, symbol, cell) triples are
    grouped by symbol with array functions, so the pivot needs no shuffle.
    Rows whose values are all empty are kept (they hold a place in per-ticker
    windows) unless the whole line is empty and ``keep_empty_lines`` is false.
    Columns: ``export_id, date, ticker, fields`` (normalised names present in the
    file) and ``open, high, low, close, adj_close, volume`` read from the cells
    (``adj_close`` NULL when the file has no ``Adj Close``).
    """
    lines = data_lines(exports)
    if not keep_empty_lines:
        lines = lines.where(F.exists("values", lambda c: F.trim(c) != ""))
    # One key per cell, "<field>\x01<symbol>", built once per line; each
    # (symbol, field) value is then found with array_position, a JVM built-in.
    pairs = F.arrays_zip(F.transform("fields", _normal_name).alias("f"), F.col("tickers").alias("t"))
    lines = with_computed(lines, "_keys", F.transform(pairs, lambda e: F.concat(e["f"], F.lit("\u0001"), e["t"])))

    lines = with_computed(lines, "_nums", F.transform("values", _cell_value))

    def field_of(sym: Column, name: str) -> Column:
        pos = F.array_position("_keys", F.concat(F.lit(name + "\u0001"), sym))
        return F.get("_nums", (pos - 1).cast("int"))

    per_symbol = F.transform(
        F.array_distinct(F.filter("tickers", lambda t: t.isNotNull())),
        lambda s: F.struct(
            s.alias("ticker"),
            *[field_of(s, name).alias(name) for name in
              ("open", "high", "low", "close", "adj_close", "volume")],
        ),
    )
    return lines.select(
        "export_id", "date",
        F.array_distinct(F.transform("fields", _normal_name)).alias("fields"),
        F.inline(per_symbol),
    )


def prices_normalize(long: DataFrame) -> DataFrame:
    """Typed long prices: ``adj_close`` from ``close`` where the file has no adjusted close.

    A file missing any of the required price fields fails the job with a message
    naming the missing columns.  ``export_id`` passes through as an extra column.
    """
    required = F.array(*[F.lit(c) for c in REQUIRED_FIELDS])
    missing = F.array_except(required, F.col("fields"))
    message = F.concat(F.lit("bar export file "), F.col("export_id").cast("string"),
                       F.lit(" has no field "), F.array_join(missing, ", "))
    has_adj = F.array_contains("fields", "adj_close")
    checked = long.withColumn("ticker", F.when(F.size(missing) > 0, F.raise_error(message))
                              .otherwise(F.col("ticker")))
    return checked.select(
        "date", F.col("ticker").cast("string").alias("ticker"),
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close")],
        F.when(has_adj, F.col("adj_close")).otherwise(F.col("close")).cast("double").alias("adj_close"),
        F.col("volume").cast("double").alias("volume"),
        "export_id",
    )


def wide_lines(bars: DataFrame, tickers: list[str], fields=WIDE_FIELDS) -> DataFrame:
    """Lines of a two-header wide file for ``tickers``: ``line_no, line``.

    ``bars`` holds one row per ``(ticker, date)`` with the long price columns.
    Lines 1-3 are the ``Price``, ``Ticker`` and ``Date`` header lines; then one
    line per date on which any listed ticker has a value, in date order.  A
    missing value is an empty cell; numbers use the shortest text that reads
    back as the same double.  The date set is bounded by the calendar, so the
    line numbering over it is cheap.
    """
    spark = bars.sparkSession
    names = {f: f.lower().replace(" ", "_") for f in fields}
    cols = [(f, t) for f in fields for t in tickers]
    header = spark.createDataFrame(
        [(1, ",".join(["Price"] + [f for f, _ in cols])),
         (2, ",".join(["Ticker"] + [t for _, t in cols])),
         (3, ",".join(["Date"] + [""] * len(cols)))],
        "line_no int, line string")
    sel = bars.where(F.col("ticker").isin(tickers))
    wide = sel.groupBy("date").pivot("ticker", tickers).agg(
        *[F.max(names[f]).alias(names[f]) for f in fields])

    def cell(f: str, t: str) -> Column:
        c = F.col(f"{t}_{names[f]}") if len(fields) > 1 else F.col(t)
        return F.coalesce(decimal_text(c), F.lit(""))

    any_value = F.lit(False)
    for f, t in cols:
        c = F.col(f"{t}_{names[f]}") if len(fields) > 1 else F.col(t)
        any_value = any_value | c.isNotNull()
    body = wide.where(any_value).select(
        "date", F.concat_ws(",", F.date_format("date", "yyyy-MM-dd"), *[cell(f, t) for f, t in cols])
        .alias("line"))
    numbered = body.select((F.row_number().over(Window.orderBy("date")) + 3).cast("int").alias("line_no"),
                           "line")
    return header.unionByName(numbered)


def write_wide_csv(lines: DataFrame, path: str) -> None:
    """Write the lines, in ``line_no`` order, as one text file in the folder ``path``."""
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite").text(path))
