"""Small hand-built inputs for operator tests."""

import datetime as dt

from marketlens.schemas import BAR_EXPORTS, DAILY_BARS, NEWS_RESPONSES

DAY0 = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1, 22, 0, 0)


def bars_df(spark, series: dict, volumes: dict | None = None, start=DAY0, step_days=1):
    """Daily bars: ``series`` maps ticker -> list of adjusted closes (None for missing)."""
    rows = []
    for ticker, prices in series.items():
        vols = (volumes or {}).get(ticker, [1000.0] * len(prices))
        for i, (p, v) in enumerate(zip(prices, vols)):
            d = start + dt.timedelta(days=i * step_days)
            rows.append((ticker, d, p, p, p, p, p, v, T0 + dt.timedelta(days=i)))
    return spark.createDataFrame(rows, DAILY_BARS)


def exports_df(spark, files: dict):
    """Download lines: ``files`` maps export_id -> CSV text."""
    rows = []
    for eid, text in files.items():
        for i, line in enumerate(text.strip("\n").split("\n"), start=1):
            rows.append((eid, i, line))
    return spark.createDataFrame(rows, BAR_EXPORTS)


def responses_df(spark, rows):
    """Search responses: (request_id, query, requested_at, from_date, body)."""
    out = [(rid, q, ts, fd, fd + dt.timedelta(days=30), body) for rid, q, ts, fd, body in rows]
    return spark.createDataFrame(out, NEWS_RESPONSES)


def col(df, name, order=("ticker", "date")):
    return [r[name] for r in df.orderBy(*[c for c in order if c in df.columns]).collect()]
