-- Missing values per column of the processed table, columns with any.
-- opening: bars, indicators
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing FROM (
  UNPIVOT (SELECT
    count_if(date IS NULL) AS date, count_if(ticker IS NULL) AS ticker,
    count_if(open IS NULL) AS open, count_if(high IS NULL) AS high, count_if(low IS NULL) AS low,
    count_if(close IS NULL) AS close, count_if(adj_close IS NULL) AS adj_close, count_if(volume IS NULL) AS volume,
    count_if(ret_1d IS NULL) AS ret_1d, count_if(log_ret_1d IS NULL) AS log_ret_1d,
    count_if(ret_fwd_1d IS NULL) AS ret_fwd_1d, count_if(ret_fwd_5d IS NULL) AS ret_fwd_5d,
    count_if(vol_20d IS NULL) AS vol_20d
  FROM feat)
  ON date, ticker, open, high, low, close, adj_close, volume, ret_1d, log_ret_1d, ret_fwd_1d, ret_fwd_5d, vol_20d
  INTO NAME column_name VALUE n_missing) u
WHERE n_missing > 0
