-- Bars and known returns that the five-day return model predicts; predictions are tested against an exact solution.
-- opening: bars, indicators
SELECT ticker, date, ret_fwd_5d FROM feat
WHERE date >= DATE '2025-01-01' AND mom_5 IS NOT NULL AND mom_20 IS NOT NULL AND mom_60 IS NOT NULL
  AND vol_20d IS NOT NULL AND dd_60d IS NOT NULL AND vol_z_20 IS NOT NULL
