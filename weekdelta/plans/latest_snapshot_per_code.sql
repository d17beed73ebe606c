WITH panel AS (
  SELECT l.target_date, l.code, l.name, v.sector,
         v.price, v.per, v.yield_rate, v.pbr, v.roe AS roe_n, v.earning_yield,
         f.sales_growth, f.op_profit_growth, f.op_margin, f.roe AS roe_s, f.roa, f.equity_ratio,
         f.dividend_payout,
         s.rating, s.sales, s.profit, s.scale, s.cheap, s.growth, s.profitab, s.safety, s.risk,
         s.return_rate, s.liquidity, s.trend, s.forex, s.technical,
         l.url_val, l.url_quote, l.url_fin
  FROM listings l
  LEFT JOIN valuations v ON v.target_date = l.target_date AND v.code = l.code
  LEFT JOIN fin_ratios f ON f.target_date = l.target_date AND f.code = l.code
  LEFT JOIN scorecards s ON s.target_date = l.target_date AND s.code = l.code
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY target_date DESC,
    name ASC NULLS LAST, sector ASC NULLS LAST, price ASC NULLS LAST, per ASC NULLS LAST,
    yield_rate ASC NULLS LAST, pbr ASC NULLS LAST, roe_n ASC NULLS LAST,
    earning_yield ASC NULLS LAST, sales_growth ASC NULLS LAST, op_profit_growth ASC NULLS LAST,
    op_margin ASC NULLS LAST, roe_s ASC NULLS LAST, roa ASC NULLS LAST,
    equity_ratio ASC NULLS LAST, dividend_payout ASC NULLS LAST, rating ASC NULLS LAST,
    sales ASC NULLS LAST, profit ASC NULLS LAST, scale ASC NULLS LAST, cheap ASC NULLS LAST,
    growth ASC NULLS LAST, profitab ASC NULLS LAST, safety ASC NULLS LAST, risk ASC NULLS LAST,
    return_rate ASC NULLS LAST, liquidity ASC NULLS LAST, trend ASC NULLS LAST,
    forex ASC NULLS LAST, technical ASC NULLS LAST, url_val ASC NULLS LAST,
    url_quote ASC NULLS LAST, url_fin ASC NULLS LAST) AS rn
  FROM panel)
WHERE rn = 1
