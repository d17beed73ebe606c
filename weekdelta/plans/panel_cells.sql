WITH panel AS (
  SELECT l.target_date, l.code, l.name, v.sector,
         v.price, v.per, v.yield_rate, v.pbr, v.roe AS roe_n, v.earning_yield,
         f.sales_growth, f.op_profit_growth, f.op_margin, f.roe AS roe_s, f.roa, f.equity_ratio,
         f.dividend_payout,
         s.rating, s.sales, s.profit, s.scale, s.cheap, s.growth, s.profitab, s.safety, s.risk,
         s.return_rate, s.liquidity, s.trend, s.forex, s.technical
  FROM listings l
  LEFT JOIN valuations v ON v.target_date = l.target_date AND v.code = l.code
  LEFT JOIN fin_ratios f ON f.target_date = l.target_date AND f.code = l.code
  LEFT JOIN scorecards s ON s.target_date = l.target_date AND s.code = l.code
  WHERE l.target_date BETWEEN '20251001' AND '20251231'
)
SELECT target_date, code, name, sector, c.metric, c.raw
FROM panel, LATERAL (SELECT unnest([
  {'metric': 'price', 'raw': price}, {'metric': 'per', 'raw': per},
  {'metric': 'yield_rate', 'raw': yield_rate}, {'metric': 'pbr', 'raw': pbr},
  {'metric': 'roe_n', 'raw': roe_n}, {'metric': 'earning_yield', 'raw': earning_yield},
  {'metric': 'sales_growth', 'raw': sales_growth}, {'metric': 'op_profit_growth', 'raw': op_profit_growth},
  {'metric': 'op_margin', 'raw': op_margin}, {'metric': 'roe_s', 'raw': roe_s},
  {'metric': 'roa', 'raw': roa}, {'metric': 'equity_ratio', 'raw': equity_ratio},
  {'metric': 'dividend_payout', 'raw': dividend_payout}, {'metric': 'rating', 'raw': rating},
  {'metric': 'sales', 'raw': sales}, {'metric': 'profit', 'raw': profit},
  {'metric': 'scale', 'raw': scale}, {'metric': 'cheap', 'raw': cheap},
  {'metric': 'growth', 'raw': growth}, {'metric': 'profitab', 'raw': profitab},
  {'metric': 'safety', 'raw': safety}, {'metric': 'risk', 'raw': risk},
  {'metric': 'return_rate', 'raw': return_rate}, {'metric': 'liquidity', 'raw': liquidity},
  {'metric': 'trend', 'raw': trend}, {'metric': 'forex', 'raw': forex},
  {'metric': 'technical', 'raw': technical}], recursive := true)) AS c(metric, raw)
