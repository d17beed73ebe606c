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
WHERE l.target_date BETWEEN '20251001' AND '20251231'
