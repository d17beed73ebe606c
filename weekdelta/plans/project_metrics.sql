SELECT target_date, code, sector, price, per, yield_rate, pbr, roe AS roe_n, earning_yield,
       NULL::VARCHAR AS sales_growth, NULL::VARCHAR AS op_profit_growth, NULL::VARCHAR AS op_margin,
       NULL::VARCHAR AS roe_s, NULL::VARCHAR AS roa, NULL::VARCHAR AS equity_ratio,
       NULL::VARCHAR AS dividend_payout
FROM valuations
UNION ALL
SELECT target_date, code, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       sales_growth, op_profit_growth, op_margin, roe, roa, equity_ratio, dividend_payout
FROM fin_ratios
