_snap AS (
  SELECT DISTINCT ON (ticker, fetched_at) ticker, fetched_at, info FROM company_info
),
_ok AS (
  SELECT upper(ticker) AS ticker, fetched_at, info,
         coalesce(json_valid(info) AND json_type(info) = 'OBJECT' AND NOT list_contains(json_keys(info), 'error'), false) AS ok
  FROM _snap
),
_num AS (
  SELECT ticker, fetched_at, ok, info,
         CASE WHEN ok THEN TRY_CAST(info->>'$.currentPrice' AS DOUBLE) END AS cp,
         CASE WHEN ok THEN TRY_CAST(info->>'$.regularMarketPrice' AS DOUBLE) END AS rmp,
         CASE WHEN ok THEN TRY_CAST(info->>'$.marketCap' AS DOUBLE) END AS mcap,
         CASE WHEN ok THEN TRY_CAST(info->>'$.debtToEquity' AS DOUBLE) END AS de,
         CASE WHEN ok THEN TRY_CAST(info->>'$.freeCashflow' AS DOUBLE) END AS fcf,
         CASE WHEN ok THEN TRY_CAST(info->>'$.operatingCashflow' AS DOUBLE) END AS ocf,
         CASE WHEN ok THEN TRY_CAST(info->>'$.capitalExpenditures' AS DOUBLE) END AS capex
  FROM _ok
),
fundamentals AS (
  SELECT ticker, fetched_at,
         CASE WHEN ok THEN 'ok' ELSE 'failed' END AS status,
         CASE WHEN ok THEN coalesce(info->>'$.longName', ticker) END AS company_name,
         CASE WHEN ok THEN coalesce(CASE WHEN cp <> 0 THEN cp END, rmp, 0.0) END AS current_price,
         CASE WHEN ok THEN CAST(coalesce(mcap, 0) AS BIGINT) END AS market_cap,
         CASE WHEN ok THEN TRY_CAST(info->>'$.trailingPE' AS DOUBLE) END AS pe_ratio,
         CASE WHEN ok THEN TRY_CAST(info->>'$.forwardPE' AS DOUBLE) END AS forward_pe,
         CASE WHEN ok THEN TRY_CAST(info->>'$.revenueGrowth' AS DOUBLE) END AS revenue_growth,
         CASE WHEN ok THEN TRY_CAST(info->>'$.profitMargins' AS DOUBLE) END AS profit_margins,
         CASE WHEN ok AND de IS NOT NULL THEN CAST(printf('%.2f', de / 100) AS DOUBLE) END AS debt_to_equity,
         CASE WHEN ok THEN CAST(coalesce(fcf, CASE WHEN ocf <> 0 AND capex <> 0 THEN ocf + capex END) AS BIGINT) END AS free_cash_flow,
         CASE WHEN ok THEN coalesce(TRY_CAST(info->>'$.fiftyTwoWeekHigh' AS DOUBLE), 0.0) END AS high_52w,
         CASE WHEN ok THEN coalesce(TRY_CAST(info->>'$.fiftyTwoWeekLow' AS DOUBLE), 0.0) END AS low_52w,
         CASE WHEN ok THEN TRY_CAST(info->>'$.targetMeanPrice' AS DOUBLE) END AS analyst_target,
         CASE WHEN ok THEN coalesce(info->>'$.recommendationKey', 'N/A') END AS recommendation,
         CASE WHEN ok THEN coalesce(info->>'$.sector', 'Unknown') END AS sector,
         CASE WHEN ok THEN coalesce(info->>'$.industry', 'Unknown') END AS industry,
         CASE WHEN ok THEN coalesce(substr(info->>'$.longBusinessSummary', 1, 300), '') END AS description
  FROM _num
),
latest AS (
  SELECT * FROM fundamentals WHERE fetched_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1
)
