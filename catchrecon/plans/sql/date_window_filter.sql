-- Periods whose start day lies in 2020-04-01 .. 2024-03-31.
SELECT pd_id, opng_opng_id, pd_start_dtt FROM fishing_period
WHERE CAST(pd_start_dtt AS DATE) BETWEEN DATE '2020-04-01' AND DATE '2024-03-31'
