-- Season x opening x period spine of the report window, fisheries 5, 6, 7.
SELECT p.pd_id, o.opng_id, o.fshry_fishery_id, o.season_id, p.pd_start_dtt,
       CAST(year(p.pd_start_dtt) AS INTEGER) AS calendar_year,
       p.pdtype_pdtype_id = o.pdtype_pdtype_id AS same_type
FROM season s
JOIN fishry_opening o ON s.season_id = o.season_id AND s.fshry_fishery_id = o.fshry_fishery_id
JOIN fishing_period p ON p.opng_opng_id = o.opng_id
WHERE o.fshry_fishery_id IN (5, 6, 7)
  AND s.season_end_dtt >= TIMESTAMP '2020-04-01 00:00:00'
  AND CAST(s.season_start_dtt AS DATE) <= DATE '2024-03-31'
  AND o.opng_end_dtt >= TIMESTAMP '2020-04-01 00:00:00'
  AND CAST(o.opng_start_dtt AS DATE) <= DATE '2024-03-31'
  AND CAST(p.pd_start_dtt AS DATE) BETWEEN DATE '2020-04-01' AND DATE '2024-03-31'
