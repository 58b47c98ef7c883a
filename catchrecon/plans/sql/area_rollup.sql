-- Each area rolled up one level (parent, else itself) to a 'management area N'.
WITH amap AS (
    SELECT a.fa_id, m.fa_id AS msfa_id,
           CAST(regexp_extract(m.fa_nme, '^management area ([0-9]+)$', 1) AS INTEGER) AS mgmt_area
    FROM fishry_area a
    JOIN fishry_area m ON m.fa_id = coalesce(a.fa_fa_id, a.fa_id)
    WHERE regexp_matches(m.fa_nme, '^management area [0-9]+$')
)
SELECT fa_id, msfa_id, mgmt_area FROM amap
