-- Vessel holding each report's licence at_ts its period start (latest valid_from, then greatest vessel).
WITH r AS (SELECT DISTINCT cr.crpt_id, cr.lic_lic_id AS lic_id, p.pd_start_dtt
           FROM catch_report cr JOIN fishing_period p ON p.pd_id = cr.pd_pd_id),
m AS (SELECT r.crpt_id, h.vessel_id,
             row_number() OVER (PARTITION BY r.crpt_id ORDER BY h.valid_from DESC, h.vessel_id DESC) AS rn
      FROM r JOIN licence_history h ON h.lic_id = r.lic_id AND h.valid_from <= r.pd_start_dtt
                                   AND (h.valid_to IS NULL OR r.pd_start_dtt < h.valid_to))
SELECT r.crpt_id, r.lic_id, r.pd_start_dtt, m.vessel_id FROM r LEFT JOIN m ON m.crpt_id = r.crpt_id AND m.rn = 1
