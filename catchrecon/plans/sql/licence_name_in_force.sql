-- Licence name in force at_ts each report's period start (latest valid_from, then greatest name).
WITH r AS (SELECT DISTINCT cr.crpt_id, cr.lic_lic_id AS lic_id, p.pd_start_dtt AS at_ts
           FROM catch_report cr JOIN fishing_period p ON p.pd_id = cr.pd_pd_id),
m AS (SELECT r.crpt_id, h.lic_name,
             row_number() OVER (PARTITION BY r.crpt_id ORDER BY h.valid_from DESC, h.lic_name DESC) AS rn
      FROM r JOIN licence_history h ON h.lic_id = r.lic_id AND h.valid_from <= r.at_ts
                                   AND (h.valid_to IS NULL OR r.at_ts < h.valid_to))
SELECT r.crpt_id, r.lic_id, m.lic_name FROM r LEFT JOIN m ON m.crpt_id = r.crpt_id AND m.rn = 1
