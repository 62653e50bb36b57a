-- Episode lines of the six years to 30 June 2024 with principal diagnosis and procedure at the latest edition.
WITH ep AS ({{impute_episode}}),
cl AS ({{_claim_line_clean}}),
ci AS ({{_claim_item_clean}}),
ch AS (SELECT * FROM claim_header WHERE episode_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY claim_id DESC) = 1),
codes AS (
  SELECT episode_id, c.code_kind AS kind, upper(trim(c.item_number)) AS item, c.block AS block
  FROM (SELECT episode_id, unnest(codes) AS c FROM ch) WHERE c.code_number = 1
  QUALIFY row_number() OVER (PARTITION BY episode_id, c.code_kind
                             ORDER BY c.edition DESC NULLS LAST, upper(trim(c.item_number)), c.block NULLS LAST) = 1
)
SELECT ep.claim_id, ep.claim_line_id, ep.episode_id_final AS episode_id,
       CASE WHEN h.claim_id IS NOT NULL THEN h.benefit ELSE g.benefit END AS benefit,
       ch.episode.admission_date AS admission_date, ch.episode.discharge_date AS discharge_date, ch.episode.drg_number AS drg_number,
       d.item AS diagnosis, p.item AS "procedure", p.block AS procedure_block
FROM ep
JOIN cl ON cl.claim_id = ep.claim_id AND cl.claim_line_id = ep.claim_line_id AND cl.status_date >= TIMESTAMP '2018-06-30'
LEFT JOIN ci h ON h.claim_id = ep.claim_id AND h.claim_line_id = ep.claim_line_id AND h.item_kind = 'H'
LEFT JOIN ci g ON g.claim_id = ep.claim_id AND g.claim_line_id = ep.claim_line_id AND g.item_kind = 'G'
LEFT JOIN ch ON ch.episode_id = ep.episode_id_final
LEFT JOIN codes d ON d.episode_id = ep.episode_id_final AND d.kind = 'D'
LEFT JOIN codes p ON p.episode_id = ep.episode_id_final AND p.kind = 'P'
WHERE ep.episode_id_final IS NOT NULL
