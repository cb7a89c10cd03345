-- One row for each text and each rule that matches it.
-- uses: rule_verdicts
SELECT value, base_type, semantic_type, if(verdict, 'valid', 'invalid') AS is_valid
FROM rule_verdicts UNPIVOT (verdict FOR semantic_type IN (COLUMNS(* EXCLUDE (value, base_type))))
