-- Every text with the labels of the first matching rule for its base type.
-- uses: text_readings, rule_matches
WITH rules (place, base_type, semantic_type) AS (
    VALUES
        (1, 'int', 'zip'),
        (2, 'int', 'phone_num'),
        (3, 'float', 'coordinate'),
        (4, 'datetime', 'date'),
        (5, 'string', 'borough'),
        (6, 'string', 'school_region'),
        (7, 'string', 'school_num'),
        (8, 'string', 'address_name')
), first_matches AS (
    SELECT value, semantic_type, is_valid
    FROM rule_matches JOIN rules USING (base_type, semantic_type)
    QUALIFY place = min(place) OVER (PARTITION BY value)
)
SELECT value, base_type,
    coalesce(semantic_type, 'undeterminable') AS semantic_type,
    coalesce(is_valid, 'n/a') AS is_valid
FROM text_readings LEFT JOIN first_matches USING (value)
