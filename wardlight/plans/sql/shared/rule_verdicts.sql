-- What each rule says of every text: true for valid, false for invalid, null for no match.
-- uses: text_readings, load_zip_domain, borough_codes
SELECT value, base_type,
    CASE
        WHEN whole IN (SELECT zip_code FROM load_zip_domain) THEN true
        WHEN whole BETWEEN 1 AND 99999 THEN false
    END AS zip,
    CASE WHEN regexp_full_match(value, '[1-9]\d{9}')
        THEN value[:3] IN ('212', '718', '917')
    END AS phone_num,
    CASE WHEN number BETWEEN -180 AND 180
        THEN number BETWEEN 40.50 AND 45.01 OR number BETWEEN -79.76 AND -71.86
    END AS coordinate,
    moment BETWEEN TIMESTAMP '2009-01-01' AND TIMESTAMP '2017-01-01' AS date,
    CASE WHEN upper(value) IN (SELECT borough FROM borough_codes) THEN true END AS borough,
    CASE WHEN regexp_matches(value, '^(Alternative|Region|District)')
        THEN regexp_matches(value, '[[:space:]]([1-9]|10|75|Superintendency)$')
    END AS school_region,
    CASE WHEN regexp_matches(value, '^[BMQRX]?\d{1,3}($|[A-Z]|[^\pL\pN_])')
        THEN length(value) <= 8
    END AS school_num,
    CASE WHEN value NOT IN ('Unspecified', 'N/A') AND regexp_matches(value, '^[\pL\pN_,.-]')
        THEN true
    END AS address_name
FROM text_readings
