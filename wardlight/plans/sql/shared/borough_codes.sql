-- The boroughs with their tax-lot codes and their priority for shared place names.
SELECT *
FROM (
    VALUES
        ('QUEENS', 'QN', 1),
        ('BROOKLYN', 'BK', 2),
        ('MANHATTAN', 'MN', 3),
        ('STATEN ISLAND', 'SI', 4),
        ('BRONX', 'BX', 5)
) AS boroughs (borough, borough_code, priority)
