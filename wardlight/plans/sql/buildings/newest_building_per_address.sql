-- The newest building of each address; of equally new ones that with the greatest id.
-- uses: clean_buildings
SELECT borough, address, year_built, count(*) OVER site AS lots, lot_id, zip_code
FROM clean_buildings
WINDOW site AS (PARTITION BY borough, address)
QUALIFY row_number() OVER (site ORDER BY year_built DESC, lot_id DESC) = 1
