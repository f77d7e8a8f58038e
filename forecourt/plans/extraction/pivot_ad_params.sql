-- uses: detail_page_listings
SELECT
    path, brand, model, year, mileage_raw, mileage_unit, fuel, transmission, doors, fiscal_power,
    condition, origin, first_owner
FROM detail_page_listings
