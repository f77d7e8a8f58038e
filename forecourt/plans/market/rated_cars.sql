-- The clean listings that have a brand, a model, a year and a price.
-- uses: clean_listings
SELECT * FROM clean_listings WHERE columns(['brand', 'model', 'year', 'price_mad']) IS NOT NULL
