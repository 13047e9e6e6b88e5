-- uses: locations
SELECT * EXCLUDE (mall_type, mall_district) FROM locations
