SELECT geo_code AS region_code, trim(area_name, $white_space) AS region_name
FROM geo_codes
WHERE trim(geo_level, $white_space) = 'Reg'
