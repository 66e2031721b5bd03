-- uses: name_keys
SELECT region_code, unnest(keys) AS match_key, region_name FROM official_regions JOIN name_keys ON label = region_name
