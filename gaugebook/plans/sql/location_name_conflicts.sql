-- Folded names with several spellings or several entries.
SELECT trim(regexp_replace(lower(nfc_normalize(location_name)), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded_name,
    list_sort(list(DISTINCT location_name)) AS spellings, count(*) FILTER (is_entry) AS entry_count,
    count(*) FILTER (NOT is_entry) AS observation_rows
FROM (SELECT location_name, true AS is_entry FROM locations UNION ALL SELECT location_name, false FROM raw_daily)
WHERE location_name IS NOT NULL
GROUP BY folded_name HAVING len(spellings) > 1 OR entry_count > 1
