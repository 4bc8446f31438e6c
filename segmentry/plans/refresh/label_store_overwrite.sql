-- uses: quartile_labels
SELECT * FROM quartile_labels
UNION ALL BY NAME
SELECT * FROM label_archive ANTI JOIN quartile_labels USING (country_code, profile_end)
