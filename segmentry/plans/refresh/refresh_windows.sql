SELECT
    country_code, profile_end,
    (profile_end - to_years(n_years))::DATE + 1 AS profile_begin,
    (prev_end - to_years(n_years))::DATE + 1 AS prev_begin,
    prev_end,
    strftime(profile_begin, '%Y%m%d') || '_' || strftime(profile_end, '%Y%m%d') AS window_tag
FROM (
    SELECT
        country_code, profile_end,
        coalesce(yearly_cadence, 3) AS n_years,
        last_day(profile_end - to_months(coalesce(monthly_refresh_rate, 3))) AS prev_end
    FROM (
        SELECT country_code, profile_end FROM viewer_profiles
        UNION
        SELECT country_code, profile_end FROM label_archive
    )
    LEFT JOIN markets USING (country_code)
)
