SELECT change_kind,
    CASE WHEN late < 0 THEN 'before crash'
         WHEN late < 86400 THEN 'under 1 day'
         WHEN late < 8 * 86400 THEN '1 to 7 days'
         WHEN late < 31 * 86400 THEN '8 to 30 days'
         WHEN late < 366 * 86400 THEN '31 to 365 days'
         ELSE 'over 365 days' END AS band,
    count(*) AS updates
FROM (
    SELECT change_kind, date_diff('second',
        d + to_hours(CAST(split_part(crash_time, ':', 1) AS INTEGER)) + to_minutes(CAST(split_part(crash_time, ':', 2) AS INTEGER)),
        received_at) AS late
    FROM (
        SELECT DISTINCT update_id, change_kind, received_at, crash_time,
            CASE WHEN regexp_full_match(crash_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END AS d
        FROM crash_updates
        WHERE change_kind IN ('amend', 'new')
    ) AS u
    WHERE d IS NOT NULL
      AND regexp_full_match(crash_time, '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5]?[0-9])?')
) AS t
GROUP BY 1, 2
ORDER BY 1, 2
