-- The names of IANA zones and links, without the further names that ICU knows.
SELECT name AS timezone, name AS known_zone FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%' AND name NOT IN ('Canada/East-Saskatchewan', 'US/Pacific-New')
    AND (length(name) <> 3
        OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
