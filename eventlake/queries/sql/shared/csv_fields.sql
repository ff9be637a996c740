-- The fields of each flat line and feed line, and each field read as a number and as a time.
SELECT *,
       [CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN try_cast(x AS BIGINT) END
        FOR x IN f] AS numbers,
       [CASE WHEN regexp_full_match(
            x,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?'
        ) THEN try_cast(rpad(x, 20, 'Z') || substr(x, 21) AS TIMESTAMPTZ) END FOR x IN f] AS times,
       contains(array_to_string(f, ''), '"') AS has_quote
FROM (
    SELECT *, [regexp_replace(x, '^"(.*)"$', '\1') FOR x IN string_split(line, ',')] AS f
    FROM (SELECT * FROM flat_lines UNION ALL BY NAME SELECT * FROM push_feed)
)
