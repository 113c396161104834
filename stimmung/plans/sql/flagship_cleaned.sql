cleaned AS (
    SELECT *, lower(split_part(regexp_replace(source_location, '[^áâçàéèa-zA-ZÖöÜüÄä]+', ' ', 'g'), ' ', 1)) AS city
    FROM parsed_counts
)
