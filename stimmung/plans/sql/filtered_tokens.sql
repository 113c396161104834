stop AS (SELECT list(word) AS words FROM stopword_list WHERE lang IN ('fr', 'de')),
ftok AS MATERIALIZED (
    SELECT p.rid, p._id, p.file_name, p.lang,
           coalesce(list_filter(regexp_split_to_array(regexp_replace(p.main, '@[\p{L}\p{N}_]+', '', 'g'), '\s+'),
                       lambda t: t <> '' AND NOT list_contains(stop.words, t) AND length(t) > 1
                                 AND NOT regexp_matches(t, '^(http[s]?://)?\S+\.\S\S+[/?#]\S+$')), []) AS tokens
    FROM posts p, stop
)
