WITH /*fr_de_posts*/, /*filtered_tokens*/,
toks AS (
    SELECT rid, lang, unnest(tokens) AS tok, unnest(generate_series(1, len(tokens))) AS pos FROM ftok
),
low AS (SELECT rid, lang, pos, lower(replace(tok, '#', '')) AS t FROM toks),
rules AS (SELECT DISTINCT lang, suffix, coalesce(replacement, '') AS replacement, min_stem FROM stem_rules),
hits AS (
    SELECT low.rid, low.pos, low.t, r.suffix, r.replacement,
           row_number() OVER (PARTITION BY low.rid, low.pos ORDER BY length(r.suffix) DESC, r.suffix) AS rn
    FROM low LEFT JOIN rules r
      ON r.lang = low.lang AND ends_with(low.t, r.suffix) AND length(low.t) - length(r.suffix) >= r.min_stem
),
stems AS (
    SELECT rid, pos,
           CASE WHEN suffix IS NULL THEN t ELSE substr(t, 1, length(t) - length(suffix)) || replacement END AS s
    FROM hits WHERE rn = 1
),
agg AS (SELECT rid, list(s ORDER BY pos) FILTER (WHERE s <> '') AS stems FROM stems GROUP BY rid)
SELECT f._id, f.file_name, f.lang, coalesce(a.stems, []) AS stems, array_to_string(coalesce(a.stems, []), ' ') AS text
FROM ftok f LEFT JOIN agg a USING (rid)
