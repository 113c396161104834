parsed_counts AS (
    SELECT file_name, line_no, method, lang, month,
           CAST(list_position(['january','february','march','april','may','june','july','august',
                               'september','october','november','december'], month) AS INTEGER) AS month_num,
           CASE WHEN loc_raw <> 'None' THEN loc_raw END AS source_location,
           CASE WHEN sent_raw <> 'None' THEN sent_raw END AS sentiment,
           CAST(count_raw AS BIGINT) AS count
    FROM (
        SELECT file_name, line_no, method, lang, month,
               CASE WHEN method = 'bayes' THEN
                        CASE WHEN regexp_matches(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),"?(\d+)"?$') THEN
                             CASE WHEN starts_with(regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),"?(\d+)"?$', 1), '"')
                                  THEN replace(substr(regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),"?(\d+)"?$', 1), 2,
                                                      length(regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),"?(\d+)"?$', 1)) - 2), '""', '"')
                                  ELSE regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),"?(\d+)"?$', 1) END
                        END
                    ELSE
                        CASE WHEN regexp_matches(line, '^"((?:[^"\\]|\\.)*)","((?:[^"\\]|\\.)*)","?(\d+)"?$') THEN
                             regexp_replace(regexp_extract(line, '^"((?:[^"\\]|\\.)*)","((?:[^"\\]|\\.)*)","?(\d+)"?$', 1), '\\(.)', '\1', 'g')
                        END
               END AS loc_raw,
               CASE WHEN method = 'bayes' THEN
                        CASE WHEN regexp_matches(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),"?(\d+)"?$') THEN
                             CASE WHEN starts_with(regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),"?(\d+)"?$', 2), '"')
                                  THEN replace(substr(regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),"?(\d+)"?$', 2), 2,
                                                      length(regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),"?(\d+)"?$', 2)) - 2), '""', '"')
                                  ELSE regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),"?(\d+)"?$', 2) END
                        END
                    ELSE
                        CASE WHEN regexp_matches(line, '^"((?:[^"\\]|\\.)*)","((?:[^"\\]|\\.)*)","?(\d+)"?$') THEN
                             regexp_replace(regexp_extract(line, '^"((?:[^"\\]|\\.)*)","((?:[^"\\]|\\.)*)","?(\d+)"?$', 2), '\\(.)', '\1', 'g')
                        END
               END AS sent_raw,
               CASE WHEN method = 'bayes' THEN
                        CASE WHEN regexp_matches(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),"?(\d+)"?$') THEN
                             regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),"?(\d+)"?$', 3) END
                    ELSE
                        CASE WHEN regexp_matches(line, '^"((?:[^"\\]|\\.)*)","((?:[^"\\]|\\.)*)","?(\d+)"?$') THEN
                             regexp_extract(line, '^"((?:[^"\\]|\\.)*)","((?:[^"\\]|\\.)*)","?(\d+)"?$', 3) END
               END AS count_raw
        FROM (
            SELECT file_name, line_no, line,
                   regexp_extract(regexp_extract(file_name, '[^/]*$'), '^tweets_sentiments_([A-Za-z]+)_([A-Za-z]+)_([A-Za-z]+)\.csv$', 1) AS method,
                   regexp_extract(regexp_extract(file_name, '[^/]*$'), '^tweets_sentiments_([A-Za-z]+)_([A-Za-z]+)_([A-Za-z]+)\.csv$', 2) AS lang,
                   regexp_extract(regexp_extract(file_name, '[^/]*$'), '^tweets_sentiments_([A-Za-z]+)_([A-Za-z]+)_([A-Za-z]+)\.csv$', 3) AS month
            FROM count_lines
        ) named
        WHERE NOT (method = 'bayes' AND line_no = 1)
    ) raw
)
