SELECT _id AS id, _source.lang AS lang, _source.title AS title, _source.extract AS extract,
       _source.sentiment AS sentiment,
       CASE WHEN _source.tags IS NOT NULL THEN array_to_string(list_filter(_source.tags, lambda t: t IS NOT NULL), ' ') END AS tags_text,
       _source.publisher AS publisher
FROM news_harvest
