WITH /*fr_de_posts*/, /*filtered_tokens*/
SELECT _id, file_name, lang, tokens FROM ftok
