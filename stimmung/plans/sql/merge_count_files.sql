WITH /*parsed_counts*/
SELECT file_name, line_no, method, lang, month, month_num, source_location, sentiment, count
FROM parsed_counts
