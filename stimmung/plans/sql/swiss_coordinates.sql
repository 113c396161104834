WITH /*swiss_gazetteer*/
SELECT city, place_id, latitude, longitude, country FROM swiss
