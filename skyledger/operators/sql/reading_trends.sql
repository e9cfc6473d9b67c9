-- The trends of the stored readings, with city names.
WITH series AS (SELECT * FROM readings JOIN cities USING (city_id))
{{series_trends}}
