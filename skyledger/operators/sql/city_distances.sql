-- By brute force, the haversine distance of every two cities on the globe, and of each to itself.
WITH places AS (
    SELECT city_id, radians(latitude) AS north, radians(longitude) AS east FROM cities
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT a.city_id, b.city_id AS neighbour_id,
       2 * 6371 * asin(least(1, sqrt(
           sin((a.north - b.north) / 2) ^ 2
           + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2))) AS distance_km
FROM places a, places b
