-- Haversine distances, and the full closure of the links. A kilometre is under 0.01° of latitude.
WITH RECURSIVE stations AS {{latest_listings}},
placed AS (SELECT * FROM stations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
links AS (
    SELECT a.location_id, b.location_id AS other
    FROM placed a JOIN placed b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE a.location_id <> b.location_id AND 2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))) <= 1
),
reached(location_id, other) AS (
    SELECT location_id, location_id FROM stations
    UNION SELECT r.location_id, l.other FROM reached r JOIN links l ON l.location_id = r.other
)
SELECT location_id, min(other) AS site_id, count(*) AS site_size,
       (SELECT count(*) FROM links l WHERE l.location_id = r.location_id) AS neighbour_count
FROM reached r GROUP BY location_id
