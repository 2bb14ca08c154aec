WITH RECURSIVE
spiking AS (
    SELECT spikes.*, trip_id
    FROM spikes JOIN arrivals ON arrivals.zone_id = spikes.zone_id AND ten_start = window_start
),
links AS (
    SELECT a.window_start, a.zone_id, b.zone_id AS other_id
    FROM spiking AS a JOIN spiking AS b USING (trip_id)
    GROUP BY a.window_start, a.zone_id, b.zone_id
    HAVING 2 * count(*) >= max(greatest(a.current_count, b.current_count))
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.window_start, reached.zone_id, links.other_id
    FROM reached
    JOIN links ON links.window_start = reached.window_start AND links.zone_id = reached.other_id
)
SELECT
    window_start,
    first(zone_id ORDER BY previous_count - current_count, zone_id) AS lead_zone_id,
    count(DISTINCT zone_id)::INT AS zone_count,
    array_to_string(list_sort(list(DISTINCT zone_id)), ',') AS zone_ids,
    count(DISTINCT trip_id) AS trip_count
FROM spiking
JOIN (SELECT window_start, zone_id, min(other_id) AS incident FROM reached GROUP BY ALL)
    USING (window_start, zone_id)
GROUP BY window_start, incident
