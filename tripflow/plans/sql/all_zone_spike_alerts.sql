SELECT
    spikes.*,
    format(
        'The number of arrivals to {} has doubled from {} to {} at {}',
        coalesce(zone_label, zone_id::VARCHAR),
        previous_count,
        current_count,
        make_timestamp(epoch_us(window_end))
    ) AS message
FROM spikes JOIN zones USING (zone_id)
