SELECT
    office_spikes.*,
    format(
        'The number of arrivals to {} has doubled from {} to {} at {}',
        label, previous_count, current_count, make_timestamp(epoch_us(window_end))
    ) AS message
FROM office_spikes JOIN offices USING (zone)
