SELECT * FROM office_spikes
