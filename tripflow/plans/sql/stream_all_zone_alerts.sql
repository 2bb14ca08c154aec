SELECT * FROM closed_spikes
