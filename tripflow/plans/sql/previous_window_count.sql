SELECT * FROM window_pairs
