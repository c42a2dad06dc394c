SELECT * FROM @weeks(stored_sets)
