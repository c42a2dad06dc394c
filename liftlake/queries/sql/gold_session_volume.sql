SELECT * FROM @sessions(stored_sets)
